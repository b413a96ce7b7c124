"""Readers: the transaction topic (Kafka, archived Parquet, JSON-line replays) and the dimension tables."""
