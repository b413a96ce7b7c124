"""Structured Streaming jobs: the live KPI consumer, landing, incremental merge, watermarks."""
