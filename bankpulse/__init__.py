"""bankpulse: daily KPI analytics over a bank-transaction topic, built on Spark.

The library reads JSON transaction messages (from Kafka or an archived copy of
the topic), validates them strictly, enriches them with account, customer,
branch and channel lookups, and keeps daily count / total / average reports per
entity, in batch and in Structured Streaming.  Every job is a DataFrame plan:
Catalyst and Tungsten do the physical work.
"""

__version__ = "0.1.0"
