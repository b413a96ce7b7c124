"""DataFrame-to-DataFrame operators: lookups, KPI aggregation, sequences, quality checks."""
