"""Column expressions: payload decoding, strict JSON typing, UTC time buckets and money sums."""
