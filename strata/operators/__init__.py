"""DataFrame operators: deduplication, validity ranges, surrogate keys, joins and checks."""
