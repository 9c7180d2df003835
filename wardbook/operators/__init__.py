"""Reusable relational operators: canonical text grouping, bounded broadcast lookups,
upserts, surrogate keys, distributed quantiles, calendar expansion and clustering."""
