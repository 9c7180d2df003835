"""Operators that prepare text corpora for training: filters, deduplication, mixing, counting and packing."""
