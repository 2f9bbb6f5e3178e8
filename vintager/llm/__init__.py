"""Operators that prepare text for training language models: dedup, filters, sharding, tokens and packing."""
