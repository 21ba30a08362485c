"""Operators for preparing text corpora: extraction, archives, sharding, filtering, deduplication and encoding."""
