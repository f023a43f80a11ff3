"""Operators for preparing text corpora: sharding, deduplication, filtering, packing and archives."""
