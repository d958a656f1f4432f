"""Preparing text for language-model training: scoring, sharding, deduplication, filtering, packing."""
