"""Readers for N-Quads text and for the crawl-extract tables."""
