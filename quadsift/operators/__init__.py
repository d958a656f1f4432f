"""DataFrame operators: line parsing, deduplication, semi-joins, documents, host counts."""
