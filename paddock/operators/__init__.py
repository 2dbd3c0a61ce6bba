"""Reusable DataFrame operators: audit columns, key deduplication, ranking."""
