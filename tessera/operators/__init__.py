"""Relational building blocks: joins that keep the grain, aggregates, ranks and set operations."""
