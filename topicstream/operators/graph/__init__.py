"""Iterative join-based graph algorithms that truncate lineage via the shared checkpoint folder."""
