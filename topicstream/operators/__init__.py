"""Reusable DataFrame operators that maintain parallelism under key skew."""
