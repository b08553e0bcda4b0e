"""Structured Streaming jobs. All of them resume after a restart without data loss or duplicates."""
