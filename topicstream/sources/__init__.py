"""Data sources and sinks: raw files, typed tables, the store and message channels."""
