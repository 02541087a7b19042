"""Structured Streaming jobs: the incremental sales fact and per-day revenue."""
