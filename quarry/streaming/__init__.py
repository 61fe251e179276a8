"""Structured Streaming versions of the incremental jobs (word counts, movie stats, feeds)."""
