"""Structured Streaming jobs: incremental archiving and the newest reading per supply point."""
