"""Structured Streaming jobs: the restartable trip metrics job, its
dead-letter side job, a raw topic scan and streaming trip deduplication."""
