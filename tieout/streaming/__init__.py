"""Structured Streaming jobs that incrementally update a warehouse as feed files arrive."""
