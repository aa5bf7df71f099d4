"""Structured Streaming jobs that incrementally update persistent tables as files arrive."""
