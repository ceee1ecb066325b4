"""Structured Streaming jobs that keep small result tables current as input files arrive."""
