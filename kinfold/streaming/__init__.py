"""Structured Streaming jobs that keep match lists and transcripts current as rows arrive."""
