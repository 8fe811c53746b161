"""Structured Streaming jobs: ingest to the lake, report streams, stateful views."""
