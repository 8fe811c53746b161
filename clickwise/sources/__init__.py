"""Readers for the lake, raw Kafka records and dropped text files."""
