"""Structured Streaming jobs over the paper message stream.

Message transforms take any DataFrame with the message columns, so the same
code serves a batch read, a file stream and a Kafka stream.
"""
