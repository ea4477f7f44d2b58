"""Structured Streaming jobs over landed files and fetch logs."""
