"""Structured Streaming jobs over the order-line feed and CSV landing folders."""
