"""Continuously maintained tables built on Structured Streaming."""
