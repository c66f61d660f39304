"""Structured Streaming jobs over the live rating feed and rating files in a landing directory."""
