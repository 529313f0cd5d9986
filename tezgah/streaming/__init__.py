"""Structured Streaming over the raw order feed."""
