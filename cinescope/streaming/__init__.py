"""Structured Streaming over the rating topic: scoring, landing events, de-duplication and windows."""
