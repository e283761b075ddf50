"""Structured Streaming jobs over the second-source sales feed and the order feed."""
