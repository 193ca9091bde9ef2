"""Structured Streaming jobs over the order feed and over newly loaded facts."""
