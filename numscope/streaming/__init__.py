"""Structured Streaming jobs over scoring requests and reported rates."""
