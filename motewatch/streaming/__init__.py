"""Structured Streaming queries and the code that runs them."""
