"""Structured Streaming jobs over the sales and customer feeds."""
