"""Structured Streaming jobs over the sales and promotion-version streams."""
