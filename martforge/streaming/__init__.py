"""Structured Streaming jobs over cart and user document deliveries."""
