"""Structured Streaming jobs over the live sighting and pair feeds."""
