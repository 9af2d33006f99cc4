"""Structured Streaming jobs over the live feed of result edits."""
