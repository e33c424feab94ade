"""Structured Streaming jobs: booking, billing, item admission, summary upkeep and access audit."""
