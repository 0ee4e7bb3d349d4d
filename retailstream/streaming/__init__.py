"""The warehouse's Structured Streaming jobs."""
