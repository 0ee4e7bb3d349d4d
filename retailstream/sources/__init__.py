"""Data sources: feed directories, topics and SQL databases."""
