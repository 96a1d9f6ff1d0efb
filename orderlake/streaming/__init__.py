"""Structured Streaming jobs that land order changes and keep Silver orders current."""
