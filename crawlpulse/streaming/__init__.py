"""Structured Streaming jobs over crawl files landing in a folder."""
