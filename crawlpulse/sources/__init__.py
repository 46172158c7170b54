"""Readers and writers for snapshot rows and landed crawl files."""
