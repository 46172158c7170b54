"""Reusable DataFrame -> DataFrame steps over clean snapshots."""
