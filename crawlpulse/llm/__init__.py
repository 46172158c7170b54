"""Preparing text corpora for language-model training: cleaning, deduplicating, scoring and mixing documents."""
