"""Corpus preparation for language-model training: quality, dedup, privacy, language and packing jobs."""
