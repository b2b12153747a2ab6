"""Corpus preparation for language-model training: scoring, deduplication, filtering and packing of documents."""
