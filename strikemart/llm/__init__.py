"""Preparation of text corpora for language-model training: tokenising, deduplication, filtering and packing."""
