"""Preparation of text corpora for language-model training: archives, text extraction,
filtering, deduplication, tokens and packing."""
