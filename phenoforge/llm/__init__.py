"""Corpus preparation for language-model training: tokens, filters, duplicates, packing, search."""
