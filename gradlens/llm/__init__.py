"""Preparation of training data for language models: tokens, filters, duplicates, search, packing."""
