"""Preparing text for language-model training: cleaning, deduplication, filtering, counting and packing."""
