"""Preparing text corpora for language-model training: extraction, cleaning, dedup, packing."""
