"""Preparing text corpora for training: cleaning, deduplication, mixing and packing."""
