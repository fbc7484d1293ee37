"""Preparation of text corpora for training: filtering, deduplication, mixing, packing and search."""
