"""Operators for preparing text corpora: filtering, near-duplicates, scoring, mixing, packing."""
