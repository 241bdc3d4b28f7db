"""Operators that prepare text corpora for training: quality, duplicates, leaks, secrets, tokens."""
