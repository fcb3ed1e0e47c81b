"""Text deduplication: near-duplicates, repeated passages and test set contamination."""
