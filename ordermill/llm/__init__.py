"""Operators that turn a raw text corpus into training data for language models.

``tokens`` encodes, stores and packs token IDs; ``dedup`` detects duplicates, repeated passages and
test set contamination; ``scoring`` scores language, quality and likelihood; ``html`` extracts
articles from web pages. All build on ``core``. Nothing else in the library depends on this package.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` and follow these
conventions. Every row is a document, even if its ID is null or duplicated. Null text is treated as
empty. Texts are processed in full. Other columns are ignored, regardless of name. Empty input
produces an empty result with the usual schema.
"""
