"""Structured Streaming versions of the export and its reports.

These jobs do not set watermarks: late data is never dropped, and duplicates are detected no matter
how long after the original they arrive.
"""
