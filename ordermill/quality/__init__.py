"""Data quality checks for source tables, extracts, the lake and the export schedule."""
