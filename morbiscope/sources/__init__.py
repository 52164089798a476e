"""Readers and writers for Parquet inputs, text extracts, databases, exports and stored tables."""
