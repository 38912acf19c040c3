"""Readers and writers for Parquet inputs, game directories, the persistent store and databases."""
