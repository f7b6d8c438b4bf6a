"""Readers for delivered source files, the raw line archive and Parquet input directories."""
