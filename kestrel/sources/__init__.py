"""Readers and writers: Parquet tables, LIBSVM lines, delimited text, basket lines."""
