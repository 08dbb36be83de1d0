"""Readers and writers for text files, Parquet tables, itemset and rule stores, and versioned tables."""
