"""In-memory kernels that process one bounded chunk at a time. Spark handles partitioning, shuffling and aggregation."""
