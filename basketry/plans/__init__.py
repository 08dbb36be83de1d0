"""Query plan utilities that keep work distributed: checkpointing, size checks, row numbering and partitioning."""
