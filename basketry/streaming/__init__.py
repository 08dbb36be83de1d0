"""Structured Streaming jobs. Their final tables do not depend on how the input is split into micro-batches."""
