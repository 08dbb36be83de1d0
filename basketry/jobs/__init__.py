"""Batch jobs that read inputs, apply operators, publish outputs and report run metrics."""
