"""Batch jobs that write to a warehouse. Each is safe to interrupt and rerun."""
