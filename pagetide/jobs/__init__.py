"""Batch jobs that write to a warehouse. All are safe to retry after a failure."""
