"""Batch job entry points. Each applies plans to stored tables and is safe to rerun after a failure."""
