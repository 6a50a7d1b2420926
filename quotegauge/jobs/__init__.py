"""Batch jobs that load, maintain, export and query stores."""
