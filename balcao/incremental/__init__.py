"""Incremental updates of stored tables from daily loads, without a full rebuild."""
