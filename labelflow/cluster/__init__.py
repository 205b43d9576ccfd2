"""Scalable utilities for all jobs: shared storage, table size estimation, joins and sorts."""
