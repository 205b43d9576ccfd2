"""Batch jobs: each reads its input, applies operators, writes its output and logs the run."""
