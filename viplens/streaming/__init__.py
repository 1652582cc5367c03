"""Structured Streaming forms of the jobs: the same plans over the live topic."""
