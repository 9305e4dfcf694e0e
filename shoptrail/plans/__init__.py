"""Batch jobs: each reads its input, runs the operators and writes tables."""
