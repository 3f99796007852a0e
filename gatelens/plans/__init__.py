"""Batch jobs that read input data, run operators and models, and write output tables."""
