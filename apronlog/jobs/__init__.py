"""Batch jobs. Each reads its input paths, writes to new locations and returns the data it wrote."""
