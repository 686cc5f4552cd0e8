"""Batch jobs that read input paths, apply transformation plans and write the results."""
