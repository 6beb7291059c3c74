"""Batch jobs that read from and write to storage, and the pipelines that run them in order."""
