"""Batch jobs that read input folders, apply operators and publish a layer."""
