"""Batch jobs that update or publish a persistent store, each in a single commit."""
