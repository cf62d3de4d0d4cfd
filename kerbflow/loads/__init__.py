"""Idempotent batch jobs that maintain tables."""
