"""Idempotent, multi-step batch jobs that maintain stored tables."""
