"""Idempotent batch jobs: each can be rerun at any time and produces the same tables."""
