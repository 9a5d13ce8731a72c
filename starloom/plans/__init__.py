"""Idempotent, multi-step batch jobs that write to a warehouse."""
