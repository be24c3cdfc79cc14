"""Idempotent batch jobs that build, update and repair stored tables."""
