"""Batch jobs that run operators and models and persist their output. Every job is safe to rerun."""
