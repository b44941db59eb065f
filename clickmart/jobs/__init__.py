"""Batch jobs that keep a warehouse up to date. Each is safe to rerun after an interruption."""
