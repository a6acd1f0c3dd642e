"""Batch jobs that keep stored tables up to date. Every job is safe to rerun after an interruption."""
