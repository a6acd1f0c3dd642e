"""Output storage: stored tables, the shared scratch directory, and relational databases."""
