"""Predefined queries and jobs over a directory of trading desk tables.

Each takes ``(spark, data_dir)`` plus optional settings, and returns a DataFrame. Jobs that write
tables take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.
The ``sql`` directory reimplements most of them in plain SQL as an independent check.
"""
