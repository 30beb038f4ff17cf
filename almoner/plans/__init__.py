"""Batch jobs, with one package per subject area.

In each package, ``jobs.py`` contains the entry points, which take a SparkSession and a directory of raw tables.
The other modules implement the logic as DataFrame transformations, and ``sql/`` contains the DuckDB reference
queries that produce the expected results for the tests.
"""
