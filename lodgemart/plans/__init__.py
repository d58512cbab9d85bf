"""Batch jobs, grouped by domain. Each takes a SparkSession and a source and returns a DataFrame.

Where a domain's results can be expressed in SQL, its ``sql.py`` holds the equivalent DuckDB
queries. The jobs never run them; the tests use them as an independent reference implementation.
"""
