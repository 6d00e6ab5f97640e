"""Batch jobs and reports, organized by domain.

In each package, ``queries`` contains the entry points, which take a SparkSession and a data directory. The other
modules implement the logic as DataFrame transformations. The ``.sql`` files contain equivalent DuckDB queries, and
the tests compare the results of the two.
"""
