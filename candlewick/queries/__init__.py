"""Predefined queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

A query that needs stored tables creates a new store in the shared scratch directory and returns what it wrote there.
The ``*_sql`` modules define the expected results in DuckDB SQL; the tests compare the two.
"""
