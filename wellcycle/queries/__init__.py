"""Predefined queries. Each takes a SparkSession and the directory of input tables, and returns a DataFrame.

Queries that write output use a new store in the shared directory. Modules ending in ``_sql`` contain the equivalent
DuckDB SQL, which the tests use as a reference.
"""
