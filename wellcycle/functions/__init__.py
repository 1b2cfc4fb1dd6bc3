"""Builders for scalar and aggregate SQL expressions.

Every function takes and returns Spark SQL expression strings, for use with ``selectExpr``, ``filter`` and ``expr``.
Most are applied to 77 columns at once, and parsing one string per column is far cheaper than building a tree of
``Column`` objects.
"""
