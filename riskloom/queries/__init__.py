"""Predefined queries over a directory of the standard tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write artifacts, such as fitted state or submission files, also take an ``output`` directory.
Where a result can be expressed in plain SQL, the query is followed by an independent DuckDB reference
implementation, and the tests compare the two.
"""
