"""Predefined queries that take ``(spark, folder)`` for a folder of tables and return a DataFrame.

Queries that modify tables run their job in a new scratch warehouse, so the input folder is only
read. Where a result can be expressed in SQL, a constant next to the query holds the DuckDB
reference SQL, and the tests compare the two.
"""
