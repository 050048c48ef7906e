"""End-to-end jobs over a folder of raw tables, one function per query.

Each public job takes ``(spark, root)`` where ``root`` is a folder holding one
Parquet file (or folder) per table, and returns a DataFrame.
"""
