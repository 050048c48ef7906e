"""Shared helpers of the jobs: table loading and parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.sources.tables import read_table


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the data folder ``root``, with its declared schema."""
    return read_table(spark, root, name)


def load_sql(name: str) -> str:
    """Text of the reference SQL ``sql/<name>.sql`` that states a query's result."""
    import os

    with open(os.path.join(os.path.dirname(__file__), "sql", f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
