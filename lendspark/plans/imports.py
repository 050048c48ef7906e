"""Import jobs: raw tables delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lendspark.sources.csv_import import read_named_csv
from lendspark.sources.schemas import TABLES

RAW_TABLES = ("borrowers", "momo_tx", "telco_usage")


def import_raw_csv(spark: SparkSession, folder: str, out: str, tables=RAW_TABLES) -> None:
    """Import ``folder/<table>/*.csv`` into typed Parquet tables ``out/<table>.parquet``, replacing earlier ones.

    ``out`` is then a data folder that all jobs can read.
    """
    for name in tables:
        read_named_csv(spark, f"{folder}/{name}", TABLES[name]).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
