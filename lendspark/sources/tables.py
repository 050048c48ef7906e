"""Readers for the raw tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendspark.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``name.parquet`` file or folder."""
    return os.path.join(root, f"{name}.parquet")


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _compatible(stored.elementType, declared.elementType)
    if isinstance(declared, (T.LongType,)):
        return isinstance(stored, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if isinstance(declared, T.DoubleType):
        return isinstance(stored, (T.DoubleType, T.FloatType))
    return type(stored) is type(declared)


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` when a declared column is absent or mistyped."""
    have = {f.name: f.dataType for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {missing}")
    bad = [f.name for f in declared.fields if not _compatible(have[f.name], f.dataType)]
    if bad:
        raise SchemaMismatch(f"{name}: column(s) {bad} do not have the declared type")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    The stored footer schema is checked first (a metadata read), so a missing
    column fails loudly instead of reading as NULL.  Only declared columns are
    read; Catalyst prunes further to what the query uses.
    """
    declared = schema or TABLES[name]
    path = table_path(root, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def stream_table(spark: SparkSession, root: str, name: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Read table ``name`` of ``root`` as a stream of its files, with the declared schema.

    A table stored as a folder is streamed by its files; a table stored as a
    single file is picked out of ``root`` with a file-name filter.  A micro-batch
    takes files, oldest first, up to ``bytes_per_trigger``: each batch loads and
    saves state in every partition, so one per small file would take far longer.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name]).option("maxBytesPerTrigger", bytes_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
