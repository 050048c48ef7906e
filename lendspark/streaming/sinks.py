"""Idempotent micro-batch sinks.

``foreachBatch`` may run a micro-batch again after a failure.  Every batch
writes to its own ``batch_id=<n>`` folder in overwrite mode, so a replay
replaces its earlier attempt instead of adding to it; readers see the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.sources.files import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``path/batch_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """All batches written under ``path`` (with a ``batch_id`` column), or None when nothing was written."""
    if not path_exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except Exception as exc:  # an empty sink folder has no files to infer from
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
