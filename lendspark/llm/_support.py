"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lendspark.session import work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return it as a table read back.

    Steps that are used more than once are cut here: a lost executor costs a
    re-read of the shared files, never a recomputation of what came before.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/corpus/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def text_blocks(texts: Iterable[str | None], limit: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of ``texts`` of about ``limit`` characters, with the index of the first.

    Bounds the memory of array work on one Arrow batch; a longer text is a run
    of its own and stays whole.  Nulls become empty texts.
    """
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > limit:
            yield start, run
            start, size, run = i, 0, []
        run.append(text)
        size += len(text)
    if run:
        yield start, run
