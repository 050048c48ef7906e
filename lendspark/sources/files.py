"""File sinks and their read-back: delimited text, JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """Write delimited text with a header, replacing what ``path`` held.

    Doubles are written with Java's shortest round-trip text, so reading them
    back with a declared schema gives the same values.  Blanks around text are
    kept; empty text is written in quotes, NULL as nothing.
    """
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text with a header and a declared schema (no inference).

    A field with nothing in it is NULL; one that is quoted and empty is empty text.
    """
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("escape", '"').option("nullValue", "\0").csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON lines, one object per row, with null fields kept as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines with a declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark uses for it."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
