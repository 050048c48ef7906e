"""Import of raw tables delivered as CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.sources.tables import SchemaMismatch


def read_named_csv(spark: SparkSession, path: str, schema: T.StructType, spare_columns: int = 30) -> DataFrame:
    """Read the declared columns of all CSV files under ``path``, found by the header of each file.

    Files may order their columns differently and hold up to ``spare_columns``
    others.  Quoted text is kept exactly, line breaks and outer blanks
    included; nothing between two commas is null, a pair of quotes is empty text.
    A header without a declared column raises :class:`SchemaMismatch`; a value
    that isn't of its declared type fails the job.
    """
    width = len(schema) + spare_columns
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    rows = (spark.read.schema(cells).option("multiLine", True).option("escape", '"').option("nullValue", "\0")
            .option("encoding", "UTF-8").csv(path))
    # With multiLine a file is read by one task from its start, so its first row is the header.
    rows = rows.select(F.array(*cells.fieldNames()).alias("cells"), F.col("_metadata.file_path").alias("file"),
                       F.monotonically_increasing_id().alias("at"))
    # A file's header is kept as one number per declared column, 0 if it lacks it: texts would need a sort of all rows.
    places = [F.min_by(F.array_position("cells", F.lit(f.name)).cast("int"), "at").alias(f"_{i}") for i, f in enumerate(schema)]
    headers = rows.groupBy("file").agg(F.min("at").alias("first"), *places).select(
        "file", "first", F.array(*[F.col(f"_{i}") for i in range(len(schema))]).alias("places"))
    lacking = headers.where(F.array_contains("places", 0)).first()
    if lacking:
        names = [f.name for f, place in zip(schema, lacking["places"]) if not place]
        raise SchemaMismatch(f"{lacking['file']}: the header lacks {names}")
    # One row per file, so every task gets all of them and the rows stay where they were read.
    found = rows.join(F.broadcast(headers), "file").where(F.col("at") > F.col("first"))
    columns = []
    for i, f in enumerate(schema):
        text = F.get("cells", F.get("places", F.lit(i)) - 1)
        value = text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)
        wrong = F.raise_error(F.concat(F.lit(f"{f.name} isn't {f.dataType.simpleString()}: "), text)).cast(f.dataType)
        columns.append(F.when(text.isNotNull() & value.isNull(), wrong).otherwise(value).alias(f.name))
    return found.select(*columns)
