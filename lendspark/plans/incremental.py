"""Incremental upkeep of the feature table as transactions arrive.

Arrivals are split into loads, in the order in which they reached the platform
(``recu_le``).  Each load lands its rows in a transaction store and recomputes
the transaction features of only the clients it touched, once for all loads that
wait.  A run
ends by merging these updates into the stored feature table by ``client_id``,
with each client's current profile and telecom usage, so that the table equals
a full rebuild.  The latest ``recu_le`` applied is recorded with every load: a
rerun takes only what arrived since, also later on the same day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.dates import utc_day
from lendspark.operators import matrix as M
from lendspark.operators.transactions import DEFAULT_AS_OF, FEATURE_COLUMNS, together_by_client, transaction_features
from lendspark.plans._common import load
from lendspark.session import output_dir
from lendspark.sources.files import path_exists

FIRST_LOAD_BEFORE = dt.date(2024, 6, 1)
UPSERT_COLUMNS = ("client_id", "nb_transactions_total", "montant_total_xof", "recence_jours", "nb_tx_30j", "nb_tx_180j",
                  "regularite_mensuelle", "tendance_activite", "bon_payeur")

def _arrived() -> Column:
    """When the latest row of a load arrived, in microseconds."""
    return F.coalesce(F.max(F.unix_micros("recu_le")), F.lit(0)).alias("arrived")


def last_applied(spark: SparkSession, base: str) -> tuple[int, int] | None:
    """Number of the last load applied and its latest ``recu_le`` in microseconds; None before the first."""
    if not path_exists(spark, f"{base}/applied"):
        return None
    return tuple(spark.read.parquet(f"{base}/applied").agg(F.max("number"), F.max("arrived")).first())


def apply_first_load(spark: SparkSession, base: str, rows: DataFrame, as_of=DEFAULT_AS_OF) -> None:
    """Land the first load's rows and store the transaction features of its clients.

    A load that was interrupted is applied again and replaces what the first attempt wrote.
    """
    landed = f"{base}/store/load=0"
    rows.select(*FEATURE_COLUMNS, "recu_le").write.mode("overwrite").parquet(landed)
    new = spark.read.parquet(landed)
    # No feature row comes from rows without a client; left out here, both groupings below share one shuffle.
    known = together_by_client(new.where(F.col("client_id").isNotNull()))
    transaction_features(known, as_of).write.mode("overwrite").parquet(f"{base}/updates/load=0")
    new.agg(F.lit(0).alias("number"), _arrived()).write.mode("append").parquet(f"{base}/applied")


def history_of(touched: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored transactions of the clients in ``touched``, which has one row per client.

    Only the clients are held in memory, as a hash table: their transactions
    stream past it unsorted, and those of a very large client are then split.
    """
    found = stored.join(touched.select("client_id").hint("shuffle_hash"), "client_id", "left_semi")
    return together_by_client(found)


def apply_loads(spark: SparkSession, base: str, rows: DataFrame, first: int, last: int, as_of=DEFAULT_AS_OF) -> None:
    """Land the rows of the loads ``first`` to ``last`` (column ``load``) and refresh the clients that they touched.

    Each load is stored and recorded by itself.  A client's features are computed
    once, with the last of these loads that touched it: the feature table is merged
    after them all, so earlier states would be replaced unread.  Loads that were
    interrupted are applied again under the same numbers and replace what the first
    attempt wrote.
    """

    def save(df: DataFrame, name: str) -> None:
        df.hint("rebalance", "load").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "load").parquet(f"{base}/{name}")

    save(rows.select(*FEATURE_COLUMNS, "recu_le", "load"), "store")
    stored = spark.read.parquet(f"{base}/store").where(F.col("load") <= last)
    new = stored.where(F.col("load") >= first)
    touched = new.groupBy("client_id").agg(F.max("load").alias("load"))
    save(transaction_features(history_of(touched, stored), as_of).join(touched, "client_id"), "updates")
    new.groupBy(F.col("load").alias("number")).agg(_arrived()).write.mode("append").parquet(f"{base}/applied")


def _merge_updates(spark: SparkSession, base: str, number: int) -> DataFrame:
    """Transaction features of every client after load ``number``, stored as the start of the next merge."""
    merged = f"{base}/merged"
    rows = spark.read.parquet(f"{base}/updates").where(F.col("load") <= number)
    if path_exists(spark, merged):
        earlier = spark.read.parquet(merged)
        start = earlier.agg(F.max("load")).first()[0]
        if start == number:
            return earlier.where(F.col("load") == number).drop("load")
        rows = rows.where(F.col("load") > start).unionByName(earlier.where(F.col("load") == start))
    newest = rows.groupBy("client_id").agg(F.max("load").alias("load"))
    rows.join(newest, ["client_id", "load"]).drop("load").write.mode("overwrite").parquet(f"{merged}/load={number}")
    return spark.read.parquet(f"{merged}/load={number}")


def upsert_client_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, days_per_load: int = 1) -> DataFrame:
    """Apply all transactions that arrived since the last run; return the current feature table.

    The first load holds what arrived before June 2024, and rows without an
    arrival time; later ones hold ``days_per_load`` arrival days each.  A
    larger number stores a long backlog in fewer parts, with the same result.  The stored table ``table`` has all 39 features.
    """
    base = output_dir(spark, root, "client_features")
    tx = load(spark, root, "momo_tx").select(*FEATURE_COLUMNS, "recu_le")
    day = utc_day(F.col("recu_le"))
    if last_applied(spark, base) is None:
        apply_first_load(spark, base, tx.where(F.coalesce(day < F.lit(FIRST_LOAD_BEFORE), F.lit(True))), as_of)
    number, arrived = last_applied(spark, base)
    mark = F.timestamp_micros(F.lit(arrived))
    # Others may have arrived in the same microsecond as the last row applied.
    known = spark.read.parquet(f"{base}/store").where(F.col("recu_le") == mark).select("tx_id")
    later = tx.where(F.col("recu_le") >= mark).join(known, "tx_id", "left_anti").withColumn("_day", day).cache()
    days = sorted(r[0] for r in later.select("_day").distinct().collect())  # one small row per arrival day
    if days:
        numbers = [(d, number + 1 + i // days_per_load) for i, d in enumerate(days)]
        loads = spark.createDataFrame(numbers, "_day date, load int")
        first, number = number + 1, numbers[-1][1]
        apply_loads(spark, base, later.join(F.broadcast(loads), "_day"), first, number, as_of)
    later.unpersist()
    features = _merge_updates(spark, base, number)
    table = M.join_features(load(spark, root, "borrowers"), features, load(spark, root, "telco_usage"))
    table.write.mode("overwrite").parquet(f"{base}/table")
    return spark.read.parquet(f"{base}/table").select(*UPSERT_COLUMNS)
