"""Data-quality and profiling views of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.dates import as_date, utc_day
from lendspark.functions.lookups import region_tier
from lendspark.operators.transactions import TX_TYPES, distinct_transactions, with_calendar

OTHER_TYPE = "autre"


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column, in one pass.

    Distinct counts are exact (``count(DISTINCT)`` per column, planned by
    Spark as an expand-and-aggregate, so no column's values meet in one task).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"d__{c}"))
    one = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls"),
                               F.col(f"d__{c}").alias("distinct_values")) for c in df.columns])
    out = one.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(cells))
    return out.select("table_name", "column_name", "rows", "nulls", "distinct_values",
                      F.try_divide(F.col("nulls").cast("double"), F.col("rows").cast("double")).alias("null_share"))


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, stacked."""
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])


def orphan_references(clients: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows and ids without a borrower, and ids that match after trim and lower-case."""
    ids = clients.select("client_id").distinct()
    norm = clients.select(F.lower(F.trim(F.col("client_id"))).alias("_norm")).distinct()
    parts = []
    for name, df in tables.items():
        refs = df.groupBy("client_id").agg(F.count(F.lit(1)).alias("_n"))
        orphans = refs.join(ids, "client_id", "left_anti")
        flagged = orphans.join(norm, F.lower(F.trim(F.col("client_id"))) == F.col("_norm"), "left")
        per_id = flagged.groupBy("client_id").agg(F.first("_n").alias("_n"), F.max(F.col("_norm").isNotNull()).alias("_near"))
        parts.append(per_id.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_ids"),
            F.count_if(F.col("_near")).alias("near_match_ids"),
        ))
    return reduce(DataFrame.unionByName, parts)


def duplicate_delivery_report(tables: dict[str, tuple[DataFrame, str]], ignore=("received_at",)) -> DataFrame:
    """Per table and key: stored rows, distinct keys, extra rows, repeated and conflicting keys.

    Rows of a key are compared through the count of distinct full-row values
    (``received_at`` excluded), computed by aggregation, not by pairing rows.
    """
    parts = []
    for name, (df, key) in tables.items():
        cols = [c for c in df.columns if c not in ignore and c != key]

        def canon(c):
            t = dict(df.dtypes)[c]
            if t in ("double", "float"):
                return F.when(F.isnan(F.col(c)), F.lit("NaN")).otherwise(F.col(c).cast("string"))
            return F.to_json(F.struct(F.col(c).alias("v"))) if t.startswith(("array", "struct", "map")) else F.col(c).cast("string")

        row = F.to_json(F.array(*[F.struct(canon(c).alias("v")) for c in cols]))
        per_key = df.select(key, row.alias("_row")).groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"), F.count_distinct("_row").alias("_variants"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.sum("_n").cast("long").alias("stored_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("extra_rows"),
            F.count_if(F.col("_n") > 1).alias("repeated_keys"),
            F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
        ))
    return reduce(DataFrame.unionByName, parts)


def late_arrival_report(tx: DataFrame, late_days: int = 1) -> DataFrame:
    """Per arrival day: rows arrived, late ones (lag > ``late_days``), undated, largest lag."""
    t = with_calendar(distinct_transactions(tx, ("tx_id", "date", "recu_le")))
    t = t.withColumn("arrival_day", utc_day(F.col("recu_le"))).withColumn("lag", F.datediff("arrival_day", "day"))
    return t.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count_if(F.col("lag") > late_days).alias("late"),
        F.count_if(F.col("day").isNull()).alias("undated"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def daily_type_volume(tx: DataFrame, types=TX_TYPES) -> DataFrame:
    """Count and amount per valid day and type (unknown or NULL types grouped as ``autre``)."""
    t = with_calendar(distinct_transactions(tx)).where(F.col("day").isNotNull())
    kind = F.when(F.col("type_tx").isin(*types), F.col("type_tx")).otherwise(F.lit(OTHER_TYPE))
    return t.groupBy(F.col("day"), kind.alias("type")).agg(
        F.count(F.lit(1)).alias("n_tx"), F.coalesce(F.sum("montant_xof"), F.lit(0.0)).alias("amount"))


def top_accounts_by_volume(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the largest total amount and their share of all amounts.

    The per-client totals are partial aggregates; ``orderBy().limit(k)`` is a
    top-k that keeps ``k`` rows per task, so only ``k`` rows reach the end.
    """
    t = distinct_transactions(tx)
    per = t.groupBy("client_id").agg(F.coalesce(F.sum("montant_xof"), F.lit(0.0)).alias("total"),
                                    F.count(F.lit(1)).alias("n_tx"))
    grand = t.agg(F.sum("montant_xof").alias("g")).select("g").scalar()
    top = per.orderBy(F.col("total").desc(), F.col("client_id").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col("client_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "client_id", "total", "n_tx",
                      F.try_divide(F.col("total"), grand).alias("share"))


def approx_active_clients_per_month(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct clients per month (relative std ``rsd``), exact row counts."""
    t = with_calendar(distinct_transactions(tx)).where(F.col("mois").isNotNull())
    return t.groupBy("mois").agg(F.approx_count_distinct("client_id", rsd).alias("active_clients"),
                                 F.count(F.lit(1)).alias("n_rows"))


def approx_amount_quantiles(tx: DataFrame, types=TX_TYPES, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches of amounts per known type (rank error about 1/accuracy)."""
    t = distinct_transactions(tx).where(F.col("type_tx").isin(*types) & F.col("montant_xof").isNotNull())
    q = F.percentile_approx("montant_xof", [0.5, 0.9, 0.99], accuracy)
    agg = t.groupBy("type_tx").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("type_tx", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def label_rate_by_segment(clients: DataFrame) -> DataFrame:
    """Good-payer share per profile and urbanisation tier."""
    c = clients.withColumn("tier_urbain", region_tier(F.col("region")))
    agg = c.groupBy("profil", "tier_urbain").agg(F.count(F.lit(1)).alias("clients"),
                                                 F.count_if(F.col("bon_payeur") == 1).alias("good"))
    return agg.withColumn("rate", F.col("good") / F.col("clients"))


def value_distribution(clients: DataFrame, columns=("bon_payeur", "profil", "region", "operateur")) -> DataFrame:
    """Frequency of each value of the given columns, ranked most frequent first."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = clients.select(F.inline(cells))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w))


def dataset_summary(clients: DataFrame, tx: DataFrame, telco: DataFrame, n_features: int) -> DataFrame:
    """One row: table sizes, mean amount, first and last valid day, matrix shape."""
    t = with_calendar(distinct_transactions(tx))
    tx_row = t.agg(F.count(F.lit(1)).alias("n_tx"), F.avg("montant_xof").alias("mean_amount"),
                   F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    n_clients = clients.select(F.count(F.lit(1))).scalar()
    n_telco = telco.select(F.count_distinct("client_id")).scalar()
    return tx_row.select(
        n_clients.alias("n_clients"), "n_tx", n_telco.alias("n_telco"), "mean_amount", "first_day", "last_day",
        n_clients.alias("matrix_rows"), F.lit(n_features).cast("int").alias("matrix_cols"),
    )


def client_lookup(requested: DataFrame, clients: DataFrame, tx: DataFrame) -> DataFrame:
    """For requested ids: whether a borrower matches, its profile and region, and its transaction count."""
    ids = requested.select("client_id").distinct()
    prof = clients.select("client_id", "profil", "region", F.lit(True).alias("_in"))
    counts = distinct_transactions(tx).groupBy("client_id").agg(F.count(F.lit(1)).alias("n_tx"))
    j = ids.join(prof, "client_id", "left").join(counts, "client_id", "left")
    found = F.coalesce(F.col("_in"), F.lit(False))
    return j.select("client_id", found.alias("in_borrowers"), "profil", "region",
                    F.coalesce(F.col("n_tx"), F.lit(0)).cast("long").alias("n_tx"), found.alias("scorable"))


def transaction_ingest(tx: DataFrame, types=TX_TYPES) -> tuple[DataFrame, DataFrame]:
    """Split distinct transactions into clean typed rows and quarantined rows with one reason."""
    t = with_calendar(distinct_transactions(tx, tuple(tx.columns)))
    reason = (
        F.when(F.col("day").isNull(), F.lit("bad_date"))
        .when(F.col("montant_xof").isNull() | (F.col("montant_xof") < 0), F.lit("bad_amount"))
        .when(F.col("heure").isNull() | ~F.col("heure").between(0, 23), F.lit("bad_hour"))
        .when(~F.coalesce(F.col("type_tx").isin(*types), F.lit(False)), F.lit("bad_type"))
    )
    t = t.withColumn("reason", reason)
    clean = t.where(F.col("reason").isNull()).select(
        "tx_id", "client_id", F.col("day").alias("date"), "mois", "heure", "type_tx", "montant_xof", "operateur",
        "region", "recu_le")
    bad = t.where(F.col("reason").isNotNull()).select("tx_id", "reason", F.col("date").alias("date_text"))
    return clean, bad


def month_ends(first: str, last: str, spark) -> DataFrame:
    """Last day of each month from ``first`` to ``last`` (a small calendar)."""
    seq = F.sequence(as_date(first), as_date(last), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(seq).alias("m")).select(F.last_day("m").alias("snapshot"))
