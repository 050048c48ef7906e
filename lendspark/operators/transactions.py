"""Per-client mobile-money features.

All features come from one wide ``groupBy(client_id)`` over transactions that
are first de-duplicated on ``tx_id`` (redelivered rows are identical copies).
Aggregates are partial-then-final, so a very active account is folded on the
map side and never lands whole in one task.  Only the monthly regularity needs
a second grouping, over (client, month) counts.

Conventions (shared by every feature):

* a day is valid only as ISO ``yyyy-MM-dd`` text;
* windows hold rows dated on or after ``as_of - d`` and have no upper bound;
* ratios are rounded half to even at 4 places; statistics are not.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.dates import as_date, iso_date, month_start
from lendspark.functions.numeric import clip, r4, safe_div
from lendspark.session import parallelism

DEFAULT_AS_OF = _dt.date(2024, 7, 1)

# The seven transaction types, spelled as the platform writes them.
TX_TYPES = (
    "retrait",
    "dépôt",
    "transfert_envoi",
    "transfert_reçu",
    "paiement_marchand",
    "paiement_facture",
    "épargne",
)
SAVINGS_TYPE = "épargne"
TRANSFER_IN, TRANSFER_OUT = "transfert_reçu", "transfert_envoi"
WINDOW_DAYS = (30, 90, 180)
BUSINESS_HOURS = (8, 18)

# The 24 transaction features, in model order.
TRANSACTION_FEATURES = (
    "recence_jours", "nb_transactions_total", "montant_total_xof",
    "montant_moyen_xof", "montant_median_xof", "montant_std_xof", "montant_max_xof", "montant_min_xof",
    "volatilite_montant",
    "mois_actifs", "tx_mois_moyen", "regularite_mensuelle",
    "ratio_epargne", "ratio_transferts",
    "nb_tx_30j", "montant_sum_30j", "nb_tx_90j", "montant_sum_90j", "nb_tx_180j", "montant_sum_180j",
    "tendance_activite",
    "heure_mediane", "heure_std", "ratio_tx_heures_ouvrables",
)


# Columns the features read; copies of a tx_id agree on all of them.
FEATURE_COLUMNS = ("tx_id", "client_id", "date", "heure", "type_tx", "montant_xof")


def distinct_transactions(tx: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """One row per ``tx_id`` (rows sharing a ``tx_id`` are identical copies).

    A ``distinct`` over a fixed column list is a hash aggregate with no
    buffers, combined on the map side; and because no column can be pruned
    below it, every feature branch sees the same de-duplicated relation, so
    Spark shuffles the transactions once and reuses that exchange.
    """
    return tx.select(*columns).distinct()


def together_by_client(tx: DataFrame) -> DataFrame:
    """The columns the features read, with each client's rows in one partition.

    Partial aggregates then hold one row per client instead of one per client
    and partition.  Only a client too large for one partition is split, by
    ``tx_id``.  Copies of a row stay together, so :func:`distinct_transactions`
    needs no other shuffle; it then holds a task's rows twice, hence twice the
    usual number of partitions.
    """
    return tx.select(*FEATURE_COLUMNS).repartitionByRange(2 * parallelism(tx.sparkSession), "client_id", "tx_id")


def with_calendar(tx: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``day`` (strict ISO parse of the date text) and ``mois`` (its month)."""
    day = iso_date(F.col(date_col))
    return tx.withColumn("day", day).withColumn("mois", month_start(F.col("day")))


def transaction_calendar(tx: DataFrame) -> DataFrame:
    """Parsed day and calendar month of each distinct transaction."""
    cal = with_calendar(distinct_transactions(tx))
    return cal.select("tx_id", "client_id", F.col("day").alias("date"), "mois")


def _cutoff(as_of, days: int) -> Column:
    return F.date_sub(as_date(as_of), days)


def _window_aggs(as_of, windows=WINDOW_DAYS) -> list[Column]:
    amount = F.col("montant_xof")
    out = []
    for d in windows:
        inside = F.col("day") >= _cutoff(as_of, d)
        out.append(F.count(F.when(inside & amount.isNotNull(), F.lit(1))).alias(f"nb_tx_{d}j"))
        out.append(F.coalesce(F.sum(F.when(inside, amount)), F.lit(0.0)).alias(f"montant_sum_{d}j"))
    return out


def client_aggregates(tx: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw per-client aggregates behind the transaction features, in one pass.

    Unused aggregates are pruned by Catalyst when a caller selects a subset.
    """
    amount, hour, kind = F.col("montant_xof"), F.col("heure"), F.col("type_tx")
    base = with_calendar(distinct_transactions(tx))
    lo, hi = BUSINESS_HOURS
    return base.groupBy("client_id").agg(
        F.datediff(as_date(as_of), F.max("day")).alias("recence_jours"),
        F.count(F.lit(1)).alias("nb_transactions_total"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("montant_total_xof"),
        F.avg(amount).alias("_amt_mean"),
        F.median(amount).alias("_amt_median"),
        F.stddev_samp(amount).alias("_amt_std"),
        F.max(amount).alias("_amt_max"),
        F.min(amount).alias("_amt_min"),
        F.count_if(kind == F.lit(SAVINGS_TYPE)).alias("_n_savings"),
        F.count_if(kind == F.lit(TRANSFER_IN)).alias("_n_in"),
        F.count_if(kind == F.lit(TRANSFER_OUT)).alias("_n_out"),
        *_window_aggs(as_of),
        F.max(F.col("day") >= _cutoff(as_of, max(WINDOW_DAYS))).alias("_any_180"),
        F.median(hour).alias("_hour_median"),
        F.stddev_samp(hour).alias("_hour_std"),
        F.count_if(hour.between(lo, hi)).alias("_n_business"),
    )


def _zero(col: Column) -> Column:
    return F.coalesce(col, F.lit(0.0))


def _amount_cols(agg: DataFrame) -> list[Column]:
    return [
        _zero(F.col("_amt_mean")).alias("montant_moyen_xof"),
        _zero(F.col("_amt_median")).alias("montant_median_xof"),
        _zero(F.col("_amt_std")).alias("montant_std_xof"),
        _zero(F.col("_amt_max")).alias("montant_max_xof"),
        _zero(F.col("_amt_min")).alias("montant_min_xof"),
    ]


def _volatility() -> Column:
    return F.coalesce(r4(safe_div(F.col("_amt_std"), F.col("_amt_mean"))), F.lit(0.0)).alias("volatilite_montant")


def _savings_ratio() -> Column:
    return r4(F.col("_n_savings") / F.col("nb_transactions_total")).alias("ratio_epargne")


def _transfer_ratio() -> Column:
    r, s = F.col("_n_in").cast("double"), F.col("_n_out").cast("double")
    return r4(r / (s + r + F.lit(1e-9))).alias("ratio_transferts")


def _trend() -> Column:
    n90, n180 = F.col("nb_tx_90j").cast("double"), F.col("nb_tx_180j").cast("double")
    raw = F.lit(2.0) * n90 / (n180 + F.lit(1e-9)) - F.lit(1.0)
    return F.when(F.coalesce(F.col("_any_180"), F.lit(False)), r4(clip(raw, -1.0, 2.0))).otherwise(F.lit(0.0)).alias(
        "tendance_activite"
    )


def _hour_cols() -> list[Column]:
    return [
        _zero(F.col("_hour_median")).alias("heure_mediane"),
        _zero(F.col("_hour_std")).alias("heure_std"),
        r4(F.col("_n_business") / F.col("nb_transactions_total")).alias("ratio_tx_heures_ouvrables"),
    ]


def rfm(tx: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency in days (NULL without a valid day), row count and total amount per client."""
    return client_aggregates(tx, as_of).select("client_id", "recence_jours", "nb_transactions_total", "montant_total_xof")


def amount_stats(tx: DataFrame) -> DataFrame:
    """Mean, exact median, sample std, max and min of non-null amounts; 0 when absent."""
    return client_aggregates(tx).select("client_id", *_amount_cols(None))


def amount_volatility(tx: DataFrame) -> DataFrame:
    """Coefficient of variation of the amounts, rounded; 0 when undefined."""
    return client_aggregates(tx).select("client_id", _volatility())


def monthly_counts(tx: DataFrame) -> DataFrame:
    """Rows per (client, month of a valid day)."""
    base = with_calendar(distinct_transactions(tx)).where(F.col("mois").isNotNull())
    return base.groupBy("client_id", "mois").agg(F.count(F.lit(1)).alias("nb_tx_mois"))


def _monthly_stats(tx: DataFrame) -> DataFrame:
    """Active months, mean and sample std of monthly counts, for every client of ``tx``.

    The client-month counts are grouped without filtering and invalid days are
    excluded by conditional aggregates afterwards: a filter on the month would
    be pushed below the de-duplication and stop this branch from reusing the
    transaction shuffle of the other features.
    """
    per_month = with_calendar(distinct_transactions(tx)).groupBy("client_id", "mois").agg(
        F.count(F.lit(1)).alias("nb_tx_mois"))
    valid = F.col("mois").isNotNull()
    agg = per_month.groupBy("client_id").agg(
        F.count(F.when(valid, F.lit(1))).alias("mois_actifs"),
        F.avg(F.when(valid, F.col("nb_tx_mois"))).alias("tx_mois_moyen"),
        F.stddev_samp(F.when(valid, F.col("nb_tx_mois"))).alias("tx_mois_std"),
    )
    reg = r4(clip(F.lit(1.0) - F.coalesce(F.col("tx_mois_std"), F.lit(0.0)) / F.col("tx_mois_moyen"), 0.0, 1.0))
    return agg.withColumn("regularite_mensuelle", reg)


def monthly_regularity(tx: DataFrame) -> DataFrame:
    """Active months, mean and sample std of monthly counts, and ``1 - std/mean`` in [0, 1].

    One row per client with at least one validly dated row.
    """
    return _monthly_stats(tx).where(F.col("mois_actifs") > 0)


def savings_ratio(tx: DataFrame) -> DataFrame:
    """Share of the client's rows typed exactly ``épargne``."""
    return client_aggregates(tx).select("client_id", _savings_ratio())


def transfer_ratio(tx: DataFrame) -> DataFrame:
    """Received transfers over sent plus received, by count."""
    return client_aggregates(tx).select("client_id", _transfer_ratio())


def trailing_windows(tx: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count (non-null amounts) and sum of amounts in the 30, 90 and 180 days from ``as_of``."""
    cols = [c for d in WINDOW_DAYS for c in (f"nb_tx_{d}j", f"montant_sum_{d}j")]
    return client_aggregates(tx, as_of).select("client_id", *cols)


def activity_trend(tx: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``2 n90 / n180 - 1`` clamped to [-1, 2]; 0 without any dated row in 180 days."""
    return client_aggregates(tx, as_of).select("client_id", _trend())


def hour_stats(tx: DataFrame) -> DataFrame:
    """Exact median and sample std of the hour of day; 0 when undefined."""
    return client_aggregates(tx).select("client_id", *_hour_cols()[:2])


def business_hours_ratio(tx: DataFrame) -> DataFrame:
    """Share of rows with an hour from 8 to 18 inclusive (NULL hours count as outside)."""
    return client_aggregates(tx).select("client_id", _hour_cols()[2])


def transaction_features(tx: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 24 transaction features per client, in model order, as doubles, zero-filled."""
    agg = client_aggregates(tx, as_of)
    wide = agg.select(
        "client_id", "recence_jours", "nb_transactions_total", "montant_total_xof",
        *_amount_cols(agg), _volatility(), _savings_ratio(), _transfer_ratio(),
        *[c for d in WINDOW_DAYS for c in (f"nb_tx_{d}j", f"montant_sum_{d}j")],
        _trend(), *_hour_cols(),
    )
    monthly = _monthly_stats(tx).select("client_id", "mois_actifs", "tx_mois_moyen", "regularite_mensuelle")
    joined = wide.join(monthly, "client_id", "left")
    return joined.select("client_id", *[_zero(F.col(c).cast("double")).alias(c) for c in TRANSACTION_FEATURES])


def type_counts(tx: DataFrame, types=TX_TYPES) -> DataFrame:
    """Rows per client and known type as ``nb_<type>`` columns, zero-filled.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    t = distinct_transactions(tx)
    p = t.groupBy("client_id").pivot("type_tx", list(types)).agg(F.count(F.lit(1)))
    return p.select("client_id", *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).alias("nb_" + v.replace(" ", "_")) for v in types])


def daily_activity(tx: DataFrame) -> DataFrame:
    """Per client and valid day: rows, rows with an amount, and amount sum (partial aggregate)."""
    t = with_calendar(distinct_transactions(tx)).where(F.col("day").isNotNull())
    return t.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count("montant_xof").alias("n_amt"), F.sum("montant_xof").alias("amt"))


def activity_snapshots(tx: DataFrame, snapshots: list, windows=WINDOW_DAYS) -> DataFrame:
    """RFM and trailing-window features as they stood at each snapshot day.

    Only rows dated on or before a snapshot count; features use ``as_of =
    snapshot + 1``.  Rows are first folded to (client, day) totals, which are
    brought together by client; each total is then copied to the snapshots it
    belongs to (at most ``len(snapshots)`` copies, a parameter), and one
    grouping finishes the job in place, so that no copy is shuffled.
    """
    daily = daily_activity(tx).repartition("client_id")
    snaps = F.array(*[as_date(s) for s in sorted(snapshots)])
    e = daily.select("*", F.explode(F.filter(snaps, lambda s: s >= F.col("day"))).alias("snapshot"))
    as_of = F.date_add(F.col("snapshot"), 1)
    aggs = [
        F.datediff(F.date_add(F.col("snapshot"), 1), F.max("day")).alias("recence_jours"),
        F.sum("n").cast("long").alias("nb_transactions_total"),
        F.coalesce(F.sum("amt"), F.lit(0.0)).alias("montant_total_xof"),
    ]
    for d in windows:
        inside = F.col("day") >= F.date_sub(as_of, d)
        aggs.append(F.coalesce(F.sum(F.when(inside, F.col("n_amt"))), F.lit(0)).cast("long").alias(f"nb_tx_{d}j"))
        aggs.append(F.coalesce(F.sum(F.when(inside, F.col("amt"))), F.lit(0.0)).alias(f"montant_sum_{d}j"))
    return e.groupBy("snapshot", "client_id").agg(*aggs)
