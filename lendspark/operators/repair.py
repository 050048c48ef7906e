"""Repair transactions whose day, type or client id was written in an unusual way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.dates import iso_date
from lendspark.operators.transactions import TX_TYPES, distinct_transactions

DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _letters_and_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\p{L}\p{N}]", "")


def known_type(text: Column, types=TX_TYPES) -> Column:
    """The known type with the same letters and digits, whatever the case, accents and other characters.

    Text that is a known type, matches none or is NULL stays as it is.
    """
    plain = F.collate(_letters_and_digits(text), "UNICODE_CI_AI")
    found = F.when(text.isin(*types), text)
    for name in types:
        found = found.when(plain == _letters_and_digits(F.lit(name)), F.lit(name))
    return found.otherwise(text)


def _folded(client_id: Column) -> Column:
    return F.lower(F.trim(client_id))


def near_client_ids(refs: DataFrame, clients: DataFrame) -> DataFrame:
    """``client_id, known_id`` for ids that match exactly one client once outer blanks and case are ignored.

    Ids that clients hold are left out, as are those that several clients match.
    """
    ids = clients.select("client_id").distinct()
    unknown = refs.select("client_id").distinct().join(ids, "client_id", "left_anti")
    unique = (
        ids.groupBy(_folded(F.col("client_id")).alias("_folded"))
        .agg(F.min("client_id").alias("known_id"), F.count(F.lit(1)).alias("_n"))
        .where("_n = 1")
    )
    return unknown.withColumn("_folded", _folded(F.col("client_id"))).join(unique, "_folded").select("client_id", "known_id")


def repair_transactions(tx: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per transaction with its repaired values and ``log``, the old and new text of each repair.

    No transaction is dropped: what cannot be repaired keeps its text, and a
    day that is neither ISO nor day-first, or not in the calendar, is NULL.
    """
    t = distinct_transactions(tx, ("tx_id", "client_id", "date", "type_tx", "montant_xof"))
    t = t.join(near_client_ids(t, clients), "client_id", "left")
    day_first = F.when(F.col("date").rlike(DAY_FIRST_PATTERN), F.try_to_date("date", "dd/MM/yyyy"))
    t = t.withColumns({"_day_first": day_first, "_type": known_type(F.col("type_tx"))})

    def entry(kind: str, column: str, new: Column) -> Column:
        return F.struct(F.lit(kind).alias("repair"), F.lit(column).alias("column"),
                        F.col(column).alias("old_value"), new.alias("new_value"))

    log = F.array_compact(F.array(
        F.when(F.col("known_id").isNotNull(), entry("client", "client_id", F.col("known_id"))),
        F.when(F.col("_day_first").isNotNull(), entry("date", "date", F.col("_day_first").cast("string"))),
        F.when(F.col("_type") != F.col("type_tx"), entry("type", "type_tx", F.col("_type"))),
    ))
    return t.select(
        "tx_id", F.coalesce("known_id", "client_id").alias("client_id"),
        F.coalesce(iso_date(F.col("date")), "_day_first").alias("date"), F.col("_type").alias("type_tx"), "montant_xof",
        log.alias("log"),
    )
