"""Per-client transaction features maintained from a stream of transactions.

The stream is de-duplicated on ``tx_id`` in the state store, then folded into
per-client running aggregates (count, sums, latest day, window counts) kept
in state across micro-batches.  Every aggregate is incremental and the window
bounds depend only on the fixed ``as_of``, so late rows simply update their
client.  Updated client rows go to a batch-keyed upsert log; the current
table keeps each client's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions.dates import as_date, iso_date
from lendspark.functions.numeric import r4
from lendspark.operators.transactions import DEFAULT_AS_OF, SAVINGS_TYPE, TRANSFER_IN, TRANSFER_OUT, WINDOW_DAYS
from lendspark.session import output_dir
from lendspark.sources.tables import stream_table
from lendspark.streaming.sinks import read_batches, write_batch

STREAM_COLUMNS = ("client_id", "recence_jours", "nb_transactions_total", "montant_total_xof", "nb_tx_30j",
                  "montant_sum_30j", "nb_tx_90j", "montant_sum_90j", "nb_tx_180j", "montant_sum_180j",
                  "ratio_epargne", "ratio_transferts")


def running_features(stream: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Streaming aggregation of the incremental transaction features per client."""
    t = stream.dropDuplicates(["tx_id"]).withColumn("day", iso_date(F.col("date")))
    amount, kind = F.col("montant_xof"), F.col("type_tx")
    aggs = [
        F.max("day").alias("_last_day"),
        F.count(F.lit(1)).alias("nb_transactions_total"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("montant_total_xof"),
        F.count_if(kind == F.lit(SAVINGS_TYPE)).alias("_n_savings"),
        F.count_if(kind == F.lit(TRANSFER_IN)).alias("_n_in"),
        F.count_if(kind == F.lit(TRANSFER_OUT)).alias("_n_out"),
    ]
    for d in WINDOW_DAYS:
        inside = F.col("day") >= F.date_sub(as_date(as_of), d)
        aggs.append(F.count(F.when(inside & amount.isNotNull(), F.lit(1))).alias(f"nb_tx_{d}j"))
        aggs.append(F.coalesce(F.sum(F.when(inside, amount)), F.lit(0.0)).alias(f"montant_sum_{d}j"))
    agg = t.groupBy("client_id").agg(*aggs)
    r, s = F.col("_n_in").cast("double"), F.col("_n_out").cast("double")
    return agg.select(
        "client_id", F.coalesce(F.datediff(as_date(as_of), F.col("_last_day")), F.lit(0)).alias("recence_jours"),
        "nb_transactions_total", "montant_total_xof",
        *[c for d in WINDOW_DAYS for c in (f"nb_tx_{d}j", f"montant_sum_{d}j")],
        r4(F.col("_n_savings") / F.col("nb_transactions_total")).alias("ratio_epargne"),
        r4(r / (s + r + F.lit(1e-9))).alias("ratio_transferts"),
    )


def current_rows(log: DataFrame, key: str = "client_id") -> DataFrame:
    """Latest row per key of an upsert log (highest ``batch_id``)."""
    w = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def stream_transaction_features(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the feature stream over the transaction table until caught up; return the current table."""
    out = output_dir(spark, root, "stream_tx_features")
    stream = stream_table(spark, root, "momo_tx")
    feats = running_features(stream, as_of)
    q = (feats.writeStream.outputMode("update")
         .foreachBatch(lambda b, i: write_batch(b, f"{out}/updates", i))
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return current_rows(read_batches(spark, f"{out}/updates")).select(*STREAM_COLUMNS)
