"""Continuous scoring of scoring requests.

Requests are read as a stream; ``dropDuplicates(req_seq)`` keeps the ids seen
in the checkpointed state store, so a redelivered request (even after a
restart) is scored once.  Each micro-batch runs the batch scoring steps on its
rows and writes results and quarantine to batch-keyed folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import requests as R
from lendspark.plans.model import ensure_bundle
from lendspark.plans.scoring import RESULT_COLUMNS, score_request_items
from lendspark.session import output_dir
from lendspark.sources.tables import stream_table
from lendspark.streaming.sinks import read_batches, write_batch

SINGLE_CHANNELS = ("api", "dashboard")


def start_scoring_stream(spark: SparkSession, source: DataFrame, out: str, bundle, base: str, run_time,
                         channels=SINGLE_CHANNELS):
    """Start scoring the request stream ``source`` into ``out``; returns the query."""
    stream = source.where(F.col("channel").isin(*channels)).dropDuplicates(["req_seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = R.validate_requests(R.decode_requests(batch)).cache()
        results = score_request_items(spark, checked, bundle, base, run_time, f"{out}/scored/batch_id={batch_id}")
        write_batch(results.drop("error"), f"{out}/results", batch_id)
        bad = checked.where(~F.col("valid")).select("req_seq", "pos", "channel", "body", "reasons")
        write_batch(bad, f"{out}/quarantine", batch_id)
        counts = checked.agg(F.count_distinct("req_seq").alias("total"),
                             F.count_distinct(F.when(F.col("valid"), F.col("req_seq"))).alias("scored"),
                             F.count_distinct(F.when(~F.col("valid"), F.col("req_seq"))).alias("rejected"))
        write_batch(counts, f"{out}/batch_counts", batch_id)
        checked.unpersist()

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint")
            .trigger(availableNow=True).start())


def stream_scoring(spark: SparkSession, root: str, run_time=None) -> DataFrame:
    """Run the scoring stream over the request table until caught up; return all results so far.

    New results carry ``run_time``, by default the time at the start of this run.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    bundle, base = ensure_bundle(spark, root)
    # The stream's state outlives model versions: a new one scores only what arrives later.
    out = output_dir(spark, root, "stream_scoring")
    q = start_scoring_stream(spark, stream_table(spark, root, "scoring_requests"), out, bundle, base, run_time)
    q.awaitTermination()
    res = read_batches(spark, f"{out}/results")
    return res.select(*RESULT_COLUMNS)
