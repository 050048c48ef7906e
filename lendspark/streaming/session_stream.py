"""Per-session decision counts maintained from a stream of the decision log.

All that must be remembered lies in the state store: which events and which
requests of a session were seen, and each session's running counts.  Each
micro-batch reads only its own log rows and writes the rows of the sessions
it touched to a batch-keyed upsert log.  The current summary keeps each
session's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators.dashboard import APPROVED, REFUSED
from lendspark.session import output_dir
from lendspark.sources.tables import stream_table
from lendspark.streaming.sinks import read_batches, write_batch
from lendspark.streaming.transaction_stream import current_rows


def running_sessions(log: DataFrame) -> DataFrame:
    """Streaming counts per session; an ``event_id`` counts once, as does a request within its session.

    A log row is taken apart into an event and a request, so that one
    de-duplication in the state store serves both counts.  Counts are combined
    before the shuffle, so a busy session isn't gathered in one task.
    """
    event = F.struct(F.lit("event").alias("kind"), F.col("event_id").cast("string").alias("id"), F.lit(None).cast("string").alias("within"))
    request = F.struct(F.lit("request").alias("kind"), F.col("request_id").alias("id"), F.col("session_id").alias("within"))
    parts = log.select("session_id", "decision", "logged_at", F.explode(F.array(event, request)).alias("part"))
    parts = parts.select("session_id", "decision", "logged_at", "part.*").dropDuplicates(["kind", "id", "within"])
    is_event = F.col("kind") == "event"
    return parts.groupBy("session_id").agg(
        F.count_if(is_event).alias("events"),
        F.count_if(~is_event & F.col("id").isNotNull()).alias("requests"),
        F.count_if(is_event & (F.col("decision") == APPROVED)).alias("approved"),
        F.count_if(is_event & (F.col("decision") == REFUSED)).alias("refused"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


def stream_session_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Run the session stream over the decision log until caught up; return the current summary."""
    out = output_dir(spark, root, "session_counts")
    q = (running_sessions(stream_table(spark, root, "decision_log")).writeStream.outputMode("update")
         .foreachBatch(lambda b, i: write_batch(b, f"{out}/sessions", i))
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    sessions = current_rows(read_batches(spark, f"{out}/sessions"), "session_id")
    return sessions.withColumn("approval_rate", F.col("approved") / F.col("events"))
