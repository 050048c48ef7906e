"""The session stream over several micro-batches and a restart, against the batch summary."""

from pyspark.sql import functions as F

from lendspark.operators.dashboard import session_activity_summary
from lendspark.session import output_dir
from lendspark.sources.tables import read_table
from lendspark.streaming.session_stream import stream_session_monitor


def test_session_rows_add_up_over_batches_and_a_restart(spark, root, tmp_path):
    log = read_table(spark, root, "decision_log")
    target = f"{tmp_path}/decision_log.parquet"
    part = F.pmod(F.xxhash64("event_id"), F.lit(3))

    def check():
        got = stream_session_monitor(spark, str(tmp_path))
        seen = read_table(spark, str(tmp_path), "decision_log").distinct()
        want = session_activity_summary(seen).select(*got.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

    for i in (0, 1):
        log.where(part == i).coalesce(1).write.mode("append").parquet(target)
    check()
    # The last third arrives after the stop, with the first delivered again.
    log.where(part != 1).coalesce(1).write.mode("append").parquet(target)
    check()


def test_small_files_share_a_batch(spark, root, tmp_path):
    log = read_table(spark, root, "decision_log")
    log.repartition(4).write.parquet(f"{tmp_path}/decision_log.parquet")
    stream_session_monitor(spark, str(tmp_path))
    batches = spark.read.parquet(f"{output_dir(spark, str(tmp_path), 'session_counts')}/sessions").select("batch_id").distinct()
    assert batches.count() == 1
