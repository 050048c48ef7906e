"""Request decoding, text files and the work folder on rows made up for the tests."""

import types

import pytest
from lendspark.session import work_dir
from lendspark.sources.files import read_csv, write_csv


def _raw(spark, bodies):
    rows = [(i, "batch", f"b{i}", "2024-07-01 00:00:00", b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "req_seq long, channel string, batch_id string, received_at string, body string")
    return df.selectExpr("req_seq", "channel", "batch_id", "timestamp(received_at) received_at", "body")


def test_text_files_keep_blanks_empty_text_and_null(spark, tmp_path):
    rows = [(1, " ab "), (2, ""), (3, None), (4, 'quo"te, comma')]
    df = spark.createDataFrame(rows, "id long, text string")
    write_csv(df, str(tmp_path / "t"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "t"), df.schema).collect())) == rows


def test_a_cluster_needs_a_shared_work_folder():
    conf = types.SimpleNamespace(get=lambda key, default=None: default)
    context = types.SimpleNamespace(getConf=lambda: conf, getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(RuntimeError):
        work_dir(types.SimpleNamespace(sparkContext=context, conf=conf))
    context.getCheckpointDir = lambda: "hdfs://shared/work"
    assert work_dir(types.SimpleNamespace(sparkContext=context, conf=conf)) == "hdfs://shared/work"
