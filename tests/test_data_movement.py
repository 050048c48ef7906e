"""Jobs over large tables read their input once and don't shuffle what can stay in place."""

import datetime as dt
import re

import numpy as np
from pyspark.sql import functions as F
from lendspark.operators.matrix import FEATURES
from lendspark.operators.transactions import activity_snapshots, together_by_client, transaction_features
from lendspark.operators.trees import TreeParams
from lendspark.sources.csv_import import read_named_csv
from lendspark.sources.schemas import TABLES


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshots_shuffle_days_and_not_their_copies(spark):
    day = dt.datetime(2024, 1, 5)
    rows = [(f"t{i}", f"c{i % 2}", f"2024-0{1 + i % 3}-05", 9, "retrait", 10.0, "Orange", "Dakar", day) for i in range(6)]
    got = activity_snapshots(spark.createDataFrame(rows, TABLES["momo_tx"]), [dt.date(2024, m, 28) for m in (1, 2, 3)])
    assert "hashpartitioning(snapshot" not in plan(got)
    totals = {(r["snapshot"].month, r["client_id"]): r["nb_transactions_total"] for r in got.collect()}
    assert totals == {(1, "c0"): 1, (1, "c1"): 1, (2, "c0"): 2, (2, "c1"): 2, (3, "c0"): 3, (3, "c1"): 3}


def test_features_of_rows_brought_together_by_client(spark):
    day = dt.datetime(2024, 5, 5)
    rows = [(f"t{i}", f"c{i % 7}", f"2024-0{1 + i % 6}-05", i % 24, "retrait", 10.0 * i, "Orange", "Dakar", day) for i in range(200)]
    rows += [(None, "c1", None, None, None, None, None, None, None), ("t200", None, "?", 9, "retrait", 5.0, None, None, day)]
    rows += rows[:20] + rows[-2:]  # delivered twice
    tx = spark.createDataFrame(rows, TABLES["momo_tx"])
    together = transaction_features(together_by_client(tx))
    by_row = r"hashpartitioning\([^)]*tx_id"
    assert re.search(by_row, plan(transaction_features(tx))) and not re.search(by_row, plan(together))
    want = {r["client_id"]: [round(v, 6) for v in r[1:]] for r in transaction_features(tx).collect()}
    assert {r["client_id"]: [round(v, 6) for v in r[1:]] for r in together.collect()} == want and len(want) == 8
    # A partition beginning inside a client's rows must not split copies of a row from each other.
    parts = together_by_client(tx).select("tx_id", "client_id", F.spark_partition_id().alias("part")).distinct()
    assert parts.groupBy("tx_id", "client_id").count().where("count > 1").count() == 0


def test_csv_import_leaves_rows_where_they_were_read(spark, tmp_path):
    names = TABLES["telco_usage"].fieldNames()
    (tmp_path / "a.csv").write_text(",".join(names) + "\nc1,1,2.5,,,,3,0\n")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        rows = read_named_csv(spark, str(tmp_path), TABLES["telco_usage"])
        assert "SortMergeJoin" not in plan(rows)
        assert [tuple(r) for r in rows.collect()] == [("c1", 1, 2.5, None, None, None, 3, 0)]
    finally:
        spark.conf.set(key, before)
