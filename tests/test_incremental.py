"""The incremental feature table against full rebuilds, over arrivals made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendspark.operators.matrix import build_feature_matrix
from lendspark.plans.incremental import UPSERT_COLUMNS, history_of, last_applied, upsert_client_features
from lendspark.session import output_dir
from lendspark.sources.schemas import TABLES
from lendspark.sources.tables import read_table


def _add(spark, root, name, rows, mode="append"):
    fields = TABLES[name].fieldNames()
    data = [tuple(r.get(f) for f in fields) for r in rows]
    spark.createDataFrame(data, TABLES[name]).coalesce(1).write.mode(mode).parquet(f"{root}/{name}.parquet")


def _tx(number, client, arrived, amount=100.0):
    return {"tx_id": f"{number:012x}", "client_id": client, "date": "2024-05-20", "heure": 9, "type_tx": "retrait",
            "montant_xof": amount, "recu_le": arrived}


def _borrower(client, label):
    return {"client_id": client, "age": 30, "region": "Dakar", "operateur": "Orange", "profil": "risqué",
            "anciennete_mois": 12, "a_emprunte_avant": 0, "defaut_historique": 0, "bon_payeur": label}


@pytest.mark.parametrize("days_per_load", [1, 30])
def test_later_arrivals_end_equal_to_a_rebuild(spark, tmp_path, days_per_load):
    root = str(tmp_path)
    at = dt.datetime(2024, 6, 3, 10)
    _add(spark, root, "borrowers", [_borrower(c, 1) for c in "abc"])
    _add(spark, root, "telco_usage", [{"client_id": "a", "nb_recharges_6m": 5}])

    def check():
        got = upsert_client_features(spark, root, days_per_load=days_per_load)
        tables = (read_table(spark, root, n) for n in ("borrowers", "momo_tx", "telco_usage"))
        want = build_feature_matrix(*tables).select(*UPSERT_COLUMNS)
        rows = sorted(map(tuple, got.collect()))
        assert rows == sorted(map(tuple, want.collect()))
        return {r[0]: r for r in rows}, last_applied(spark, output_dir(spark, root, "client_features"))[0]

    _add(spark, root, "momo_tx", [_tx(1, "a", dt.datetime(2024, 5, 21)), _tx(2, "b", None), _tx(3, "a", at),
                                  _tx(4, "b", at + dt.timedelta(days=2)), _tx(7, None, dt.datetime(2024, 5, 21)), _tx(8, None, at)])
    first, loads = check()
    assert first["a"][1] == 2 and first["c"][1] == 0
    assert check() == (first, loads)  # nothing new: nothing is applied

    # On the last applied day: one row in the very same microsecond, one later, and a known one delivered again.
    last = at + dt.timedelta(days=2)
    _add(spark, root, "momo_tx", [_tx(5, "c", last), _tx(6, "a", last + dt.timedelta(hours=1)),
                                  _tx(3, "a", last + dt.timedelta(hours=2))])
    second, more = check()
    assert (second["a"][1], second["b"][1], second["c"][1]) == (3, 2, 1) and more == loads + 1

    # Profiles change without a transaction.
    _add(spark, root, "borrowers", [_borrower(c, 0) for c in "abcd"], "overwrite")
    third, same = check()
    assert third["d"][-1] == third["b"][-1] == 0 and same == more


def test_the_history_of_touched_clients_is_not_sorted(spark):
    rows = [_tx(i, "a" if i % 2 else "b", None, float(i)) for i in range(200)] + [_tx(200, "c", None), _tx(201, None, None)]
    stored = spark.createDataFrame([tuple(r.get(f) for f in TABLES["momo_tx"].fieldNames()) for r in [*rows, rows[1]]], TABLES["momo_tx"])
    touched = spark.createDataFrame([("a", 1), ("c", 2), (None, 2), ("new", 2)], "client_id string, load int")
    history = history_of(touched, stored)
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert sorted(r["tx_id"] for r in history.collect()) == sorted(r["tx_id"] for r in [*rows, rows[1]] if r["client_id"] in ("a", "c"))
    # The rows of one large client lie in several partitions.
    assert history.where("client_id = 'a'").select(F.spark_partition_id()).distinct().count() > 1


def test_a_long_backlog_takes_no_jobs_per_day(spark, tmp_path):
    def jobs(days):
        root, group = f"{tmp_path}/{days}", f"backlog-{days}"
        _add(spark, root, "borrowers", [_borrower("a", 1)])
        _add(spark, root, "telco_usage", [{"client_id": "a", "nb_recharges_6m": 5}])
        start = dt.datetime(2024, 6, 1, 10)
        _add(spark, root, "momo_tx", [_tx(i, "a", start + dt.timedelta(days=i)) for i in range(days)])
        spark.sparkContext.setJobGroup(group, group)
        try:
            assert [r[1] for r in upsert_client_features(spark, root).collect()] == [days]
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert last_applied(spark, output_dir(spark, root, "client_features"))[0] == days
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(20) < jobs(2) + 10
