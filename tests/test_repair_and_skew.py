"""Transaction repairs on hand-made rows, and the serving-skew figures against NumPy."""

import datetime as dt

import numpy as np
import pytest

from lendspark.operators.repair import repair_transactions
from lendspark.operators.serving_skew import serving_skew_report


def test_repairs(spark):
    clients = spark.createDataFrame([("C1",), ("C2",), ("c2",), ("É 3",)], "client_id string")
    rows = [
        ("a", "C1", "2024-02-29", "retrait", 1.0),
        ("a", "C1", "2024-02-29", "retrait", 1.0),
        ("b", " c1 ", "29/02/2024", "Retrait", None),
        ("c", " C2", "30/02/2024", "transfert reçu", 2.0),
        ("d", "é 3", "2024-2-9", "remboursement_pret", 3.0),
        ("e", "nobody", None, None, 4.0),
    ]
    tx = spark.createDataFrame(rows, "tx_id string, client_id string, date string, type_tx string, montant_xof double")
    got = {r["tx_id"]: (*r[1:5], [e["repair"] for e in r["log"]]) for r in repair_transactions(tx, clients).collect()}
    leap = dt.date(2024, 2, 29)
    assert got == {
        "a": ("C1", leap, "retrait", 1.0, []),
        "b": ("C1", leap, "retrait", None, ["client", "date", "type"]),
        "c": (" C2", None, "transfert_reçu", 2.0, ["type"]),
        "d": ("É 3", None, "remboursement_pret", 3.0, ["client"]),
        "e": ("nobody", None, None, 4.0, []),
    }


def test_skew_figures(spark):
    rng = np.random.default_rng(1)
    served, measured = rng.normal(0, 50, (200, 3)).round(), rng.normal(5, 80, (200, 3)).round()
    served[:, 2] = 0.4
    rows = list(zip(served.tolist(), measured.tolist()))
    schema = "served array<double>, measured array<double>"
    got = sorted(serving_skew_report(spark.createDataFrame(rows, schema), ("x", "y", "z")).collect())
    assert [r["feature"] for r in got] == ["x", "y", "z"]
    for i, r in enumerate(got):
        s, m = served[:, i], measured[:, i]
        ks = max(abs((s <= t).mean() - (m <= t).mean()) for t in np.concatenate([s, m]))
        assert r["pairs"] == 200
        assert [r["mean_served"], r["mean_measured"], r["mean_abs_gap"], r["ks"]] == pytest.approx(
            [s.mean(), m.mean(), abs(s - m).mean(), ks])
        assert r["corr"] is None if i == 2 else r["corr"] == pytest.approx(np.corrcoef(s, m)[0, 1])
    empty = serving_skew_report(spark.createDataFrame([], schema), ("x",)).collect()
    assert [tuple(r) for r in empty] == [(1, "x", 0, None, None, None, None, None)]
