"""CSV import, request files, model releases, early warnings and explanations, on rows made up here and stored tables."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendspark.operators import model as ML
from lendspark.operators.matrix import FEATURES, build_feature_matrix
from lendspark.operators.trees import TreeParams, grow_trees
from lendspark.plans._common import load
from lendspark.plans.imports import import_raw_csv
from lendspark.sources.csv_import import read_named_csv
from lendspark.sources.files import write_csv
from lendspark.sources.model_store import ModelStore
from lendspark.sources.schemas import TABLES
from lendspark.sources.tables import SchemaMismatch
from tests.oracle import data_root


def test_csv_import_keeps_every_value(spark, tmp_path):
    for name in ("borrowers", "momo_tx", "telco_usage"):
        table = load(spark, data_root("odd"), name)
        text = [F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias(c) if t == "timestamp" else F.col(c).cast("string") for c, t in table.dtypes]
        write_csv(table.select(*reversed(text)), f"{tmp_path}/files/{name}")
    import_raw_csv(spark, f"{tmp_path}/files", f"{tmp_path}/data")
    for name in ("borrowers", "momo_tx", "telco_usage"):
        stored, back = load(spark, data_root("odd"), name), load(spark, f"{tmp_path}/data", name)
        assert stored.count() == back.count() and stored.exceptAll(back).count() == 0


def test_csv_import_of_odd_text_and_wrong_files(spark, tmp_path):
    folder = tmp_path / "files" / "short_forms_like"
    folder.mkdir(parents=True)
    columns = TABLES["telco_usage"].fieldNames()
    # Made-up values: quotes, a comma, both kinds of line breaks, outer blanks, empty text and null.
    odd = ['"a ""b"", c"', '"x\r\ny\nz"', '" 007 "', '""', ""]
    (folder / "a.csv").write_text(",".join(columns) + "\n" + "".join(f"{v},1,2.5,,,,3,0\n" for v in odd), newline="")
    (folder / "b.csv").write_text("extra," + ",".join(reversed(columns)) + "\ne,0,3,,,,2.5,1,other order\n", newline="")
    rows = read_named_csv(spark, str(folder), TABLES["telco_usage"]).collect()
    assert {tuple(r) for r in rows} == {(v, 1, 2.5, None, None, None, 3, 0) for v in ('a "b", c', "x\r\ny\nz", " 007 ", "", None, "other order")}
    (folder / "c.csv").write_text(",".join(columns) + "\nc,one,2.5,,,,3,0\n")
    with pytest.raises(Exception, match="nb_recharges_6m isn't int: one"):
        read_named_csv(spark, str(folder), TABLES["telco_usage"]).collect()
    (folder / "d.csv").write_text(",".join(columns[1:]) + "\n1,2.5,,,,3,0\n")
    with pytest.raises(SchemaMismatch, match="client_id"):
        read_named_csv(spark, str(folder), TABLES["telco_usage"])


def test_csv_headers_are_found_without_sorting_the_rows(spark, tmp_path):
    columns = TABLES["telco_usage"].fieldNames()
    (tmp_path / "a.csv").write_text(",".join(columns) + "\n")
    (tmp_path / "b.csv").write_text(",".join(columns[:-2]) + ",other\n")
    with pytest.raises(SchemaMismatch, match=rf"b\.csv: the header lacks \['{columns[-2]}', '{columns[-1]}'\]"):
        read_named_csv(spark, str(tmp_path), TABLES["telco_usage"])
    plan = read_named_csv(spark, f"{tmp_path}/a.csv", TABLES["telco_usage"])._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_model_versions_go_live_when_complete_and_roll_back(spark, tmp_path):
    store, rng = ModelStore(spark, str(tmp_path)), np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    trees = grow_trees(x, (x[:, 0] > 0).astype(float), TreeParams(trees=5, depth=2))
    assert ((trees.probability(x) > 0.5) == (x[:, 0] > 0)).mean() > 0.95
    assert store.live() is None
    for version in ("a", "b"):
        with pytest.raises(ValueError):
            store.go_live(version)
        ML.ModelBundle(trees, [(trees, np.array([[0.0, 0.0], [1.0, 1.0]]))], ("x", "y", "z")).save(f"{store.path(version)}/bundle")
        store.go_live(version)
        assert store.live() == version
    assert store.roll_back() == "a" == store.live() and store.history() == ["a", "b", "a"]
    assert np.allclose(ML.ModelBundle.load(f"{store.path('a')}/bundle").probability(x), trees.probability(x))
