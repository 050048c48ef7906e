"""Attribution, calibration, ranking and sampling checks on inputs built here."""

import itertools
import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from lendspark.operators import calibration as CAL
from lendspark.operators import evaluation as E
from lendspark.operators import sampling as S
from lendspark.operators.ranking import exact_rank
from lendspark.operators.trees import TreeParams, grow_trees
from tests.oracle import data_root

# A made-up ensemble of two small trees over three features.
NODES = pd.DataFrame(
    [
        # treeID, id, prediction, cover, left, right, feature, threshold
        (0, 0, 0.0, 100, 1, 2, 0, 0.5),
        (0, 1, 0.0, 60, 3, 4, 1, 1.5),
        (0, 2, 0.8, 40, -1, -1, -1, 0.0),
        (0, 3, -0.5, 45, -1, -1, -1, 0.0),
        (0, 4, 0.3, 15, -1, -1, -1, 0.0),
        (1, 0, 0.0, 100, 1, 2, 2, 2.0),
        (1, 1, 0.0, 70, 3, 4, 0, 0.2),
        (1, 2, -0.4, 30, -1, -1, -1, 0.0),
        (1, 3, 0.6, 20, -1, -1, -1, 0.0),
        (1, 4, 0.1, 50, -1, -1, -1, 0.0),
    ],
    columns=["treeID", "id", "prediction", "cover", "left", "right", "feature", "threshold"],
)
WEIGHTS = [1.0, 0.5]


def _cond_expectation(tree, x, subset, node=0):
    r = tree[node]
    if r["left"] < 0:
        return r["prediction"]
    left, right = tree[r["left"]], tree[r["right"]]
    if r["feature"] in subset:
        nxt = r["left"] if x[r["feature"]] <= r["threshold"] else r["right"]
        return _cond_expectation(tree, x, subset, nxt)
    return (left["cover"] * _cond_expectation(tree, x, subset, r["left"])
            + right["cover"] * _cond_expectation(tree, x, subset, r["right"])) / r["cover"]


def brute_force_shap(x, n_features=3):
    trees = {t: {int(r.id): r._asdict() for r in g.itertuples(index=False)} for t, g in NODES.groupby("treeID")}

    def value(subset):
        return sum(2 * WEIGHTS[t] * _cond_expectation(tr, x, subset) for t, tr in trees.items())

    phi = np.zeros(n_features)
    for i in range(n_features):
        others = [j for j in range(n_features) if j != i]
        for k in range(len(others) + 1):
            for sub in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n_features - k - 1) / math.factorial(n_features)
                phi[i] += w * (value(set(sub) | {i}) - value(set(sub)))
    return phi, value(set()), value(set(range(n_features)))


def pava(y, x):
    """Reference isotonic fit: pool equal inputs, then pool adjacent violators."""
    df = pd.DataFrame({"x": x, "y": y}).groupby("x").agg(s=("y", "sum"), n=("y", "size")).reset_index()
    blocks = []
    for s, n in zip(df.s, df.n):
        blocks.append([s, n, 1])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s2, n2, k2 = blocks.pop()
            blocks[-1][0] += s2
            blocks[-1][1] += n2
            blocks[-1][2] += k2
    vals = [b[0] / b[1] for b in blocks for _ in range(b[2])]
    return dict(zip(df.x, vals))


def test_isotonic_calibration_matches_pava(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.uniform(size=300), 2)  # rounded so that ties occur
    y = (rng.uniform(size=300) < x).astype(int)
    rows = [("v", f"c{i}", float(a), int(b)) for i, (a, b) in enumerate(zip(x, y))]
    ev = spark.createDataFrame(rows, "model_version string, client_id string, proba double, bon_payeur int")
    got = CAL.isotonic_calibration(ev).toPandas()
    ref = pava(y, x)
    assert np.allclose(got.calibrated, got.proba.map(ref), atol=1e-12)
    assert got.calibrated.mean() == pytest.approx(y.mean())


def test_exact_rank_with_a_hot_tie(spark):
    # Made-up scores: a third of the rows share one probability.
    rows = [("v", f"c{i:04d}", 0.5 if i % 3 == 0 else (i % 97) / 97) for i in range(900)]
    df = spark.createDataFrame(rows, "g string, client_id string, p double")
    ranked = exact_rank(df, ["g"], [F.col("p").desc(), F.col("client_id")]).toPandas()
    want = df.toPandas().sort_values(["p", "client_id"], ascending=[False, True]).reset_index(drop=True)
    want["rank"] = np.arange(1, len(want) + 1)
    merged = ranked.merge(want, on="client_id")
    assert (merged.rank_x == merged.rank_y).all()


def test_auc_and_ks_match_pairwise_definitions(spark):
    rng = np.random.default_rng(3)
    p = np.round(rng.uniform(size=200), 1)
    y = (rng.uniform(size=200) < p).astype(int)
    rows = [("v", f"c{i}", float(a), int(b)) for i, (a, b) in enumerate(zip(p, y))]
    ev = spark.createDataFrame(rows, "model_version string, client_id string, proba double, bon_payeur int")
    auc = E.roc_auc(ev).first()["auc"]
    pos, neg = p[y == 1], p[y == 0]
    pairs = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert auc == pytest.approx(pairs / (len(pos) * len(neg)))
    ks = E.ks_statistic(ev).first()
    grid = np.unique(p)
    gaps = [abs((pos <= t).mean() - (neg <= t).mean()) for t in grid]
    assert ks["ks"] == pytest.approx(max(gaps))
    assert ks["at_proba"] == grid[int(np.argmax(np.isclose(gaps, max(gaps))))]


def test_stratified_split_and_folds_are_stratified_and_stable(spark):
    b = spark.read.parquet(data_root("sf0.01") + "/borrowers.parquet").select("client_id", "bon_payeur")
    split = S.stratified_split(b).toPandas()
    n = len(split)
    assert split.is_test.sum() == math.ceil(0.2 * n)
    for _, g in split.groupby("bon_payeur"):
        assert g.is_test.sum() in (math.floor(0.2 * len(g)), math.floor(0.2 * len(g)) + 1)
    again = S.stratified_split(b.repartition(5).orderBy(F.rand(1))).toPandas()
    assert split.set_index("client_id").is_test.equals(again.set_index("client_id").is_test.loc[split.client_id])
    folds = S.stratified_folds(b).toPandas()
    for _, g in folds.groupby("bon_payeur"):
        sizes = g.fold.value_counts()
        assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1


def test_margin_follows_each_tree_from_its_root():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4))
    trees = grow_trees(x, (x[:, 0] * x[:, 1] > 0).astype(float), TreeParams(trees=7, depth=3))

    def walk(row):
        total = trees.start
        for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + int(row[feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total

    assert np.allclose(trees.margin(x, block=70), [walk(row) for row in x])
    assert (trees.threshold < np.inf).any() and (trees.cover[:, 0] == trees.cover[:, -8:].sum(1)).all()
