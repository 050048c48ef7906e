"""Credit model: boosted trees, isotonic calibration, cross-validation, bundle.

* The explained model is one boosted-tree classifier fitted on the training
  rows; its attributions explain scores.
* The calibrated predictor averages five fold models: each is a boosted-tree
  model fitted on four fifths of the training rows plus an isotonic map fitted
  on the remaining fifth.
* Cross-validation fits separate, smaller models on five stratified folds of
  all rows.

All models are trained at once, each in a task of its own, on at most
``TrainingPlan.most_rows`` rows: a larger table is sampled evenly by client.
Calibration, validation and scoring cover every row.  Only models and metrics
reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators.matrix import FEATURES, LABEL
from lendspark.operators.trees import TreeEnsemble, TreeParams, grow_trees
from lendspark.session import ship_code
from lendspark.sources.files import path_exists

TREE_SCHEMA = ("fit string, tree int, feature array<int>, threshold array<double>, value array<double>, "
               "cover array<double>, start double, n_features int")


@dataclass(frozen=True)
class TrainingPlan:
    """Model settings: final and calibration trees, cross-validation trees, folds, hold-out share, rows per model."""

    final: TreeParams = TreeParams()
    cv: TreeParams = TreeParams(trees=150)
    calibration_folds: int = 5
    cv_folds: int = 5
    test_share: float = 0.2
    seed: int = 42
    threshold: float = 0.5
    features: tuple = field(default=FEATURES)
    most_rows: int = 100_000


def assemble(df: DataFrame, features=FEATURES) -> DataFrame:
    """Add the ``features`` array (and a double ``label`` when the label is present)."""
    out = df.withColumn("features", F.array(*[F.col(f).cast("double") for f in features]))
    if LABEL in df.columns:
        out = out.withColumn("label", F.col(LABEL).cast("double"))
    return out


def with_prediction(df: DataFrame, predict: Callable[[np.ndarray], np.ndarray], out: str) -> DataFrame:
    """Add ``predict`` of the ``features`` array as column ``out``, batch by batch."""
    ship_code(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(predict)

    @F.pandas_udf("double")
    def apply(x: pd.Series) -> pd.Series:
        return pd.Series(model.value(np.stack(x)) if len(x) else [], dtype=float)

    return df.withColumn(out, apply("features"))


def fit_models(rows: DataFrame, fits: dict[str, tuple[Column, TreeParams]], most_rows: int) -> DataFrame:
    """Train the named models side by side; return a row per tree (``TREE_SCHEMA``).

    ``rows`` has ``client_id``, ``features`` and ``label``; each model learns from the
    rows that meet its condition.
    """
    ship_code(rows.sparkSession)
    n = rows.count()
    if n > most_rows:
        place = F.pmod(F.xxhash64("client_id"), F.lit(1 << 30))
        rows = rows.where(place < int((1 << 30) * most_rows / n))
    params = {name: p for name, (_, p) in fits.items()}

    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        name, pdf = pdf["fit"].iloc[0], pdf.sort_values("client_id")
        e = grow_trees(np.stack(pdf["features"]), pdf["label"].to_numpy(float), params[name])
        return tree_rows(name, e)

    used = F.filter(F.array(*[F.when(where, F.lit(name)) for name, (where, _) in fits.items()]), lambda f: f.isNotNull())
    dealt = rows.select("client_id", "features", "label", F.explode(used).alias("fit"))
    return dealt.repartition(4 * len(fits), "fit").groupBy("fit").applyInPandas(train, TREE_SCHEMA)


def tree_rows(name: str, e: TreeEnsemble) -> pd.DataFrame:
    """A row per tree of an ensemble, as saved."""
    return pd.DataFrame({
        "fit": name, "tree": np.arange(len(e.value), dtype=np.int32), "feature": list(e.feature.astype(np.int32)),
        "threshold": list(e.threshold), "value": list(e.value), "cover": list(e.cover), "start": e.start,
        "n_features": np.int32(e.n_features)})


def load_models(trees: DataFrame) -> dict[str, TreeEnsemble]:
    """The ensembles of a table of trees, by name."""
    out = {}
    for name, t in trees.toPandas().sort_values("tree").groupby("fit"):
        feature, threshold, value, cover = (np.stack(t[c]) for c in ("feature", "threshold", "value", "cover"))
        out[name] = TreeEnsemble(feature.astype(np.int64), threshold, value, cover, float(t["start"].iloc[0]), int(t["n_features"].iloc[0]))
    return out


@dataclass
class ModelBundle:
    """The explained model, the calibrated fold models and the feature order.

    Each fold is an ensemble with the points (raw, calibrated) of its monotone map.
    """

    explained: TreeEnsemble
    folds: list[tuple[TreeEnsemble, np.ndarray]]
    features: tuple = FEATURES
    info: dict = field(default_factory=dict)

    def fold_probability(self, i: int, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of good payment from one fold's model alone."""
        trees, points = self.folds[i]
        return np.interp(trees.probability(x), points[:, 0], points[:, 1])

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of good payment: the mean of the folds."""
        return np.mean([self.fold_probability(i, x) for i in range(len(self.folds))], axis=0)

    def calibrated_probability(self, df: DataFrame, out: str = "proba") -> DataFrame:
        """Add the calibrated probability of every row (``df`` holds ``features``)."""
        return with_prediction(df, self.probability, out)

    def save(self, path: str) -> None:
        """Write trees and maps as Parquet, then the manifest that completes the bundle."""
        spark = SparkSession.getActiveSession()
        parts = [tree_rows("explained", self.explained)] + [tree_rows(f"fold{i}", t) for i, (t, _) in enumerate(self.folds)]
        spark.createDataFrame(pa.Table.from_pandas(pd.concat(parts), preserve_index=False), TREE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
        save_maps([points for _, points in self.folds], path)
        self.save_manifest(path)

    def save_manifest(self, path: str) -> None:
        """Write what completes a bundle: feature order, number of folds and settings."""
        manifest = {"features": list(self.features), "folds": len(self.folds), "info": self.info}
        SparkSession.getActiveSession().createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/manifest")

    @staticmethod
    def load(path: str) -> "ModelBundle":
        """Read a bundle written by :meth:`save`."""
        spark = SparkSession.getActiveSession()
        manifest = json.loads(spark.read.text(f"{path}/manifest").first()[0])
        models = load_models(spark.read.schema(TREE_SCHEMA).parquet(f"{path}/trees"))
        maps = {r["fold"]: np.array(r["points"], float) for r in spark.read.parquet(f"{path}/maps").collect()}
        return ModelBundle(models["explained"], [(models[f"fold{i}"], maps[i]) for i in range(manifest["folds"])],
                           tuple(manifest["features"]), manifest.get("info", {}))


def save_maps(maps: list[np.ndarray], path: str) -> None:
    """Write the monotone map of each fold as its points."""
    rows = [(i, points.tolist()) for i, points in enumerate(maps)]
    SparkSession.getActiveSession().createDataFrame(rows, "fold int, points array<array<double>>").coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/maps")


def held_out_probability(rows: DataFrame, models: list[TreeEnsemble], fold: str, out: str) -> DataFrame:
    """Add to each row the uncalibrated probability of the model that didn't learn from the row's ``fold``."""
    ship_code(rows.sparkSession)
    held = rows.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def apply(x: pd.Series, folds: pd.Series) -> pd.Series:
        p = pd.Series(0.0, index=x.index)
        for i in folds.unique():
            p[folds == i] = held.value[int(i)].probability(np.stack(x[folds == i]))
        return p

    return rows.withColumn(out, apply("features", fold))


def fit_bundle(train: DataFrame, plan: TrainingPlan, path: str) -> ModelBundle:
    """Train, calibrate and save a bundle from training rows with ``client_id, features, label, cal_fold``."""
    every = range(plan.calibration_folds)
    fits = {"explained": (F.lit(True), plan.final)} | {f"fold{i}": (F.col("cal_fold") != i, plan.final) for i in every}
    fit_models(train, fits, plan.most_rows).write.mode("overwrite").parquet(f"{path}/trees")
    models = load_models(train.sparkSession.read.schema(TREE_SCHEMA).parquet(f"{path}/trees"))
    folds = [models[f"fold{i}"] for i in every]
    held = held_out_probability(train, folds, "cal_fold", "raw").select("raw", "label", "cal_fold").cache()

    def calibrate(i: int) -> np.ndarray:
        m = IsotonicRegression(featuresCol="raw", labelCol="label").fit(held.where(F.col("cal_fold") == i))
        return np.stack([m.boundaries.toArray(), m.predictions.toArray()], 1)

    with ThreadPoolExecutor(plan.calibration_folds) as pool:
        maps = list(pool.map(calibrate, every))
    held.unpersist()
    save_maps(maps, path)
    bundle = ModelBundle(models["explained"], list(zip(folds, maps)), tuple(plan.features), bundle_info(plan))
    bundle.save_manifest(path)
    return bundle


def cross_validate(rows: DataFrame, plan: TrainingPlan) -> DataFrame:
    """Probability of every row from a model that didn't learn from its ``cv_fold``: ``fold, proba, bon_payeur``."""
    fits = {f"cv{i}": (F.col("cv_fold") != i, plan.cv) for i in range(plan.cv_folds)}
    models = load_models(fit_models(rows, fits, plan.most_rows))
    scored = held_out_probability(rows, [models[f"cv{i}"] for i in range(plan.cv_folds)], "cv_fold", "proba")
    return scored.select(F.col("cv_fold").cast("int").alias("fold"), "proba", "bon_payeur")


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def bundle_info(plan: TrainingPlan) -> dict:
    return {"final": asdict(plan.final), "cv": asdict(plan.cv), "calibration_folds": plan.calibration_folds,
            "cv_folds": plan.cv_folds, "test_share": plan.test_share, "seed": plan.seed}


def is_bundle(spark: SparkSession, path: str) -> bool:
    """Whether a complete bundle was written at ``path``."""
    return path_exists(spark, f"{path}/manifest/_SUCCESS")
