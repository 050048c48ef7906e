"""Model jobs: train, cross-validate, calibrate, explain, save, reload and report.

Model versions lie under the session's shared work folder, apart from each
other, and a log tells which one is live.  Scoring jobs use the live version of
the data folder's model and train only if there is none.  ``train_credit_model``
saves the next version; ``release_model`` compares versions on the same hold-out
clients and lets scoring follow the better one.
"""

from __future__ import annotations

import threading
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.functions.policy import SCORE_MAX, SCORE_MIN
from lendspark.operators import evaluation as E
from lendspark.operators import matrix as M
from lendspark.operators import model as ML
from lendspark.operators import sampling as S
from lendspark.operators.attribution import AttributionTables, attribution_tables, shap_values
from lendspark.operators.scoring import score_features as score_rows
from lendspark.operators.telco import telco_maxima
from lendspark.operators.transactions import DEFAULT_AS_OF
from lendspark.plans._common import load
from lendspark.session import output_dir
from lendspark.sources.files import path_exists, read_csv, read_json_lines, write_csv, write_json_lines
from lendspark.sources.model_store import ModelStore

AS_OF = DEFAULT_AS_OF
METRICS_SCHEMA = T.StructType([
    T.StructField("auc_roc", T.DoubleType()), T.StructField("brier_score", T.DoubleType()),
    T.StructField("cv_auc_mean", T.DoubleType()), T.StructField("cv_auc_std", T.DoubleType()),
    T.StructField("tn", T.LongType()), T.StructField("fp", T.LongType()), T.StructField("fn", T.LongType()),
    T.StructField("tp", T.LongType()), T.StructField("trained_at", T.TimestampType()),
])
IMPORTANCE_SCHEMA = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType()),
                                  T.StructField("rank", T.IntegerType())])
FEATURE_SCHEMA = T.StructType([T.StructField("client_id", T.StringType())]
                              + [T.StructField(f, T.DoubleType()) for f in M.FEATURES])
LABEL_SCHEMA = T.StructType([T.StructField("client_id", T.StringType()), T.StructField("bon_payeur", T.IntegerType())])


def _ready(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/ready/_SUCCESS")


def _mark_ready(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(True,)], "ready boolean").coalesce(1).write.mode("overwrite").json(f"{path}/ready")


def model_store(spark: SparkSession, root: str) -> ModelStore:
    """Versions of the model trained on ``root``."""
    return ModelStore(spark, output_dir(spark, root, "model"))


def version_of(as_of=AS_OF) -> str:
    """Name of the model version trained on what was known on the day ``as_of``: its month."""
    return str(as_of)[:7]


def write_feature_tables(matrix: DataFrame, base: str) -> None:
    """Features (key then 39 features) and labels (key, label) as text with a header, replaced."""
    write_csv(matrix.select("client_id", *M.FEATURES), f"{base}/features")
    write_csv(matrix.select("client_id", "bon_payeur"), f"{base}/labels")


def portfolio_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The feature matrix of all clients as of a day."""
    return M.build_feature_matrix(*(load(spark, root, n) for n in ("borrowers", "momo_tx", "telco_usage")), as_of)


def materialise_matrix(spark: SparkSession, root: str, base: str, as_of=AS_OF, received_before=None) -> DataFrame:
    """Build the feature matrix, write features, labels and telco maxima, and read the pair back by key.

    ``received_before`` leaves out transactions that arrived on that day or later.
    """
    clients, tx, telco = (load(spark, root, n) for n in ("borrowers", "momo_tx", "telco_usage"))
    if received_before:
        tx = tx.where(F.col("recu_le") < F.lit(str(received_before)).cast("timestamp"))
    matrix = M.build_feature_matrix(clients, tx, telco, as_of)
    write_feature_tables(matrix, base)
    telco_maxima(telco).write.mode("overwrite").json(f"{base}/telco_maxima")
    return scan_training_set_at(spark, base)


def scan_training_set_at(spark: SparkSession, base: str) -> DataFrame:
    """Saved features paired with saved labels by client_id (never by position)."""
    feats = read_csv(spark, f"{base}/features", FEATURE_SCHEMA)
    labels = read_csv(spark, f"{base}/labels", LABEL_SCHEMA)
    return feats.join(labels, "client_id")


def _exact_auc(scored: DataFrame) -> float | None:
    ev = scored.select(F.lit("m").alias("model_version"), "proba", "bon_payeur")
    return E.roc_auc(ev).select("auc").first()[0]


def training_rows(spark: SparkSession, root: str, base: str, plan: ML.TrainingPlan, as_of=AS_OF, received_before=None) -> DataFrame:
    """Feature arrays with labels, hold-out flag and folds, written once per model version."""
    path = f"{base}/training_rows"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        data = materialise_matrix(spark, root, f"{base}/tables", as_of, received_before)
        keyed = data.select("client_id", "bon_payeur")
        split = S.stratified_split(keyed, plan.test_share, plan.seed).select("client_id", "is_test")
        cv = S.stratified_folds(keyed, plan.cv_folds, plan.seed).select("client_id", F.col("fold").alias("cv_fold"))
        train_keys = keyed.join(split.where(~F.col("is_test")), "client_id").drop("is_test")
        cal = S.stratified_folds(train_keys, plan.calibration_folds, plan.seed).select(
            "client_id", F.col("fold").alias("cal_fold"))
        table = data.join(split, "client_id").join(cv, "client_id").join(cal, "client_id", "left")
        ML.assemble(table, plan.features).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_version(spark: SparkSession, root: str, base: str, plan: ML.TrainingPlan = ML.TrainingPlan(), as_of=AS_OF,
                received_before=None) -> ML.ModelBundle:
    """The bundle saved in ``base``, trained and saved first unless it is complete."""
    if ML.is_bundle(spark, f"{base}/bundle"):
        return ML.ModelBundle.load(f"{base}/bundle")
    rows = training_rows(spark, root, base, plan, as_of, received_before)
    return ML.fit_bundle(rows.where(~F.col("is_test")), plan, f"{base}/bundle")


def cross_validation(spark: SparkSession, root: str, base: str, plan: ML.TrainingPlan = ML.TrainingPlan(), as_of=AS_OF) -> DataFrame:
    """Rows and exact AUC of each cross-validation fold, computed once for the version in ``base``."""
    if not path_exists(spark, f"{base}/cross_validation/_SUCCESS"):
        scored = ML.cross_validate(training_rows(spark, root, base, plan, as_of), plan)
        auc = E.roc_auc(scored, ["fold"]).select("fold", (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "auc")
        auc.coalesce(1).write.mode("overwrite").parquet(f"{base}/cross_validation")
    return read_cross_validation(spark, base)


def read_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    """Rows and exact AUC of each cross-validation fold of the model in ``base``."""
    return spark.read.parquet(f"{base}/cross_validation")


def holdout_metrics(bundle: ML.ModelBundle, test: DataFrame, threshold: float = 0.5) -> dict:
    """Exact AUC, Brier score and confusion counts of the calibrated model on hold-out rows, not rounded."""
    scored = bundle.calibrated_probability(test, "proba").select("proba", "bon_payeur").cache()
    m = scored.agg(
        F.avg(F.pow(F.col("proba") - F.col("bon_payeur"), 2)).alias("brier_score"),
        F.count_if((F.col("bon_payeur") == 0) & (F.col("proba") < threshold)).alias("tn"),
        F.count_if((F.col("bon_payeur") == 0) & (F.col("proba") >= threshold)).alias("fp"),
        F.count_if((F.col("bon_payeur") == 1) & (F.col("proba") < threshold)).alias("fn"),
        F.count_if((F.col("bon_payeur") == 1) & (F.col("proba") >= threshold)).alias("tp"),
    ).first().asDict()
    auc = _exact_auc(scored)
    scored.unpersist()
    return {"auc_roc": auc, **m}


def train_bundle(spark: SparkSession, root: str, plan: ML.TrainingPlan = ML.TrainingPlan(), as_of=AS_OF,
                 base: str | None = None) -> dict:
    """Train what ``base`` lacks, evaluate, explain and report the model; return the metrics record."""
    base = base or model_store(spark, root).path(version_of(as_of))
    bundle = fit_version(spark, root, base, plan, as_of)
    test = training_rows(spark, root, base, plan, as_of).where(F.col("is_test"))
    aucs = [r["auc"] for r in cross_validation(spark, root, base, plan, as_of).collect() if r["auc"] is not None]
    mean = sum(aucs) / len(aucs) if aucs else None
    std = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else None
    record = holdout_metrics(bundle, test, plan.threshold) | {"cv_auc_mean": mean, "cv_auc_std": std}
    record = {k: round(v, 4) if isinstance(v, float) else v for k, v in record.items()} | {"trained_at": ML.now_utc()}
    # Importance: mean absolute attribution of the explained model on the hold-out rows.
    attributions = shap_values(test.select("client_id", *plan.features), ensemble_of(spark, base, bundle), list(plan.features), ["client_id"])
    importance = global_importance_of(attributions, plan.features)
    publish_report(spark.createDataFrame([record], METRICS_SCHEMA), importance, f"{base}/report")
    # Reload the saved bundle and check it predicts the same.
    again = ML.ModelBundle.load(f"{base}/bundle")
    both = again.calibrated_probability(bundle.calibrated_probability(test, "saved"), "loaded")
    diff = both.select(F.max(F.abs(F.col("saved") - F.col("loaded")))).first()[0]
    if diff is not None and diff > 1e-9:
        raise RuntimeError(f"reloaded model predicts differently (max difference {diff})")
    _mark_ready(spark, base)
    return record


def global_importance_of(attributions: DataFrame, features) -> DataFrame:
    """Mean absolute attribution per feature, ranked (ties by feature position)."""
    names = F.array(*[F.lit(n) for n in features])
    e = attributions.select(F.posexplode("attributions").alias("pos", "v"))
    agg = e.groupBy("pos").agg(F.avg(F.abs("v")).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("pos"))  # one row per feature: model-sized
    return agg.select(F.get(names, F.col("pos")).alias("feature"), "importance",
                      F.row_number().over(w).cast("int").alias("rank"))


def publish_report(metrics: DataFrame, importance: DataFrame, path: str) -> None:
    """Write metrics as JSON lines and importance as text with a header."""
    write_json_lines(metrics.coalesce(1), f"{path}/metrics")
    write_csv(importance.coalesce(1), f"{path}/importance")


def read_report(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Metrics and importance read back with declared schemas; a missing part reads as empty."""

    def read(sub, schema, reader):
        p = f"{path}/{sub}"
        return reader(spark, p, schema) if path_exists(spark, p) else spark.createDataFrame([], schema)

    return read("metrics", METRICS_SCHEMA, read_json_lines), read("importance", IMPORTANCE_SCHEMA, read_csv)


_TABLES: dict = {}


def ensemble_of(spark: SparkSession, base: str, bundle: ML.ModelBundle) -> AttributionTables:
    """Attribution tables of the explained model of the bundle in ``base`` (built once per application)."""
    key = (spark.sparkContext.applicationId, base)
    if key not in _TABLES:
        _TABLES[key] = attribution_tables(bundle.explained)
    return _TABLES[key]


_TRAINING_LOCK = threading.Lock()


def ensure_live(spark: SparkSession, root: str) -> str:
    """The live version of the model of ``root``; the first one is trained if there is none."""
    store = model_store(spark, root)
    with _TRAINING_LOCK:
        if store.live() is None:
            fit_version(spark, root, store.path(version_of()))
            store.go_live(version_of())
        return store.live()


def ensure_bundle(spark: SparkSession, root: str) -> tuple[ML.ModelBundle, str]:
    """The live bundle of ``root`` (trained first if there is none) and its folder."""
    base = model_store(spark, root).path(ensure_live(spark, root))
    return ML.ModelBundle.load(f"{base}/bundle"), base


def ensure_report(spark: SparkSession, root: str) -> str:
    """Folder of the live model with its report, evaluated first if need be."""
    version = ensure_live(spark, root)
    base = model_store(spark, root).path(version)
    with _TRAINING_LOCK:
        if not _ready(spark, base):
            train_bundle(spark, root, base=base, as_of=f"{version[:7]}-01")
    return base


# Jobs (spark, root) -> DataFrame ------------------------------------------------------------

def build_feature_matrix(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Feature matrix with label, written as feature and label tables and read back by key."""
    return materialise_matrix(spark, root, output_dir(spark, root, "feature_tables"), as_of)


def scan_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature and label tables from the current raw tables, then pair them by client_id."""
    return materialise_matrix(spark, root, output_dir(spark, root, "training_set"))


def write_feature_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Write features and labels as text twice (the second replaces the first) and read labels back."""
    base = output_dir(spark, root, "written_tables")
    clients, tx, telco = (load(spark, root, n) for n in ("borrowers", "momo_tx", "telco_usage"))
    matrix = M.build_feature_matrix(clients, tx, telco).cache()
    write_feature_tables(matrix, base)
    write_feature_tables(matrix, base)
    back = read_csv(spark, f"{base}/features", FEATURE_SCHEMA)
    missing = matrix.select("client_id", *M.FEATURES).exceptAll(back).limit(1).count()
    matrix.unpersist()
    if missing:
        raise RuntimeError("feature table read back differs from what was written")
    return read_csv(spark, f"{base}/labels", LABEL_SCHEMA)


def train_credit_model(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the next version of the calibrated model and return its metrics record (one row).

    It goes live if no version is; otherwise scoring keeps the live one until
    another is released.
    """
    store = model_store(spark, root)
    with _TRAINING_LOCK:
        version, n = version_of(), 1
        while _ready(spark, store.path(version)):
            n += 1
            version = f"{version_of()}-{n}"
        record = train_bundle(spark, root, base=store.path(version))
        if store.live() is None:
            store.go_live(version)
    return spark.createDataFrame([record], METRICS_SCHEMA)


def release_model(spark: SparkSession, root: str, plan: ML.TrainingPlan = ML.TrainingPlan(), before="2024-06-01", after=AS_OF) -> DataFrame:
    """Train a model on newer data, and let it go live unless the version of a month earlier ranks clients better.

    The earlier version knows only what had arrived before its day.  Both
    predict the same hold-out clients from their current features; the newer
    one goes live unless its AUC is lower.  The other stays saved and can go live again.
    """
    store, (old, new) = model_store(spark, root), (version_of(before), version_of(after))
    with _TRAINING_LOCK:
        bundles = {old: fit_version(spark, root, store.path(old), plan, before, received_before=before)}
        store.go_live(old)
        bundles[new] = fit_version(spark, root, store.path(new), plan, after)
        test = training_rows(spark, root, store.path(new), plan, after).where(F.col("is_test"))
        found = {version: holdout_metrics(bundle, test) for version, bundle in bundles.items()}
        if (found[new]["auc_roc"] or 0) >= (found[old]["auc_roc"] or 0):
            store.go_live(new)
        live = store.live()
    rows = [(v, m["tn"] + m["fp"] + m["fn"] + m["tp"], m["fn"] + m["tp"], m["auc_roc"], m["brier_score"], v == live) for v, m in found.items()]
    return spark.createDataFrame(rows, "version string, n_holdout bigint, n_good bigint, auc_roc double, brier_score double, live boolean")


def fold_calibration_report(spark: SparkSession, root: str) -> DataFrame:
    """Per calibration fold of the live model: its rows, the points of its monotone map and its Brier score on the hold-out."""
    bundle, base = ensure_bundle(spark, root)
    rows = spark.read.parquet(f"{base}/training_rows")
    test, folds = rows.where(F.col("is_test")), range(len(bundle.folds))
    for i in folds:
        test = ML.with_prediction(test, partial(bundle.fold_probability, i), f"p{i}")
    errors = test.agg(*[F.avg(F.pow(F.col(f"p{i}") - F.col("bon_payeur"), 2)).alias(f"p{i}") for i in folds]).first()
    maps = [(i, [tuple(p) for p in bundle.folds[i][1].tolist()], errors[f"p{i}"]) for i in folds]
    maps = spark.createDataFrame(maps, "fold int, breakpoints array<struct<raw:double,calibrated:double>>, brier_holdout double")
    own = rows.where(~F.col("is_test")).groupBy(F.col("cal_fold").cast("int").alias("fold")).agg(F.count("*").alias("n_rows"))
    return maps.join(own, "fold", "left").select("fold", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "breakpoints", "brier_holdout")


def cross_validated_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC per cross-validation fold with their mean and population standard deviation."""
    with _TRAINING_LOCK:
        cv = cross_validation(spark, root, model_store(spark, root).path(version_of()))
    stats = cv.agg(F.avg("auc").alias("m"), F.stddev_pop("auc").alias("s"))
    return cv.select("fold", "n_rows", "auc", stats.select("m").scalar().alias("auc_mean"),
                     stats.select("s").scalar().alias("auc_std"))


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Uncalibrated good-payment probability of the fitted explained model on every client."""
    bundle, _ = ensure_bundle(spark, root)
    scored = ML.with_prediction(ML.assemble(portfolio_features(spark, root), bundle.features), bundle.explained.probability, "raw_proba")
    return scored.select("client_id", "bon_payeur", "raw_proba")


def predict_probability(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated probability of good payment of every client (mean of the fold models)."""
    bundle, _ = ensure_bundle(spark, root)
    return bundle.calibrated_probability(ML.assemble(portfolio_features(spark, root), bundle.features), "proba").select("client_id", "proba")


def shap_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-client attributions in log-odds, base value and margin of the explained model."""
    bundle, base = ensure_bundle(spark, root)
    return shap_values(portfolio_features(spark, root), ensemble_of(spark, base, bundle), list(bundle.features), ["client_id"])


def model_bundle_io(spark: SparkSession, root: str) -> DataFrame:
    """Save the bundle to a new folder, load it back and compare predictions per client."""
    bundle, base = ensure_bundle(spark, root)
    copy = f"{base}/bundle_copy"
    bundle.save(copy)
    again = ML.ModelBundle.load(copy)
    x = ML.assemble(portfolio_features(spark, root), bundle.features)
    both = again.calibrated_probability(bundle.calibrated_probability(x, "proba_saved"), "proba_loaded")
    same = (F.col("proba_saved") == F.col("proba_loaded")) & F.lit(list(again.features) == list(bundle.features))
    return both.select("client_id", "proba_saved", "proba_loaded", same.alias("same"))


def publish_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Read back the written report: metrics with the ten most important features."""
    base = ensure_report(spark, root)
    metrics, importance = read_report(spark, f"{base}/report")
    top = importance.where(F.col("rank") <= 10)
    m = metrics.limit(1)
    return top.select("rank", "feature", "importance", *[m.select(c).scalar().alias(c) for c in metrics.columns])


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Model type, feature count, score range, metrics and the ten most important features."""
    base = ensure_report(spark, root)
    bundle, _ = ensure_bundle(spark, root)
    metrics, importance = read_report(spark, f"{base}/report")
    top = importance.where(F.col("rank") <= 10).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "feature"))), lambda e: e["feature"]).alias("top_features"))
    return metrics.limit(1).select(
        F.lit("calibrated gradient-boosted trees").alias("model_type"),
        F.lit(len(bundle.features)).alias("n_features"), F.lit(SCORE_MIN).alias("score_min"),
        F.lit(SCORE_MAX).alias("score_max"), "auc_roc", "brier_score", "cv_auc_mean", "cv_auc_std", "trained_at",
        top.select("top_features").scalar().alias("top_features"))


def score_features(spark: SparkSession, root: str) -> DataFrame:
    """Align the feature table to the model and score every row."""
    bundle, base = ensure_bundle(spark, root)
    out = score_rows(portfolio_features(spark, root), bundle, ensemble_of(spark, base, bundle), ["client_id"])
    return out.select("client_id", "proba", "score", "shap_factors")


def feature_label_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each model feature with the label over the feature matrix."""
    clients, tx, telco = (load(spark, root, n) for n in ("borrowers", "momo_tx", "telco_usage"))
    m = M.build_feature_matrix(clients, tx, telco)
    y = F.col("bon_payeur").cast("double")
    row = m.agg(*[F.corr(F.col(f), y).alias(f) for f in M.FEATURES])
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                               F.when(~F.isnan(F.col(f)), F.col(f)).alias("corr")) for i, f in enumerate(M.FEATURES)])
    return row.select(F.inline(cells))


def model_report_io(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored-score metrics and importance and read both back; return the importance (empty if absent)."""
    from lendspark.operators import factors as FA

    scores, clients = load(spark, root, "model_scores"), load(spark, root, "borrowers")
    base = output_dir(spark, root, "stored_report")
    metrics = E.metrics_record(E.evaluation_rows(scores, clients))
    importance = FA.global_importance(scores)
    write_json_lines(metrics, f"{base}/metrics")
    write_csv(importance, f"{base}/importance")
    if read_json_lines(spark, f"{base}/metrics", metrics.schema).exceptAll(metrics).limit(1).count():
        raise RuntimeError("metrics read back differ from what was written")
    schema = T.StructType([T.StructField("model_version", T.StringType()), *IMPORTANCE_SCHEMA.fields])
    p = f"{base}/importance"
    return read_csv(spark, p, schema) if path_exists(spark, p) else spark.createDataFrame([], schema)



def stratified_split(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Hold-out flag of every client: class shares kept, reproducible from the seed."""
    keyed = load(spark, root, "borrowers").select("client_id", "bon_payeur")
    return S.stratified_split(keyed, test_share, seed).select("client_id", "bon_payeur", "is_test")


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Cross-validation fold of every client: class shares kept, reproducible from the seed."""
    keyed = load(spark, root, "borrowers").select("client_id", "bon_payeur")
    return S.stratified_folds(keyed, k, seed).select("client_id", "bon_payeur", "fold")
