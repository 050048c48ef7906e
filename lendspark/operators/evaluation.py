"""Quality of stored model outputs against repayment labels.

Evaluation rows of a model version: distinct ``score_id`` with a usable
probability (not NULL, not NaN) whose client is a borrower, keeping per
client the latest ``scored_at`` (ties to the larger ``score_id``).  The
latest row is chosen with a ``max(struct)`` aggregate, which combines on the
map side, so a client scored many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.lookups import region_tier
from lendspark.functions.numeric import r4
from lendspark.functions.policy import probability_to_score
from lendspark.operators.ranking import exact_rank, prefix_sums

VERSION = "model_version"
THRESHOLD = 0.5
CUTOFFS = tuple(range(400, 851, 50))


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per ``score_id`` (rows sharing a ``score_id`` are identical copies, so a hash distinct suffices)."""
    return scores.distinct()


def latest_per_client(scores: DataFrame, keys=(VERSION, "client_id"), carry=("proba", "attributions")) -> DataFrame:
    """Per key, the row with the latest ``scored_at``, ties to the larger ``score_id``."""
    pick = F.max(F.struct("scored_at", "score_id", *carry)).alias("_r")
    agg = scores.groupBy(*keys).agg(pick)
    return agg.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in ("scored_at", "score_id", *carry)])


def evaluation_rows(scores: DataFrame, clients: DataFrame) -> DataFrame:
    """model_version, client_id, score_id, proba, bon_payeur (and region for segments)."""
    usable = distinct_scores(scores).where(F.col("proba").isNotNull() & ~F.isnan("proba"))
    latest = latest_per_client(usable, carry=("proba",))
    labels = clients.select("client_id", "bon_payeur", "region")
    return latest.join(labels, "client_id").select(VERSION, "client_id", "score_id", "proba", "bon_payeur", "region")


def _value_counts(ev: DataFrame, keys: list[str]) -> DataFrame:
    return ev.groupBy(*keys, "proba").agg(
        F.count_if(F.col("bon_payeur") == 1).alias("pos"), F.count_if(F.col("bon_payeur") == 0).alias("neg")
    )


def roc_auc(ev: DataFrame, keys: list[str] = [VERSION]) -> DataFrame:
    """Exact ROC AUC per key: share of (good, bad) pairs ordered right, ties half.

    Rows are first reduced to distinct probabilities; each positive count is
    paired with the negatives below it through :func:`prefix_sums`.
    """
    vc = prefix_sums(_value_counts(ev, keys), keys, "proba", ["neg"], inclusive=False)
    contrib = F.col("pos") * (F.col("cum_neg") + F.lit(0.5) * F.col("neg"))
    agg = vc.groupBy(*keys).agg(
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"), F.sum(contrib).alias("_u")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*keys, "n_pos", "n_neg", auc.alias("auc"))


def auc_by_segment(ev: DataFrame) -> DataFrame:
    """Exact ROC AUC per model version and urbanisation tier."""
    seg = ev.withColumn("tier_urbain", region_tier(F.col("region")))
    return roc_auc(seg, [VERSION, "tier_urbain"])


def brier_score(ev: DataFrame) -> DataFrame:
    """Mean squared probability error per version."""
    return ev.groupBy(VERSION).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.pow(F.col("proba") - F.col("bon_payeur"), 2)).alias("brier")
    )


def confusion_matrix(ev: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """tn, fp, fn, tp per version; predicted good when ``proba >= threshold``."""
    pred = F.col("proba") >= F.lit(threshold)
    y = F.col("bon_payeur") == 1
    return ev.groupBy(VERSION).agg(
        F.count_if(~y & ~pred).alias("tn"),
        F.count_if(~y & pred).alias("fp"),
        F.count_if(y & ~pred).alias("fn"),
        F.count_if(y & pred).alias("tp"),
    )


def classification_report(cm: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1, support; accuracy; macro and weighted averages."""

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    base = cm.select(
        VERSION,
        p0.alias("p0"), r0.alias("r0"), (tn + fp).alias("s0"),
        p1.alias("p1"), r1.alias("r1"), (tp + fn).alias("s1"),
        ratio(tn + tp, total).alias("acc"), total.alias("n"),
    )
    f0 = ratio(F.lit(2.0) * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = ratio(F.lit(2.0) * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    base = base.withColumn("f0", f0).withColumn("f1", f1)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("long").alias("support"))

    P0, R0, F0, S0 = F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")
    P1, R1, F1, S1 = F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")
    n = F.col("n").cast("double")
    w0 = F.coalesce(F.try_divide(S0.cast("double"), n), F.lit(0.0))
    w1 = F.coalesce(F.try_divide(S1.cast("double"), n), F.lit(0.0))
    rows = F.array(
        row("0", P0, R0, F0, S0),
        row("1", P1, R1, F1, S1),
        row("accuracy", F.lit(None), F.lit(None), F.col("acc"), F.col("n")),
        row("macro avg", (P0 + P1) / 2, (R0 + R1) / 2, (F0 + F1) / 2, F.col("n")),
        row("weighted avg", P0 * w0 + P1 * w1, R0 * w0 + R1 * w1, F0 * w0 + F1 * w1, F.col("n")),
    )
    return base.select(VERSION, F.inline(rows))


def metrics_record(ev: DataFrame) -> DataFrame:
    """AUC and Brier (4 places), confusion counts and row count per version."""
    auc = roc_auc(ev).select(VERSION, r4(F.col("auc")).alias("auc_roc"))
    br = brier_score(ev).select(VERSION, r4(F.col("brier")).alias("brier_score"), "n_rows")
    cm = confusion_matrix(ev)
    out = auc.join(br, VERSION).join(cm, VERSION)
    return out.select(VERSION, "auc_roc", "brier_score", "tn", "fp", "fn", "tp", "n_rows")


def calibration_table(ev: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted against observed good-payment rate in ``bins`` probability bins."""
    b = F.least(F.floor(F.col("proba") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return ev.withColumn("bin", b).groupBy(VERSION, "bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("proba").alias("mean_proba"), F.avg(F.col("bon_payeur").cast("double")).alias("observed")
    )


def gains_table(ev: DataFrame, groups: int = 10) -> DataFrame:
    """Cumulative share of good payers captured per decile of rows ranked by probability."""
    ranked = exact_rank(ev.select(VERSION, "client_id", "proba", "bon_payeur"), [VERSION],
                        [F.col("proba").desc(), F.col("client_id").asc()])
    sizes = ev.groupBy(VERSION).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("bon_payeur") == 1).alias("_good"))
    dec = F.ceil(F.lit(float(groups)) * F.col("rank") / F.col("_n")).cast("int")
    per = ranked.join(sizes, VERSION).withColumn("decile", dec).groupBy(VERSION, "decile").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("bon_payeur") == 1).alias("good"), F.first("_good").alias("_good")
    )
    w = Window.partitionBy(VERSION).orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.try_divide(F.sum("good").over(w).cast("double"), F.col("_good").cast("double"))
    return per.select(VERSION, "decile", "n", "good", cum.alias("cum_capture"))


def ks_statistic(ev: DataFrame) -> DataFrame:
    """Largest gap between the good and bad payers' probability CDFs, and where it is reached."""
    vc = prefix_sums(_value_counts(ev, [VERSION]), [VERSION], "proba", ["pos", "neg"], inclusive=True)
    tot = ev.groupBy(VERSION).agg(F.count_if(F.col("bon_payeur") == 1).alias("np"),
                                  F.count_if(F.col("bon_payeur") == 0).alias("nn"))
    j = vc.join(tot, VERSION)
    gap = F.abs(F.col("cum_pos") * F.col("nn") - F.col("cum_neg") * F.col("np"))
    best = j.withColumn("_gap", gap).groupBy(VERSION, "np", "nn").agg(
        F.max(F.struct("_gap", (-F.col("proba")).alias("_negp"))).alias("_b")
    )
    ok = (F.col("np") > 0) & (F.col("nn") > 0)
    ks = F.when(ok, F.col("_b._gap") / (F.col("np") * F.col("nn")).cast("double"))
    at = F.when(ok, -F.col("_b._negp"))
    return best.select(VERSION, ks.alias("ks"), at.alias("at_proba"))


def threshold_sweep(ev: DataFrame, cutoffs=CUTOFFS) -> DataFrame:
    """Approval rate and bad-payer rate among approved, per version and score cut-off."""
    score = probability_to_score(F.col("proba"))
    aggs = []
    for c in cutoffs:
        ok = score >= F.lit(c)
        aggs.append(F.struct(F.lit(c).alias("cutoff"), F.count_if(ok).alias("approved"),
                             F.count_if(ok & (F.col("bon_payeur") == 0)).alias("bad")))
    agg = ev.groupBy(VERSION).agg(F.count(F.lit(1)).alias("_n"), F.array(*aggs).alias("_c"))
    out = agg.select(VERSION, "_n", F.inline("_c"))
    return out.select(
        VERSION, "cutoff", "approved", (F.col("approved") / F.col("_n")).alias("approval_rate"),
        F.try_divide(F.col("bad").cast("double"), F.col("approved").cast("double")).alias("bad_rate"),
    )
