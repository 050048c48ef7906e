"""Scoring outcomes: safe failures, bands, decisions and portfolio views.

A result that cannot be used (no probability, probability outside [0, 1],
missing or malformed attributions) is kept as a failed row with score 0,
probability 0, no factors and the refusal band -- never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.functions.lookups import region_tier
from lendspark.functions.numeric import r4
from lendspark.functions.policy import SCORE_MAX, SCORE_MIN, probability_to_score, risk_band
from lendspark.operators.evaluation import distinct_scores, latest_per_client
from lendspark.operators.factors import ranked_factors
from lendspark.operators.matrix import FEATURES

ERR_PROBA = "probabilité inutilisable"
ERR_ATTRIB = "attributions inutilisables"


def failure_reason(proba: Column, attributions: Column, n_features: int = len(FEATURES)) -> Column:
    """Error text of an unusable stored result, NULL for a usable one."""
    bad_p = proba.isNull() | F.isnan(proba) | (proba < 0) | (proba > 1)
    bad_a = attributions.isNull() | (F.size(attributions) != F.lit(n_features))
    return (
        F.when(bad_p & bad_a, F.lit(f"{ERR_PROBA}; {ERR_ATTRIB}"))
        .when(bad_p, F.lit(ERR_PROBA))
        .when(bad_a, F.lit(ERR_ATTRIB))
    )


def with_outcome(df: DataFrame) -> DataFrame:
    """Add ``error``, ``failed``, safe ``proba``, ``score``, band columns and ``shap_factors``.

    Every new column is derived from the stored ``proba`` and ``attributions``
    in one projection, before the probability is replaced for failed rows.
    """
    err = failure_reason(F.col("proba"), F.col("attributions"))
    factor_type = "array<struct<feature:string,shap:double,impact:string>>"
    staged = df.withColumn("_err", err)
    bad = F.col("_err").isNotNull()
    out = staged.select(
        *[c for c in df.columns if c != "proba"],
        F.col("_err").alias("error"),
        bad.alias("failed"),
        F.when(bad, F.lit(0.0)).otherwise(F.col("proba")).alias("proba"),
        F.when(bad, F.lit(0)).otherwise(probability_to_score(F.col("proba"))).alias("score"),
        F.when(bad, F.array().cast(factor_type)).otherwise(ranked_factors(F.col("attributions"))).alias("shap_factors"),
    )
    band = risk_band(F.col("score"))
    return out.select("*", *[band[f].alias(f) for f in ("risk_level", "risk_emoji", "montant_max_xof", "duree_max_mois", "decision")])


def scoring_fallback(scores: DataFrame) -> DataFrame:
    """Per distinct score: failed flag, error, safe probability, score, band and factor count."""
    o = with_outcome(distinct_scores(scores))
    return o.select("score_id", "failed", "error", "proba", "score", "risk_level", "risk_emoji", "decision",
                    F.size("shap_factors").alias("n_factors"))


def score_stored_probabilities(scores: DataFrame, clients: DataFrame) -> DataFrame:
    """Full results for stored outputs of known borrowers, failures kept."""
    s = distinct_scores(scores).join(clients.select("client_id"), "client_id", "left_semi")
    o = with_outcome(s)
    return o.select("score_id", "client_id", "model_version", r4(F.col("proba")).alias("proba"), "score",
                    "risk_level", "risk_emoji", "decision", "montant_max_xof", "duree_max_mois", "shap_factors", "error")


def _bin_lo(score: Column, width: int = 50) -> Column:
    top = SCORE_MAX - width
    return F.least(F.greatest(F.floor((score - F.lit(SCORE_MIN)) / F.lit(width)) * width + SCORE_MIN, F.lit(SCORE_MIN)),
                   F.lit(top)).cast("int")


def score_drift_psi(scores: DataFrame, expected: str, actual: str, width: int = 50, floor_share: float = 1e-4) -> DataFrame:
    """Population stability index contributions per 50-point score bin."""
    s = distinct_scores(scores).where(F.col("model_version").isin(expected, actual))
    s = s.where(F.col("proba").isNotNull() & ~F.isnan("proba"))
    s = s.withColumn("bin_lo", _bin_lo(probability_to_score(F.col("proba")), width))
    counts = s.groupBy("bin_lo").agg(
        F.count_if(F.col("model_version") == expected).alias("e"), F.count_if(F.col("model_version") == actual).alias("a")
    )
    tot = s.agg(F.count_if(F.col("model_version") == expected).alias("te"),
                F.count_if(F.col("model_version") == actual).alias("ta"))
    bins = scores.sparkSession.range(SCORE_MIN, SCORE_MAX, width).select(F.col("id").cast("int").alias("bin_lo"))
    full = bins.join(counts, "bin_lo", "left")
    te, ta = tot.select("te").scalar(), tot.select("ta").scalar()

    def share(c, t):
        v = F.coalesce(F.try_divide(F.coalesce(F.col(c), F.lit(0)).cast("double"), t.cast("double")), F.lit(0.0))
        return F.when(v == 0, F.lit(floor_share)).otherwise(v)

    out = full.select("bin_lo", share("e", te).alias("e_share"), share("a", ta).alias("a_share"))
    return out.withColumn("contribution", (F.col("a_share") - F.col("e_share")) * F.log(F.col("a_share") / F.col("e_share")))


def latest_outcomes(scores: DataFrame, version: str) -> DataFrame:
    """Per client, the outcome of its latest row of ``version`` (failed rows included)."""
    s = distinct_scores(scores).where(F.col("model_version") == version)
    latest = latest_per_client(s, keys=("client_id",), carry=("proba", "attributions"))
    return with_outcome(latest)


def rescoring_changes(scores: DataFrame, before: str, after: str) -> DataFrame:
    """How clients scored by both versions moved between risk bands."""
    b = latest_outcomes(scores, before).select("client_id", F.col("risk_level").alias("from_level"))
    a = latest_outcomes(scores, after).select("client_id", F.col("risk_level").alias("to_level"))
    return b.join(a, "client_id").groupBy("from_level", "to_level").agg(F.count(F.lit(1)).alias("clients"))


def portfolio_exposure(scores: DataFrame, clients: DataFrame, version: str) -> DataFrame:
    """Clients and total maximum loan offered per urbanisation tier and risk band."""
    o = latest_outcomes(scores, version).select("client_id", "risk_level", "montant_max_xof")
    c = clients.select("client_id", region_tier(F.col("region")).alias("tier_urbain"))
    j = c.join(o, "client_id")
    return j.groupBy("tier_urbain", "risk_level").agg(
        F.count(F.lit(1)).alias("clients"), F.sum("montant_max_xof").cast("long").alias("exposure")
    )


def probability_scores(scores: DataFrame) -> DataFrame:
    """Score of each distinct stored probability (NULL for NULL or NaN)."""
    s = distinct_scores(scores)
    return s.select("score_id", "proba", probability_to_score(F.col("proba")).alias("score"))
