"""The 39-feature matrix: profile, transaction and telecom features per client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.numeric import zero_fill
from lendspark.operators.clients import CLIENT_FEATURES, client_features
from lendspark.operators.telco import TELCO_FEATURES, telco_features
from lendspark.operators.transactions import DEFAULT_AS_OF, TRANSACTION_FEATURES, transaction_features

# The 39 model features, in model order.
FEATURES = tuple(CLIENT_FEATURES) + tuple(TRANSACTION_FEATURES) + tuple(TELCO_FEATURES)
LABEL = "bon_payeur"


def build_feature_matrix(clients: DataFrame, tx: DataFrame, telco: DataFrame, as_of=DEFAULT_AS_OF,
                         telco_maxima=None) -> DataFrame:
    """One row per client: key, the 39 features (doubles, NULL/NaN/absent -> 0) and the label.

    Transaction and telecom features are aggregated to client grain first and
    then left-joined, so the large table is shuffled once, by ``tx_id``, and
    orphan clients drop out at the client-sized join.
    """
    return join_features(clients, transaction_features(tx, as_of), telco, telco_maxima)


def join_features(clients: DataFrame, tx_features: DataFrame, telco: DataFrame, telco_maxima=None) -> DataFrame:
    """The matrix of :func:`build_feature_matrix` from transaction features that are already at client grain."""
    prof = client_features(clients, keep=(LABEL,))
    tel = telco_features(telco, telco_maxima)
    joined = prof.join(tx_features, "client_id", "left").join(tel, "client_id", "left")
    return joined.select("client_id", *[zero_fill(F.col(c)).alias(c) for c in FEATURES],
                         F.col(LABEL).cast("int").alias(LABEL))


def align_features(df: DataFrame, names=FEATURES, key: str = "client_id") -> DataFrame:
    """Reorder to the model's features: extras dropped, absent ones added as 0.

    A present NULL or NaN is kept and flags the row ``unscorable``: the trees
    have no missing-value branch.
    """
    present = set(df.columns)
    cols = [F.col(n).cast("double").alias(n) if n in present else F.lit(0.0).alias(n) for n in names]
    out = df.select(key, *cols)
    given = [F.col(n) for n in names if n in present]
    bad = F.exists(F.array(*given), lambda x: x.isNull() | F.isnan(x)) if given else F.lit(False)
    return out.withColumn("unscorable", bad)
