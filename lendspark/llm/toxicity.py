"""Score texts for toxicity by how well two zstandard dictionaries compress them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm._support import stage
from lendspark.session import ship_code

#: Savings in bytes from which a window counts, each a feature of the text.
LEVELS = (1, 2, 3, 4, 5, 6, 8)


def _windows(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


class CompressionDistance:
    """Bytes that the toxic dictionary saves on each window, a single word, against the ordinary one.

    Both dictionaries end with the same frequent words, so they differ only in
    what marks their class.  Each window is compressed together with text that
    both hold: zstandard stores very short inputs as they are, which would hide
    the difference.  Lengths of seen words are remembered.
    """

    def __init__(self, ordinary: bytes, toxic: bytes, shared: bytes, remember: int = 200_000):
        self.carrier = shared[-80:]
        self.pair = [self._compressor(marks + shared) for marks in (ordinary, toxic)]
        self.remember = remember
        self.known: dict[bytes, int] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=16, hash_log=16, search_log=5, min_match=4, target_length=64,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        held.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=held, compression_params=settings)

    def features(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the log share of its windows that save at least each of ``LEVELS`` bytes."""
        known = self.known
        out = np.zeros((len(texts), len(LEVELS)))
        for i, text in enumerate(texts):
            words = _windows(text)
            if not words:
                continue
            if len(known) > self.remember:
                known.clear()
            for word in {w for w in words if w not in known}:
                window = b" " + word + b" " + self.carrier
                ordinary, toxic = (len(c.compress(window)) for c in self.pair)
                known[word] = min(max(ordinary - toxic, 0), LEVELS[-1])
            saved = np.bincount([known[w] for w in words], minlength=LEVELS[-1] + 1)[::-1].cumsum()[::-1]
            out[i] = np.log1p(1000 * saved[list(LEVELS)] / len(words))
        return out


def _marks(own: dict[str, int], rows: int, other: dict[str, int], other_rows: int) -> bytes:
    """Word beginnings that are typical of one class, the most telling last."""
    found = {}
    for start, n in own.items():
        m = other.get(start, 0)
        odds = (n + 0.5) * (other_rows - m + 0.5) / ((rows - n + 0.5) * (m + 0.5))
        share = (n + m) / (rows + other_rows)
        strength = (n / rows - m / max(other_rows, 1)) / np.sqrt(share * (1 - share) * (1 / rows + 1 / max(other_rows, 1)) + 1e-12)
        if n >= 5 and odds > 15 and strength > 5:
            found[start] = strength
    # Of a beginning and its continuation with nearly the same texts, the longer one says it all.
    covered = {s[:-k] for s in found for k in range(1, len(s)) if own[s] >= 0.8 * own.get(s[:-k], 0)}
    return b"".join(b" " + s.encode() for s in sorted(found, key=found.get) if s not in covered) + b" "


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge * beta
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        step = np.linalg.solve(bend, slope)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def fit_toxicity(texts: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> tuple[tuple[bytes, bytes, bytes], np.ndarray] | float:
    """Train both dictionaries and the calibration on ``texts(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most ``rows_per_class`` labelled texts of each class are used, chosen by a
    hash of ``doc_id``: half of them for the dictionaries, half for the
    calibration, which weighs the classes as they occur in all rows.  Rows with
    a null label are left out.  If a class is missing, the share of toxic rows
    is returned instead, as there is nothing to tell apart.
    """
    known = labels.where("toxic IN (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.join(texts.select("doc_id"), "doc_id", "left_semi").withColumn("order", F.xxhash64("doc_id", F.lit(7)))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return float(max(totals, default=0))
    chosen = [known.where(F.col("toxic") == c).orderBy("order", "doc_id").limit(rows_per_class) for c in (0, 1)]
    # Twice rows_per_class ids at most, so they can go to every task.
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))
    sample = stage(texts.select("doc_id", "text").join(ids, "doc_id").select("text", "toxic", "order"), "labelled")
    ship_code(texts.sparkSession)

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                words = set((text or "").lower().split())
                seen[toxic].update({w[:k] for w in words for k in range(4, min(len(w), 12) + 1)} | words)
        for toxic, counts in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([toxic] * len(counts), pa.int32()), pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                ["toxic", "start", "n"],
            )

    first, second = sample.where("order % 2 = 0"), sample.where("order % 2 <> 0")
    counts = first.select("text", "toxic").mapInArrow(starts, "toxic int, start string, n long")
    counts = counts.groupBy("start").agg(*[F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)])
    by_class: tuple[dict[str, int], dict[str, int]] = ({}, {})
    for r in counts.where("n0 + n1 >= 5").collect():
        for c in (0, 1):
            if r[f"n{c}"]:
                by_class[c][r["start"]] = r[f"n{c}"]
    used = {r["toxic"]: r["count"] for r in first.groupBy("toxic").count().collect()}
    used = [max(used.get(c, 0), 1) for c in (0, 1)]
    common = sorted(by_class[0], key=lambda w: (by_class[0][w], w))[-3000:]
    shared = b" ".join(w.encode() for w in common).rjust(100) + b" "
    marks = [_marks(by_class[c], used[c], by_class[1 - c], used[1 - c]) for c in (0, 1)]
    parts = (*marks, shared)
    tuning = second.select("toxic", _features(parts)(F.col("text")).alias("features")).toPandas()
    if tuning["toxic"].nunique() < 2:
        return totals[1] / sum(totals.values())
    truth = tuning["toxic"].to_numpy()
    weight = np.where(truth == 1, totals[1] / truth.sum(), totals[0] / (1 - truth).sum()) * len(truth) / sum(totals.values())
    return parts, _fit_logistic(np.array(tuning["features"].tolist()), truth, weight)


def _features(parts: tuple[bytes, bytes, bytes], beta: np.ndarray | None = None) -> Callable[[Column], Column]:
    """A column function that gives a text's features or, with ``beta``, its probability."""

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distance = CompressionDistance(*parts)
        for batch in batches:
            found = [distance.features(batch.slice(at, 1000).to_pylist()) for at in range(0, len(batch), 1000)]
            values = np.vstack(found) if found else np.zeros((0, len(LEVELS)))
            if beta is None:
                yield pa.array(values.tolist(), pa.list_(pa.float64()))
            else:
                yield pa.array(1 / (1 + np.exp(-(values @ beta[:-1] + beta[-1]))), pa.float64())

    return F.arrow_udf(measure, "array<double>" if beta is None else "double")


def toxicity_scorer(texts: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> Callable[[Column], Column]:
    """Learn from ``texts`` and ``labels`` (see :func:`fit_toxicity`) a column function from a text to its score.

    The score is the probability that the text is labelled toxic.  It needs no
    shuffle, so a table can be filtered by it in the pass that reads it.
    Null and empty texts have no windows and get the score of a text without
    any sign of toxicity.  Without rows of both classes, all texts get the
    share of toxic rows.
    """
    fitted = fit_toxicity(texts, labels, rows_per_class)
    return (lambda text: F.lit(fitted)) if isinstance(fitted, float) else _features(*fitted)


def score_toxicity(docs: DataFrame, texts: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs``, scored by :func:`toxicity_scorer`."""
    score = toxicity_scorer(texts, labels, rows_per_class)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), score(F.col("text")).alias("score"))
