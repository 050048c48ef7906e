"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendspark.llm._support import stage, text_blocks
from lendspark.session import ship_code

ORDER = 4
_BITS = np.uint64(16)
#: An odd factor spreads packed characters over all 64 bits and loses none of them.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _BREAK = 32, 1
_FOLD: np.ndarray | None = None


def _mask(order: int) -> np.uint64:
    return np.uint64(2 ** (16 * order) - 1)


def _fold() -> np.ndarray:
    """Code point -> symbol: letters in lower case, everything else a space."""
    global _FOLD
    if _FOLD is None:
        table = np.full(0x110000, _SPACE, np.uint16)
        for code in range(0x34000):
            char = chr(code)
            if char.isalpha():
                lower = char.lower()
                symbol = ord(lower) if len(lower) == 1 else code
                # Letters beyond the basic plane share the 6,400 symbols of the private area, which holds no letters.
                table[code] = symbol if symbol < 0x10000 else 0xE000 + symbol % 6400
        table[_BREAK] = _BREAK
        _FOLD = table
    return _FOLD


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed 4-character windows of the texts, the text of each window, and each text's number of letters.

    Runs of other characters than letters count as one space; letters beyond
    the basic plane share symbols.
    """
    joined = "".join("\x01" + t.replace("\x01", " ") for t in texts).encode("utf-32-le", "surrogatepass")
    symbols = _fold()[np.frombuffer(joined, np.uint32)]
    blank = symbols <= _SPACE
    keep = np.ones(len(symbols), bool)
    keep[1:] = ~((symbols[1:] == _SPACE) & blank[:-1])
    symbols = symbols[keep]
    starts = symbols == _BREAK
    owner = np.cumsum(starts, dtype=np.int32) - 1
    letters = np.bincount(owner[symbols > _SPACE], minlength=len(texts))
    wide = np.where(starts, _SPACE, symbols).astype(np.uint64)
    grams = wide.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(wide), _SPACE, np.uint64)
        earlier[back:] = wide[:-back]
        # Nothing before a text's first character is seen.
        earlier[back:][owner[back:] != owner[:-back]] = _SPACE
        grams |= earlier << np.uint64(16 * back)
    return grams[~starts], owner[~starts], letters


def count_grams(docs: DataFrame) -> DataFrame:
    """Return ``lang, gram, n``: how often each 4-character window occurs in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)

        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang", sort=False)["text"]:
                parts = seen.setdefault(lang, [])
                for _, run in text_blocks(texts):
                    parts.append(np.unique(text_grams(run)[0], return_counts=True))
                    if len(parts) >= 16:
                        parts[:] = [merged(parts)]
        for lang, parts in seen.items():
            keys, n = merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
            )

    ship_code(docs.sparkSession)
    counts = docs.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class CharacterModels:
    """Kneser-Ney models of several languages over the same sorted hash arrays.

    For each order the arrays hold the hashed windows seen in any language
    with their interpolated log probability in every language, and the hashed
    contexts with the log weight that each language leaves to shorter windows.
    """

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        if not counts:
            return
        width = len(self.languages)
        levels: list[list[tuple[np.ndarray, np.ndarray]]] = [[counts[k] for k in self.languages]]
        for order in range(ORDER - 1, 0, -1):
            # A shorter window counts once for each character seen before it.
            levels.append([np.unique(grams & _mask(order), return_counts=True) for grams, _ in levels[-1]])
        levels.reverse()
        symbols = max(len(np.unique(np.concatenate([g for g, _ in levels[0]]))), 1)
        self.floor = np.float32(-np.log(symbols + 1))
        self.windows: list[tuple[np.ndarray, np.ndarray]] = []
        self.contexts: list[tuple[np.ndarray, np.ndarray]] = []
        for order, level in enumerate(levels, 1):
            union = np.unique(np.concatenate([g for g, _ in level]))
            heads = np.unique(union >> _BITS)
            own = np.zeros((len(union), width))
            left = np.ones((len(heads), width))
            for i, (grams, n) in enumerate(level):
                once, twice = np.sum(n == 1), np.sum(n == 2)
                discount = once / (once + 2 * twice) if once and twice else 0.5
                head = np.searchsorted(heads, grams >> _BITS)
                total = np.bincount(head, n, len(heads))
                kinds = np.bincount(head, minlength=len(heads))
                own[np.searchsorted(union, grams), i] = (n - discount) / total[head]
                left[:, i] = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            shorter = np.exp(self._log(union & _mask(order - 1), order - 1)) if order > 1 else np.exp(self.floor)
            value = own + left[np.searchsorted(heads, union >> _BITS)] * shorter
            self.contexts.append(self._hashed(heads, np.log(left)))
            self.windows.append(self._hashed(union, np.log(value)))

    @staticmethod
    def _hashed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashed = keys * _SPREAD
        order = np.argsort(hashed)
        return hashed[order], values[order].astype(np.float32)

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashed = keys * _SPREAD
        place = np.minimum(np.searchsorted(table[0], hashed), len(table[0]) - 1)
        return table[1][place], table[0][place] == hashed

    def _log(self, grams: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full((len(grams), len(self.languages)), self.floor, np.float32)
        value, known = self._find(self.windows[order - 1], grams)
        if not known.all():
            rest = grams[~known]
            weight, seen = self._find(self.contexts[order - 1], rest >> _BITS)
            weight[~seen] = 0
            value[~known] = weight + self._log(rest & _mask(order - 1), order - 1)
        return value

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and each text's number of letters."""
        grams, owner, letters = text_grams(texts)
        total = np.zeros((len(texts), len(self.languages)))
        size = np.bincount(owner, minlength=len(texts))
        if len(grams):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            total[owner[first]] = np.add.reduceat(self._log(grams, ORDER), first, axis=0, dtype=np.float64)
        return -total / np.maximum(size, 1)[:, None], letters


def fit_models(docs: DataFrame) -> CharacterModels:
    """Fit one model for each non-null ``lang`` of ``docs`` on all its texts.

    The driver receives the distinct windows of four letters, whose number is
    bounded by the alphabets and levels off as the corpus grows.
    """
    counts = count_grams(docs.where("lang IS NOT NULL AND text IS NOT NULL")).toArrow()
    langs = np.array(counts["lang"].to_pylist(), object)
    grams, n = counts["gram"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    out = {}
    for lang in set(langs):
        mine = langs == lang
        order = np.argsort(grams[mine])
        out[lang] = (grams[mine][order], n[mine][order])
    return CharacterModels(out)


def identify_language(docs: DataFrame, learn: Column, reject_share: float = 0.001, evidence: int = 20) -> DataFrame:
    """Return ``doc_id, lang_pred, score, cross_entropy, accepted`` for every document.

    Models are fitted on the rows for which ``learn`` holds; the language with
    the lowest cross-entropy per character wins (ties: the first by name).
    ``score`` is the winner's share of belief after at most ``evidence``
    characters.  A prediction is not ``accepted`` if its cross-entropy is
    above what all but ``reject_share`` of that language's texts reach: it
    is then probably in none of the known languages.  One learning row in ten
    is left out of the models and sets this limit; all learning rows do for
    a language that has none of them.

    Null texts, texts without a letter and all texts when nothing can be
    learned give ``und`` with score 0, not accepted.  Only ``doc_id``, ``text``
    and, for learning rows, ``lang`` are read.
    """
    spark = docs.sparkSession
    ship_code(spark)
    probe = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    held = spark.sparkContext.broadcast(fit_models(docs.where(learn & ~probe)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = held.value
        names = np.array([*models.languages, "und"], object)
        for batch in batches:
            best, belief, lowest = [], [], []
            for _, run in text_blocks(batch.column("text").to_pylist()):
                if not models.languages:
                    best += [-1] * len(run)
                    belief += [0.0] * len(run)
                    lowest += [0.0] * len(run)
                    continue
                entropy, letters = models.entropies(run)
                first = entropy.argmin(1)
                low = entropy.min(1)
                weight = np.exp((low[:, None] - entropy) * np.minimum(np.maximum(letters, 1), evidence)[:, None])
                best += np.where(letters > 0, first, -1).tolist()
                belief += np.where(letters > 0, 1 / weight.sum(1), 0.0).tolist()
                lowest += low.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learn"), pa.array(names[best], pa.string()), pa.array(belief), pa.array(lowest)],
                ["doc_id", "learn", "lang_pred", "score", "cross_entropy"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), learn.alias("learn"), "text")
    scored = stage(
        rows.mapInArrow(score, "doc_id long, learn boolean, lang_pred string, score double, cross_entropy double"), "languages"
    )
    most = {
        name: F.percentile_approx(F.when(rows, F.col("cross_entropy")), 1 - reject_share, 10_000)
        for name, rows in (("left_out", probe), ("any", F.lit(True)))
    }
    limits = {
        r["lang_pred"]: r["most"]
        for r in scored.where("learn AND lang_pred <> 'und'")
        .groupBy("lang_pred")
        .agg(F.coalesce(most["left_out"], most["any"]).alias("most"))
        .collect()
    }
    accepted = F.lit(False)
    for lang, most in limits.items():
        accepted = accepted | ((F.col("lang_pred") == lang) & (F.col("cross_entropy") <= most))
    return scored.drop("learn").withColumn("accepted", accepted)
