"""Find documents that hold passages of a benchmark, word for word or paraphrased."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm._support import text_blocks
from lendspark.session import ship_code

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one bit of a number per word of ``a``."""
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    whole = (1 << len(a)) - 1
    row = whole
    for word in b:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & whole
    return len(a) - row.bit_count()


def document_frequency(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many texts each of ``words`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(words.intersection(words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in found.collect()}


class LatentSpace:
    """Benchmark items and the words they use as vectors of one latent space.

    ``words`` has a vector for each word of ``place``; ``items`` has unit vectors.  A
    window is near an item from the cosine in ``least``: the one that a window of
    unrelated words has which holds ``overlap`` of the item's words, or is filled to that
    share by a longer item, times ``nearness``.
    """

    def __init__(self, texts: list[list[str]], vocabulary: list[str], words: np.ndarray, window: int, overlap: float, nearness: float):
        self.place = {w: i for i, w in enumerate(vocabulary)}
        self.words = words
        items = np.stack([words[[self.place[w] for w in text]].sum(0) for text in texts])
        self.items = items / np.maximum(np.linalg.norm(items, axis=1, keepdims=True), 1e-9)
        sizes = np.array([len(text) for text in texts])
        self.least = (nearness * overlap * np.sqrt(np.minimum(sizes, window) / np.maximum(sizes, window))).astype(np.float32)
        self.half = max(window // 2, 1)

    def near(self, texts: list[list[str]]) -> np.ndarray:
        """Whether some window of each text (rows) is near each item (columns).

        Windows start every half window, so two neighbouring halves make one.
        """
        place, half = self.place, self.half
        sizes = np.array([len(words) for words in texts])
        halves = np.maximum(-(-sizes // half), 1)
        first = np.cumsum(halves) - halves
        word = np.array([place.get(w, -1) for words in texts for w in words], np.int64)
        at = (np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // half + np.repeat(first, sizes)
        at, word = at[word >= 0], word[word >= 0]
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        sums = np.zeros((halves.sum(), self.words.shape[1]), np.float32)
        for i in range(0, len(starts), 1000):
            part = starts[i : i + 1001]
            end = part[1000] if len(part) > 1000 else len(word)
            sums[at[part[:1000]]] = np.add.reduceat(self.words[word[part[0] : end]], part[:1000] - part[0], axis=0)
        follows = np.ones(len(sums), bool)
        follows[first] = False
        joined = sums.copy()
        joined[:-1] += sums[1:] * follows[1:, None]
        length = np.linalg.norm(joined, axis=1, keepdims=True)
        return np.logical_or.reduceat((joined @ self.items.T >= self.least * length) & (length > 1e-6), first, axis=0)


def latent_vectors(passages: DataFrame, rank: int, seed: int = 3) -> DataFrame:
    """Return ``block, vocabulary, vectors``: a latent vector for each word of each block of ``passages(block, text)``.

    Each block's TF-IDF matrix gets a randomised singular value decomposition, in a
    task of its own.  A word's inverse document frequency is shared between
    passage and window, a square root each, so that a few rare words don't
    outweigh all others.  A block of up to ``rank`` passages is held without loss.
    """

    def decompose(frame):
        import pandas as pd

        texts = [Counter(words_of(t)) for t in frame["text"]]
        seen = Counter(w for t in texts for w in t)
        vocabulary = sorted(seen)
        place = {w: i for i, w in enumerate(vocabulary)}
        scale = np.sqrt(1 + np.log((1 + len(texts)) / (1 + np.array([seen[w] for w in vocabulary]))))
        matrix = np.zeros((len(texts), len(vocabulary)))
        for row, text in zip(matrix, texts, strict=True):
            at = [place[w] for w in text]
            row[at] = np.array(list(text.values())) * scale[at]
            row /= np.linalg.norm(row)
        width = min(rank + 10, *matrix.shape)
        basis = np.random.default_rng(seed).standard_normal((len(vocabulary), width))
        for _ in range(3):
            basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
        _, _, turned = np.linalg.svd(matrix @ basis, full_matrices=False)
        vectors = (basis @ turned[:rank].T * scale[:, None]).astype(np.float32)
        return pd.DataFrame({"block": frame["block"].iloc[:1], "vocabulary": [vocabulary], "vectors": [vectors.tobytes()]})

    return passages.groupBy("block").applyInPandas(decompose, "block int, vocabulary array<string>, vectors binary")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: float = 0.7,
    answer_overlap: float = 0.5,
    nearness: float = 0.7,
    rank: int = 256,
    window: int = 40,
    items_at_once: int = 2048,
) -> DataFrame:
    """Return ``doc_id, item_ids, overlap`` for every document.

    Texts are read in windows of ``window`` words, each overlapping half of the next.
    Items that a window comes near to in a latent space (see :class:`LatentSpace`)
    are then looked for word by word.  An item is found where a stretch of the text has
    ``overlap`` of its words in order, and ``answer_overlap`` of its last quarter,
    where the answer stands.  Stretches are ``window`` words longer than twice the
    item, or five times as long as the item if that is less; each starts half a
    window after the last.  ``item_ids`` lists the items found, ascending; ``overlap`` is
    the largest share of an item's words, 0 if none is found.

    A latent space holds up to ``rank`` items.  The benchmark is searched in groups of
    ``items_at_once``, the only part that goes to every task.  Null and empty texts
    match nothing, as do items without words; items that share an id are told
    apart by text.
    """
    spark = docs.sparkSession
    ship_code(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    groups = max(-(-benchmark.count() // items_at_once), 1)
    group = F.pmod(F.xxhash64("text"), F.lit(groups))
    found = None
    for i in range(groups):
        hits = _search(docs, benchmark.where(group == i), overlap, answer_overlap, nearness, rank, window)
        found = hits if found is None else found.unionByName(hits)
    if groups == 1:
        return found
    return found.groupBy("doc_id").agg(F.array_sort(F.flatten(F.collect_list("item_ids"))).alias("item_ids"), F.max("overlap").alias("overlap"))


class PassageFinder:
    """Finds ``items``, pairs of an id and words, in texts, word by word.

    Only stretches that can't have enough of an item's words are passed over:
    those with fewer than three of its rarest words, taken so many that the
    others alone are too few.  ``seen`` says how common a word is; this affects the
    time taken, not what is found.
    """

    def __init__(self, items: list[tuple[int, list[str]]], seen: dict[str, int], overlap: float, answer_overlap: float, window: int):
        self.items, self.overlap, self.answer_overlap = items, overlap, answer_overlap
        self.reach = [min(window, 3 * len(words)) for _, words in items]
        self.place: dict[str, int] = {}
        holders: list[list[int]] = []
        least = []
        for i, (_, words) in enumerate(items):
            # Rounded down, so that no share of exactly ``overlap`` is missed.
            needed = max(math.ceil(overlap * len(words) - 1e-9), 1)
            least.append(min(needed, 3))
            rare_first = sorted(words, key=lambda w: (seen.get(w, 0), w))
            for word in set(rare_first[: len(words) - needed + least[i]]):
                if self.place.setdefault(word, len(holders)) == len(holders):
                    holders.append([])
                holders[self.place[word]].append(i)
        self.least = np.array(least, np.int64)
        self.spans = np.array([2 * len(words) + r for (_, words), r in zip(items, self.reach, strict=True)], np.int64)
        self.counts = np.array([len(h) for h in holders], np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        self.holders = np.array([i for h in holders for i in h], np.int64)

    def stretches(self, words: list[str], near: np.ndarray) -> dict[int, set[int]]:
        """For each item marked in ``near`` that ``words`` may hold, the starts of the windows to compare."""
        place = self.place
        marked = [(i, place[w]) for i, w in enumerate(words) if w in place]
        if not marked:
            return {}
        at, word = np.array(marked).T
        counts = self.counts[word]
        ends = np.cumsum(counts)
        item = self.holders[np.arange(ends[-1]) + np.repeat(self.starts[word] - ends + counts, counts)]
        at = np.repeat(at, counts)[near[item]]
        item = item[near[item]]
        order = np.argsort(item, kind="stable")
        item, at = item[order], at[order]
        last = np.arange(len(item)) + self.least[item] - 1
        inside = np.minimum(last, len(item) - 1)
        enough = (last == inside) & (item[inside] == item) & (at[inside] - at < self.spans[item])
        found: dict[int, set[int]] = {}
        for i, first, final in zip(item[enough].tolist(), at[enough].tolist(), at[inside[enough]].tolist(), strict=True):
            own, reach = len(self.items[i][1]), self.reach[i]
            step = max(reach // 2, 1)
            lowest = max(-(-(final - reach - own + 1) // step), 0)
            found.setdefault(i, set()).update(range(lowest * step, min(first + own, len(words) - 1) + 1, step))
        return found

    def find(self, words: list[str], near: np.ndarray) -> dict[int, float]:
        """Ids of the items marked in ``near`` that ``words`` hold, each with the share of its words."""
        got: dict[int, float] = {}
        for i, starts in self.stretches(words, near).items():
            key, own = self.items[i]
            answer = own[-max(len(own) // 4, 1) :]
            for start in sorted(starts):
                around = words[max(start - len(own), 0) : start + self.reach[i] + len(own)]
                share = common_subsequence(own, around) / len(own)
                if share >= self.overlap and common_subsequence(answer, around) >= self.answer_overlap * len(answer):
                    got[key] = max(share, got.get(key, 0.0))
        return got


def _search(
    docs: DataFrame, benchmark: DataFrame, overlap: float, answer_overlap: float, nearness: float, rank: int, window: int
) -> DataFrame:
    spark = docs.sparkSession
    rows = [r for r in benchmark.collect() if words_of(r["text"])]
    items = [(r["item_id"], words_of(r["text"])) for r in rows]
    seen = document_frequency(docs.sample(0.02, seed=3), {w for _, words in items for w in words})
    blocks = spark.createDataFrame([(i // rank, r["text"]) for i, r in enumerate(rows)], "block int, text string")
    spaces = []
    for r in latent_vectors(blocks, rank).orderBy("block").collect():
        vectors = np.frombuffer(r["vectors"], np.float32).reshape(len(r["vocabulary"]), -1)
        texts = [words for _, words in items[r["block"] * rank : (r["block"] + 1) * rank]]
        spaces.append(LatentSpace(texts, r["vocabulary"], vectors, window, overlap, nearness))
    held = spark.sparkContext.broadcast((spaces, PassageFinder(items, seen, overlap, answer_overlap, window)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces, finder = held.value
        for batch in batches:
            found: list[dict[int, float]] = []
            for _, run in text_blocks(batch.column("text").to_pylist(), 100_000):
                texts = [words_of(text) for text in run]
                near = np.hstack([space.near(texts) for space in spaces]) if spaces else np.zeros((len(texts), 0), bool)
                found += [finder.find(words, own) if own.any() else {} for words, own in zip(texts, near, strict=True)]
            hits = pa.array([sorted(got) for got in found], pa.list_(pa.int64()))
            best = pa.array([max(got.values(), default=0.0) for got in found], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), hits, best], ["doc_id", "item_ids", "overlap"])

    return docs.mapInArrow(search, "doc_id long, item_ids array<long>, overlap double")
