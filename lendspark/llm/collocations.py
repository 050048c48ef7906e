"""Find word groups that occur together far more often than their parts suggest.

Every task indexes its texts as shards of word numbers.  A shard's index holds
the Burrows-Wheeler transform of the words in reading order and of the words
read backwards; phrases are intervals of both, and grow by a word on either
side (Lam et al., 2009).  The counts of all shards are then added up.

Most word pairs are rare, and no phrase with a rare pair can be frequent.  A
first pass therefore counts pairs by hash, and a bitmap of fixed size tells the
second pass, which counts words and phrases, which pairs may be frequent.  A
collision only lets a rare phrase through to the exact count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm._support import stage
from lendspark.session import ship_code

_ENDS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes(range(65, 91))
_PLAIN = bytes.maketrans(_ENDS + _LETTERS + b"\t", b"\n" * len(_ENDS) + _LETTERS.lower() + b" ")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Shard:
    """Words of one language: ``ids`` in text order, 0 between pieces of text, and the word of each id from 1."""

    def __init__(self, lang: str, texts: list[str]):
        data = "\n".join(texts).encode().translate(_PLAIN).replace(b"\n", b" \n ")
        coded = pc.split_pattern(pa.array([data], pa.large_binary()).cast(pa.large_string()), " ").flatten().dictionary_encode()
        words, codes = coded.dictionary, coded.indices.to_numpy()
        blank, end = (pc.index(words, mark).as_py() for mark in ("", "\n"))
        self.lang, self.words = lang, words
        self.ids = (codes[codes != blank] + 1).astype(np.int64)
        self.ids[self.ids == end + 1] = 0
        self.n_words = int(np.count_nonzero(self.ids))
        seed = pd.util.hash_array(np.array([lang], object))
        self.hashes = np.concatenate(([0], pd.util.hash_array(words.to_numpy(zero_copy_only=False)) ^ seed)).astype(np.uint64)

    def pair_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Where two words follow each other, and the hashes of those pairs."""
        at = np.flatnonzero((self.ids[:-1] > 0) & (self.ids[1:] > 0))
        left, right = self.hashes[self.ids[at]], self.hashes[self.ids[at + 1]]
        return at, (left ^ left >> np.uint64(29)) * _MIX ^ right

    def hashed_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all pairs of neighbouring words, with their counts."""
        hashes = np.sort(self.pair_hashes()[1])
        starts = np.flatnonzero(np.concatenate((np.ones(len(hashes[:1]), bool), hashes[1:] != hashes[:-1])))
        return hashes[starts], np.diff(starts, append=len(hashes))

    def phrases(self, frequent: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All words, and longer phrases whose pairs may be ``frequent``: word ids (a column per word) and counts."""
        seen = np.bincount(self.ids, minlength=1)
        seen[0] = 0
        yield np.flatnonzero(seen)[:, None], seen[seen > 0]
        at, hashes = self.pair_hashes()
        joined = np.zeros(len(self.ids) + 1, bool)
        joined[at[_holds(frequent, hashes)]] = True
        # Only words in such a pair are indexed, with a gap wherever a pair is rare.
        kept = np.flatnonzero(joined[:-1] | np.insert(joined[:-2], 0, False)[: len(self.ids)])
        place = np.arange(1, len(kept) + 1) + np.insert(np.cumsum(~joined[kept[:-1]]), 0, 0)[: len(kept)]
        text = np.zeros(int(place[-1]) + 2 if len(kept) else 1, np.int64)
        text[place] = self.ids[kept]
        yield from PhraseIndex(text, longest).grow(longest)


class PhraseIndex:
    """Two-way index of a text of word ids that starts and ends with 0, for phrases of up to ``depth`` words."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text
        self.ahead = _Order(text, depth)
        self.back = _Order(text[::-1], depth)

    def grow(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All phrases of 2 to ``longest`` words, with their counts; grown to the right and to the left in turn."""
        here, there = self.back, self.ahead
        phrases = np.arange(self.text.max(initial=0) + 1)[:, None]
        label = np.where(here.first > 0, here.first, -1)
        for size in range(2, longest + 1):
            label, parents, words, counts = here.extend(label)
            if not len(counts):
                return
            parts = (phrases[parents], words[:, None])
            phrases = np.concatenate(parts if here is self.back else parts[::-1], axis=1)
            yield phrases, counts
            # The same occurrences as rows of the other order, whose phrases end where these start.
            rows = np.flatnonzero(label >= 0)
            other = np.full(len(label), -1)
            other[there.row[len(label) - size - here.rows[rows]]] = label[rows]
            here, there, label = there, here, other


class _Order:
    """Positions of a text sorted by the words that follow, and its Burrows-Wheeler transform."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, known = np.unique(text, return_inverse=True)[1], 1
        rows = np.argsort(rank, kind="stable")
        while known < depth:
            step = min(known, depth - known)
            later = np.append(rank, np.zeros(step, rank.dtype))[step:]
            key = rank * (int(rank.max(initial=0)) + 1) + later
            rows = np.argsort(key, kind="stable")
            ordered = key[rows]
            rank = np.empty(len(text), np.int64)
            rank[rows] = np.cumsum(np.diff(ordered, prepend=ordered[:1]) != 0)
            known += step
        self.rows = rows
        self.row = np.empty(len(text), np.int64)
        self.row[rows] = np.arange(len(text))
        self.first = text[rows]
        # Where the transform holds each word, in the order of the rows that start with it (the LF mapping, inverted).
        self.source = np.argsort(text[rows - 1], kind="stable")

    def extend(self, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Put every possible word before all phrases at once.

        ``label`` tells for each row which phrase its text starts with, or -1.
        Returns the labels of the longer phrases, and for each of them the
        phrase it came from, the new word and its count.
        """
        parent = label[self.source]
        live = (parent >= 0) & (self.first > 0)
        new = live.copy()
        new[1:] &= (parent[1:] != parent[:-1]) | (self.first[1:] != self.first[:-1])
        starts = np.flatnonzero(new)
        longer = np.where(live, np.cumsum(new) - 1, -1)
        return longer, parent[starts], self.first[starts], np.bincount(longer[live], minlength=len(starts))


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _shards(batches: Iterable[pa.RecordBatch], characters: int) -> Iterator[Shard]:
    held: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > characters:
                yield from (Shard(*item) for item in held.items())
                held, size = {}, 0
    yield from (Shard(*item) for item in held.items())


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5, shard_characters: int = 12_000_000, filter_bits: int = 26) -> DataFrame:
    """Return ``lang, phrase, words, f`` for all phrases of up to ``longest`` words that occur ``least`` times in a language.

    Words are separated by blanks, lower-cased in A-Z, and joined by one space
    in ``phrase``.  A phrase lies within a piece of text without ``.,;:!?`` or a
    line break; overlapping occurrences all count.  The empty phrase, with 0
    words, counts all words of its language.  A null ``lang`` is ``und``, a null
    text empty; repeated rows count again; other columns are ignored.
    """
    ship_code(docs.sparkSession)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, shard_characters):
            hashes, counts = shard.hashed_pairs()
            for at in range(0, len(hashes), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[part].view(np.int64)), pa.array(counts[part])], ["h", "n"])

    counted = docs.mapInArrow(count_hashes, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.col("h").bitwiseAND(F.lit((1 << filter_bits) - 1))
    chunks = counted.groupBy(F.shiftright(bit, 15).alias("chunk")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits"))
    bitmap = np.zeros(1 << filter_bits - 3, np.uint8)
    for chunk in chunks.toLocalIterator():
        bitmap[chunk["chunk"] * 4096 :][:4096] = np.frombuffer(chunk["bits"], np.uint8)
    frequent = docs.sparkSession.sparkContext.broadcast(bitmap)

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "words", "f"]
        for shard in _shards(batches, shard_characters):
            yield pa.RecordBatch.from_arrays([pa.array([shard.lang]), pa.array([""]), pa.array([0], pa.int32()), pa.array([shard.n_words])], names)
            for phrases, counts in shard.phrases(frequent.value, longest):
                for at in range(0, len(counts), 100_000):
                    part = phrases[at : at + 100_000]
                    parts = [shard.words.take(pa.array(column - 1)).cast(pa.string()) for column in part.T]
                    text = pc.binary_join_element_wise(*parts, " ") if len(parts) > 1 else parts[0]
                    n = len(part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard.lang] * n), text, pa.array(np.full(n, part.shape[1], np.int32)), pa.array(counts[at : at + n])], names)

    found = docs.mapInArrow(count_texts, "lang string, phrase string, words int, f long")
    total = found.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))
    return total.where((F.col("f") >= least) | (F.col("words") == 0))


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, covered_percent: int = 100, top: int = 2000) -> DataFrame:
    """Return the ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut
    in two at each place; with ``l`` and ``r`` occurrences of the parts among the
    language's ``n`` words, the cut's score is ``floor(1000 * a * n / (l * r))``.
    The lowest score counts, at the first such cut.  Phrases inside a longer one
    with at least ``covered_percent`` of their occurrences are left out.  Ties in
    score go to the higher ``a``, then to the phrase that sorts first.

    Nulls and repeated rows are treated as by :func:`count_phrases`; without
    documents there are no phrases.
    """
    counts = stage(count_phrases(docs, least, longest), "phrases")
    totals = counts.where("words = 0").select("lang", F.col("f").cast("decimal(19,0)").alias("n"))
    parts = counts.where("words > 0").select("lang", "phrase", "f")
    word = F.split("phrase", " ", -1)

    def joined(start, length):
        return F.array_join(F.slice(word, start, length), " ")

    # A phrase lies in a longer one only if it lies in one that is longer by a word and as frequent at least.
    longer = counts.where("words > 2").select(
        "lang", F.explode(F.array(joined(F.lit(1), F.col("words") - 1), joined(F.lit(2), F.col("words") - 1))).alias("phrase"), F.col("f").alias("within")
    ).groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    phrases = counts.where("words > 1").join(longer, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < covered_percent * F.col("f")))
    cuts = phrases.select(
        "lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    ).select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(15,0)) * n) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    lowest = cuts.groupBy("lang", "phrase", "a", F.col("n").cast("long").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
