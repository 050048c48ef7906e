"""Drop lines that many documents share, reversibly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lendspark.llm._support import partitions, stage
from lendspark.session import ship_code

_BLANKS = b" \t\n\x0b\x0c\r"
_POSTING = "k1 long, k2 long, doc_id long"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of a line, blind to blanks at its ends and to the case of A-Z; None for a short line."""
    line = line.strip(_BLANKS).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxh3_128_digest(line)


def line_postings(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return ``k1, k2, doc_id``: each document once for each of its long lines' keys."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                own = {line_key(line, min_chars) for line in (text or "").encode().split(b"\n")} - {None}
                keys += own
                owners += [doc] * len(own)
            pairs = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            columns = [np.ascontiguousarray(pairs[:, 0]), np.ascontiguousarray(pairs[:, 1]), np.array(owners, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["k1", "k2", "doc_id"])

    ship_code(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(post, _POSTING)


class CuckooFilter:
    """A set of 64-bit keys in 16-bit fingerprints, with deletion; it may err only by saying yes.

    Each key has two buckets of four places.  Keys that find no place, even
    after moving others, are kept whole beside the table.
    """

    def __init__(self, expected: int):
        self.mask = np.uint64(2 ** max(int(np.ceil(np.log2(max(expected, 1) / 3.2 + 1))), 1) - 1)
        self.table = np.zeros((int(self.mask) + 1, 4), np.uint16)
        self.rest: dict[int, int] = {}

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = keys & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return (bucket ^ (mark.astype(np.uint64) * np.uint64(0x5BD1E995))) & self.mask

    def insert(self, key: int, moves: int = 100) -> None:
        mark, first, second = (x[0] for x in self._places(np.array([key], np.uint64)))
        bucket, whole = first, mark
        for bucket in (first, second):
            free = np.flatnonzero(self.table[int(bucket)] == 0)
            if len(free):
                self.table[int(bucket), free[0]] = mark
                return
        trail = []
        for step in range(moves):
            place = (int(bucket), (int(whole) + step) % 4)
            trail.append((place, self.table[place]))
            whole, self.table[place] = self.table[place], whole
            bucket = self._other(np.uint64(place[0]), whole)
            free = np.flatnonzero(self.table[int(bucket)] == 0)
            if len(free):
                self.table[int(bucket), free[0]] = whole
                return
        for place, old in reversed(trail):
            self.table[place] = old
        self.rest[key] = self.rest.get(key, 0) + 1

    def delete(self, key: int) -> None:
        """Take out a key that was inserted."""
        if self.rest.get(key):
            self.rest[key] -= 1
            return
        mark, first, second = (x[0] for x in self._places(np.array([key], np.uint64)))
        for bucket in (first, second):
            held = np.flatnonzero(self.table[int(bucket)] == mark)
            if len(held):
                self.table[int(bucket), held[0]] = 0
                return

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(keys)
        hit = (self.table[first] == mark[:, None]).any(1) | (self.table[second] == mark[:, None]).any(1)
        kept = [k for k, n in self.rest.items() if n]
        return hit | np.isin(keys, np.array(kept, np.uint64)) if kept else hit


class LineFilters:
    """Cuckoo filters over the keys of repeated lines, one per shard of keys, as the table ``shard, filter``.

    Rows meet the filter of their shard in the same task, so no task needs
    them all and their number can grow with the lines.
    """

    def __init__(self, table: DataFrame, shards: int, keys_per_shard: int):
        self.table, self.shards, self.keys_per_shard = table, shards, keys_per_shard

    @classmethod
    def build(cls, repeated: DataFrame, keys_per_shard: int = 50_000) -> LineFilters:
        """Filters that hold each key of ``repeated(k1, k2)``."""
        empty = cls(repeated.sparkSession.createDataFrame([], "shard int, filter binary"), max(-(-repeated.count() // keys_per_shard), 1), keys_per_shard)
        return empty.update(repeated.select("k1", "k2", F.lit(True).alias("added")))

    def _shard(self) -> Column:
        return F.pmod(F.shiftright("k2", 8), F.lit(self.shards)).cast("int").alias("shard")

    def update(self, changes: DataFrame) -> LineFilters:
        """The filters after inserting or deleting each key of ``changes(k1, k2, added)``."""
        capacity = self.keys_per_shard

        def change(held, changed):
            import pickle

            import pandas as pd

            if changed.empty:
                return held
            shard = int(changed["shard"].iloc[0])
            made = CuckooFilter(capacity) if held.empty else pickle.loads(held["filter"].iloc[0])
            for key, added in zip(changed["k1"].to_numpy().view(np.uint64).tolist(), changed["added"], strict=True):
                (made.insert if added else made.delete)(key)
            return pd.DataFrame({"shard": [shard], "filter": [pickle.dumps(made)]})

        ship_code(changes.sparkSession)
        changes = changes.select("k1", "added", self._shard())
        table = self.table.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(change, "shard int, filter binary")
        return LineFilters(stage(table, "line-filters"), self.shards, capacity)

    def screen(self, postings: DataFrame) -> DataFrame:
        """Leave out the rows of ``postings`` whose key is surely in no filter.

        Shards with many rows, such as that of a line which most documents hold,
        are cut into pieces by document, each with a copy of the filter.
        """
        share = max(postings.count() // (4 * partitions(postings.sparkSession)), 1)
        keyed = postings.select("*", self._shard())
        # Only as many shards as there are shares can exceed one, so this table has a bound.
        large = keyed.groupBy("shard").agg(F.ceil(F.count("*") / share).cast("int").alias("pieces")).where("pieces > 1")
        large = F.broadcast(stage(large, "large-shards"))
        pieces = F.coalesce("pieces", F.lit(1))
        rows = keyed.join(large, "shard", "left").select(
            "shard", F.pmod(F.xxhash64("doc_id"), pieces).cast("int").alias("piece"), F.lit(None).cast("binary").alias("filter"), "k1", "k2", "doc_id"
        )
        nothing = [F.lit(None).cast("long").alias(c) for c in ("k1", "k2", "doc_id")]
        copies = self.table.join(large, "shard", "left").select("shard", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"), "filter", *nothing)

        def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            import pickle

            held, owner = None, None
            for batch in batches:
                groups = np.stack([batch.column(c).to_numpy() for c in ("shard", "piece")], 1)
                starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(1)]) if len(groups) else []
                for start, end in zip(starts, [*starts[1:], len(groups)], strict=True):
                    first = batch.column("filter")[int(start)].as_py()
                    if first is not None:
                        held, owner = pickle.loads(first), tuple(groups[start])
                        start += 1
                    if start < end and owner == tuple(groups[start]):
                        own = batch.slice(start, end - start).select(["k1", "k2", "doc_id"])
                        yield own.filter(pa.array(held.contains(own.column("k1").to_numpy().view(np.uint64))))

        together = rows.unionByName(copies).repartition("shard", "piece")
        return together.sortWithinPartitions("shard", "piece", F.isnull("filter")).mapInArrow(passed, _POSTING)


class LineIndex:
    """Which documents hold which lines: postings, exact reference counts, and filters of the repeated lines.

    ``postings`` has a row per document and line key; ``counts`` has for each key
    the number of documents ``n`` and the largest of them, ``keeper``; ``filters``
    hold the keys of at least ``min_docs`` documents.  Inserting documents and
    then deleting them gives the counts from before, and the filters forget
    what is no longer repeated, so a deduplication can always be undone.
    """

    def __init__(self, postings: DataFrame, min_docs: int = 3, counts: DataFrame | None = None, filters: LineFilters | None = None):
        self.postings, self.min_docs = postings, min_docs
        self.counts = self._count(postings) if counts is None else counts
        self.repeated = self.counts.where(F.col("n") >= min_docs)
        if filters is None:
            self.repeated = stage(self.repeated, "repeated-lines")
            filters = LineFilters.build(self.repeated)
        elif self.repeated.count() > 1.2 * filters.shards * filters.keys_per_shard:
            filters = LineFilters.build(self.repeated, filters.keys_per_shard)
        self.filters = filters

    @staticmethod
    def _count(postings: DataFrame) -> DataFrame:
        return postings.groupBy("k1", "k2").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))

    def _changed(self, postings: DataFrame, counts: DataFrame, touched: DataFrame) -> LineIndex:
        """The index with new tables, and with filters that follow the keys in ``touched`` which became repeated or ceased to be."""
        before, after = (c.where(F.col("n") >= self.min_docs).join(touched, ["k1", "k2"], "left_semi").select("k1", "k2") for c in (self.counts, counts))
        gained = after.join(before, ["k1", "k2"], "left_anti").withColumn("added", F.lit(True))
        lost = before.join(after, ["k1", "k2"], "left_anti").withColumn("added", F.lit(False))
        return LineIndex(postings, self.min_docs, counts, self.filters.update(gained.unionByName(lost)))

    def insert(self, docs: DataFrame, min_chars: int = 20) -> LineIndex:
        """The index with ``docs``, none of which it holds yet."""
        new = stage(line_postings(docs, min_chars), "postings")
        counts = self.counts.unionByName(self._count(new))
        counts = counts.groupBy("k1", "k2").agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper"))
        postings = stage(self.postings.unionByName(new), "postings")
        return self._changed(postings, stage(counts, "line-counts"), new.select("k1", "k2"))

    def delete(self, ids: DataFrame) -> LineIndex:
        """The index without the documents in ``ids(doc_id)``; only the keys of their lines are counted anew."""
        ids = ids.select("doc_id").distinct()
        left = stage(self.postings.join(ids, "doc_id", "left_anti"), "postings")
        touched = stage(self.postings.join(ids, "doc_id").select("k1", "k2").distinct(), "touched-lines")
        counts = self.counts.join(touched, ["k1", "k2"], "left_anti").unionByName(
            self._count(left.join(touched, ["k1", "k2"], "left_semi"))
        )
        return self._changed(left, stage(counts, "line-counts"), touched)

    def find_repeated(self, postings: DataFrame) -> DataFrame:
        """The rows of ``postings`` whose line at least ``min_docs`` documents of the index hold, with ``n`` and ``keeper``."""
        return self.filters.screen(postings).join(self.repeated, ["k1", "k2"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, index: LineIndex | None = None) -> DataFrame:
    """Drop every long line that at least ``min_docs`` documents hold, except in the largest ``doc_id``.

    Lines are cut at line feeds and compared without blanks at their ends and
    without regard to the case of A-Z; lines under ``min_chars`` characters
    stay.  Returns ``docs`` with the new ``text`` and two more columns,
    ``lines_before`` and ``lines_dropped``, which replace columns of those
    names.  A null text counts as one empty line and becomes an empty text.
    A repeated row counts as a document of its own.

    With ``index``, which must hold ``docs`` and may hold many more documents,
    its counts and its ``min_docs`` decide; only ``docs`` are read and cleaned.
    """
    postings = stage(line_postings(docs, min_chars), "postings")
    index = index or LineIndex(postings, min_docs)
    gone = (
        index.find_repeated(postings)
        .where("doc_id <> keeper")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list(F.array("k1", "k2"))).alias("_gone"))
    )
    docs = docs.drop("lines_before", "lines_dropped", "_gone")
    names = docs.columns
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, keys in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist(), strict=True):
                text = text or ""
                before.append(text.count("\n") + 1)
                if keys:
                    out = {np.array(keys[i : i + 2], np.int64).tobytes() for i in range(0, len(keys), 2)}
                    lines = text.encode().split(b"\n")
                    text = b"\n".join(kept := [x for x in lines if line_key(x, min_chars) not in out]).decode()
                    dropped.append(len(lines) - len(kept))
                else:
                    dropped.append(0)
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            columns += [pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lines_before", "lines_dropped"])

    schema = ", ".join([*fields, "lines_before long", "lines_dropped long"])
    joined = docs.join(gone, "doc_id", "left").select(*names, "_gone")
    return joined.mapInArrow(rewrite, schema)
