"""Group near-duplicate texts by the distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendspark.llm._support import partitions, stage
from lendspark.llm.components import connected_components
from lendspark.session import ship_code

_SEED = 42
#: Two-bit segments: 32 bit counts of 0 to 2, in two halves of 16.
_HALF = 16


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint``: the 64-bit SimHash of every text as a whole number.

    Each run of ``words`` words, A-Z in lower case, votes with its XXH64; a
    bit is set if over half of the votes have it.  A text with fewer words is
    one run; one without words, or null, has the fingerprint 0.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.zeros(batch.num_rows, np.uint64)
            for i, text in enumerate(batch.column("text").to_pylist()):
                tokens = (text or "").encode().lower().split()
                if not tokens:
                    continue
                if len(tokens) <= words:
                    prints[i] = xxh64_intdigest(b" ".join(tokens), _SEED)
                    continue
                whole = b" ".join(tokens)
                ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
                starts = [0, *(ends[:-words] + 1).tolist()]
                votes = np.array(
                    [xxh64_intdigest(whole[a:b], _SEED) for a, b in zip(starts, ends[words - 1 :].tolist(), strict=True)], np.uint64
                )
                ones = np.zeros(64, np.int64)
                for at in range(0, len(votes), 100_000):
                    ones += np.unpackbits(votes[at : at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                prints[i] = np.packbits(2 * ones > len(votes), bitorder="little").view(np.uint64)[0]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    ship_code(docs.sparkSession)
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(hash_texts, "doc_id long, fingerprint long")


def _cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid cells in which each fingerprint looks for others, and the fingerprint of each.

    A fingerprint becomes its bit counts per two-bit segment.  Their Manhattan
    distance is at most the number of differing bits, so of two fingerprints
    at most 3 bits apart, one half's counts are at most 1 apart: equal, or
    one step apart in one segment.  Of two neighbouring cells one has an odd
    sum; its fingerprints visit the cells around, the others stay at home.
    """
    pairs = (prints & np.uint64(0x5555555555555555)) + ((prints >> np.uint64(1)) & np.uint64(0x5555555555555555))
    cells, owners = [], []
    index = np.arange(len(prints))
    for half in (0, 1):
        home = (pairs >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        counts = (home[:, None] >> np.arange(0, 32, 2, dtype=np.uint64)) & np.uint64(3)
        label = np.uint64(half << 32)
        cells.append(home | label)
        owners.append(index)
        odd = counts.sum(1) % 2 == 1
        for segment in range(_HALF):
            step = np.uint64(1 << (2 * segment))
            up = odd & (counts[:, segment] < 2)
            down = odd & (counts[:, segment] > 0)
            cells += [(home[up] + step) | label, (home[down] - step) | label]
            owners += [index[up], index[down]]
    return np.concatenate(cells), np.concatenate(owners)


def _link_cells(most_bits: int):
    """A function that links close fingerprints within each run of equal cells of a sorted partition."""

    def links(cell: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        root = np.arange(len(cell))
        at, lag = root, 0
        while len(at):
            lag += 1
            at = at[at + lag < len(cell)]
            at = at[cell[at] == cell[at + lag]]
            close = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= most_bits]
            # Join groups that are still apart; what is joined already adds no link.
            while len(close := close[root[close] != root[close + lag]]):
                high, low = np.maximum(root[close], root[close + lag]), np.minimum(root[close], root[close + lag])
                np.minimum.at(root, high, low)
                while len(moved := np.flatnonzero(root[root] != root)):
                    root[moved] = root[root[moved]]
        joined = np.flatnonzero(root != np.arange(len(root)))
        return prints[joined], prints[root[joined]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, prints = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                more = np.stack([batch.column("cell").to_numpy(), batch.column("part").to_numpy()], 1)
                cells = np.concatenate([cells, more])
                prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
            if not len(cells):
                continue
            last = (cells == cells[-1]).all(1)
            whole = len(cells) if batch is None else int(np.argmax(last))
            if whole:
                change = np.any(np.diff(cells[:whole], axis=0, prepend=cells[:1] - 1) != 0, axis=1)
                a, b = links(np.cumsum(change), prints[:whole])
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            cells, prints = cells[whole:], prints[whole:]

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def link_fingerprints(distinct: DataFrame, most_bits: int = 3, block: int = 2000) -> DataFrame:
    """Return links ``a, b`` that join all fingerprints at most ``most_bits`` (up to 3) bits apart.

    The links span the same groups as all close pairs would, with fewer than
    one link for each fingerprint and cell.  A cell with more than ``block``
    fingerprints is compared in pairs of blocks, each in a group of its own.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the grid is exact for up to 3 bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            cells, owners = _cells(prints)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells.view(np.int64)), pa.array(prints[owners].view(np.int64))], ["cell", "fingerprint"]
            )

    spark = distinct.sparkSession
    ship_code(spark)
    rows = distinct.select("fingerprint").mapInArrow(spread, "cell long, fingerprint long")
    sizes = rows.groupBy("cell").agg(F.count("*").alias("n"))
    large = stage(sizes.where(F.col("n") > block).select("cell", F.ceil(F.col("n") / block).cast("int").alias("blocks")), "large-cells")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    split = (
        rows.join(large, "cell")
        .select("cell", "fingerprint", "blocks", own.alias("own"), other.alias("other"))
        .select("cell", "fingerprint", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).cast("long").alias("part"))
    )
    small = rows.join(large, "cell", "left_anti").select("cell", "fingerprint", F.lit(-1).cast("long").alias("part"))
    grouped = small.unionByName(split).repartition(partitions(spark), "cell", "part").sortWithinPartitions("cell", "part")
    return grouped.mapInArrow(_link_cells(most_bits), "a long, b long")


def simhash_groups(docs: DataFrame, words: int = 3, most_bits: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to.
    Documents with equal fingerprints stand as one in the search.  Texts
    without words share fingerprint 0 and are linked like any others.
    """
    prints = stage(fingerprints(docs, words), "fingerprints")
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct, most_bits))
    member = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
