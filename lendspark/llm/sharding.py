"""Split rows into shards of nearly equal bytes by histogram sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm._support import stage

_FIRST = -(2**63)
_KEY_BITS = 63
_RUN_BITS = 6


def _halving(cuts: list, is_left_of) -> Column:
    """How many of the sorted ``cuts`` lie at or before a row, found by halving the list."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(is_left_of(cuts[mid]), search(low, mid)).otherwise(search(mid + 1, high))

    return search(0, len(cuts))


def _pick(values: list[int], index: Column) -> Column:
    return F.element_at(F.expr(f"array({', '.join(f'{v}L' for v in values)})"), index + 1)


def _shift(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits.cast("int"))


def _refine(
    rows: DataFrame, key: str, low: int, bits: int, below: int, goals: dict[int, int], slack: float, probe_bits: int
) -> dict[int, tuple[int, int, bool]]:
    """Find for each goal the boundary of ``key`` with the nearest exact byte count below it.

    Every open goal has a gap of key values that holds it.  A round counts the
    bytes of the gaps' ``2 ** probe_bits`` equal cells over all partitions and
    narrows each gap to the cell with its goal.  Returns ``{goal: (boundary,
    bytes below, near enough)}``; it is not near enough only if all that
    is missing lies on the single key value ``boundary``, which several rows share.
    """
    gaps = {goal: (low, bits, below) for goal in goals}
    done: dict[int, tuple[int, int, bool]] = {}
    while gaps:
        spans = sorted({(start, width) for start, width, _ in gaps.values()})
        starts = [start for start, _ in spans]
        column = F.col(key)
        span = F.greatest(_halving(starts, lambda cut: column < F.lit(cut)) - 1, F.lit(0))
        offset = column - _pick(starts, span)
        widths = _pick([width for _, width in spans], span)
        steps = [max(width - probe_bits, 0) for _, width in spans]
        inside = (offset >= 0) & (F.when(widths >= _KEY_BITS, 0).otherwise(_shift(offset, widths)) == 0)
        cell = _shift(offset, _pick(steps, span))
        counted: dict[tuple[int, int], list] = {s: [] for s in spans}
        totals = (F.sum("size").alias("n"), F.count("*").alias("rows"), F.min(key).alias("low"), F.max(key).alias("high"))
        for r in rows.where(inside).groupBy(span.alias("s"), cell.alias("c")).agg(*totals).collect():
            counted[spans[r["s"]]].append(r)
        for goal, (start, width, under) in list(gaps.items()):
            step = max(width - probe_bits, 0)
            for r in sorted(counted[start, width], key=lambda r: r["c"]):
                if under + r["n"] > goals[goal]:
                    break
                under += r["n"]
            else:
                # Nothing lies beyond the goal in its gap: cut behind the last key.
                done[goal] = (max((r["high"] for r in counted[start, width]), default=start - 1) + 1, under, True)
                continue
            short, over = goals[goal] - under, under + r["n"] - goals[goal]
            if min(short, over) <= slack or r["rows"] == 1:
                done[goal] = (r["low"], under, True) if short <= over else (r["high"] + 1, under + r["n"], True)
            elif r["low"] == r["high"]:
                done[goal] = (r["low"], under, False)
            else:
                gaps[goal] = (start + (r["c"] << step), step, under)
        gaps = {goal: gap for goal, gap in gaps.items() if goal not in done}
    return done


def shard_by_bytes(rows: DataFrame, shards: int = 40, tolerance: float = 0.002, probe_bits: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to ``rows``.

    ``rows`` needs ``row_id`` (unique whole number), ``group_key`` (whole
    number from 0, equal for rows that should lie together) and ``size``
    (bytes); none of them null.  Rows are ordered by ``(group_key, row_id)``
    and cut so that every shard holds the same number of bytes, to within
    ``tolerance`` of a shard or one row.  A cut falls between groups where
    the tolerance allows it and inside a group otherwise, so a group with a
    third of all bytes spreads over a third of the shards.

    The method is histogram sort: exact byte counts below candidate
    boundaries are taken over all partitions, the candidates are refined
    until the cuts are right, and then the rows are exchanged once.  The
    driver sees only counts per candidate, whose number depends on
    ``shards`` and ``probe_bits`` alone.  Shards are exchanged and numbered in
    up to 4,225 runs each, and a group in up to 65.  An empty table stays empty; with fewer rows than
    shards some shards stay empty.
    """
    whole = rows.agg(F.sum("size").alias("n"), F.min("row_id").alias("low"), F.max("row_id").alias("high")).first()
    total = whole["n"] or 0
    goals = {i: total * i // shards for i in range(1, shards)}
    slack = tolerance * total / shards
    cuts: list[tuple[int, int]] = []
    split: dict[int, dict[int, int]] = {}
    start_of: dict[int, int] = {}
    for i, (at, below, near) in _refine(rows, "group_key", 0, _KEY_BITS, 0, goals, slack, probe_bits).items():
        if near:
            cuts.append((at, _FIRST))
        else:
            split.setdefault(at, {})[i] = goals[i]
            start_of[at] = below
    if split:
        low, bits = whole["low"], max((whole["high"] - whole["low"]).bit_length(), 1)
    for group, inner in split.items():
        members = rows.where(F.col("group_key") == F.lit(group))
        found = _refine(members, "row_id", low, bits, start_of[group], inner, slack, probe_bits)
        cuts += [(group, at) for at, _, _ in found.values()]
    cuts.sort()

    group, row = F.col("group_key"), F.col("row_id")
    shard = _halving(cuts, lambda c: (group < F.lit(c[0])) | ((group == F.lit(c[0])) & (row < F.lit(c[1]))))
    dealt = rows.withColumn("shard", shard.cast("int"))
    spans = {
        r["shard"]: r
        for r in dealt.groupBy("shard")
        .agg(*[f(c).alias(f"{n}_{c}") for c in ("group_key", "row_id") for n, f in (("low", F.min), ("high", F.max))])
        .collect()
    }
    # A run holds one range of group_key and one of row_id, so that a large group has many runs.
    at, run = F.col("shard"), F.lit(0)
    for c in ("group_key", "row_id"):
        bounds = [(spans[i][f"low_{c}"], spans[i][f"high_{c}"]) if i in spans else (0, 0) for i in range(shards)]
        steps = [max((high - low).bit_length() - _RUN_BITS, 0) for low, high in bounds]
        lows = [low >> step for (low, _), step in zip(bounds, steps, strict=True)]
        run = run * (2**_RUN_BITS + 1) + _shift(F.col(c), _pick(steps, at)) - _pick(lows, at)
    dealt = dealt.withColumn("run", run.cast("int"))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "run").agg(F.count("*").alias("n"))
    # At most (2**_RUN_BITS + 1)**2 rows a shard, so they can go to every task.
    first = F.broadcast(counts.select("shard", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("group_key", "row_id"))
    numbered = dealt.withColumn("slot", in_run - 1).join(first, ["shard", "run"])
    return numbered.select(*rows.columns, "shard", (F.col("slot") + F.col("first")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every document.

    A document's size is its UTF-8 length plus 16; equal texts lie together.
    A null text counts as empty.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select(
        F.col("doc_id").cast("long").alias("row_id"),
        F.shiftrightunsigned(F.xxhash64(text), 1).alias("group_key"),
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_by_bytes(stage(sizes, "sizes"), shards).select(
        F.col("row_id").alias("doc_id"), "size", "text_crc32", "shard", "slot"
    )
