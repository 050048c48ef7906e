"""Find credentials in texts and link their parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm._support import stage

#: Credentials that are reported wherever they stand.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Parts that mean little alone: a 40-character key, and the address of a service.
KEY40 = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"(?i:https?|s3|postgresql|mysql|redis|mongodb|amqp)://[A-Za-z0-9._:@-]+"

#: Kinds in the order in which spans with equal starts are listed.
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "key40": KEY40, "endpoint": ENDPOINT}
BASE = ("assign", "access", "hex")
#: A weak part is reported if one of these stands in the same scope.
COMPLEMENTS = {"key40": ("access",), "endpoint": ("access", "assign")}

_MATCH = "array<struct<kind:int,place:int,gap:int,len:int,value:int>>"


def _matches(text: Column, order: int, pattern: str, value_group: int) -> Column:
    """Lengths of each match, of its value and of the text since the match before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    rows = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("all"), value.alias("value")),
        lambda m, i: F.struct(
            F.lit(order).alias("kind"),
            i.alias("place"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["all"]).alias("len"),
            F.length(m["value"]).alias("value"),
        ),
    )
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast(_MATCH))


def find_parts(docs: DataFrame, min_value: int = 6) -> DataFrame:
    """Return ``doc_id, kind, start, end`` for every match of every kind, weak ones included.

    Positions are code points of the whole text, the end exclusive; matches
    of a kind are leftmost and do not overlap.  An ``assign`` match whose value
    has fewer than ``min_value`` characters is dropped.  Null texts are empty;
    the matches of a row that is repeated as a whole are returned once.
    """
    text = F.coalesce("text", F.lit(""))
    all_kinds = F.concat(*[_matches(text, i, p, 2 * (k == "assign")) for i, (k, p) in enumerate(KINDS.items())])
    rows = docs.select("doc_id", F.xxhash64(text).alias("content"), F.explode(all_kinds).alias("m"))
    in_order = Window.partitionBy("doc_id", "content", "kind").orderBy("place")
    first_copy = F.coalesce(F.lag("place").over(in_order) < F.col("place"), F.lit(True))
    step = F.when(F.col("first_copy"), F.col("gap").cast("long") + F.col("len")).otherwise(0)
    return (
        rows.select("doc_id", "content", "m.*")
        .where("len IS NOT NULL")
        .withColumn("first_copy", first_copy)
        .withColumn("end", F.sum(step).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .where("first_copy")
        .where((F.col("kind") != 0) | (F.col("value") >= min_value))
        .select("doc_id", "kind", (F.col("end") - F.col("len")).alias("start"), "end")
    )


def link_parts(parts: DataFrame, reach: int = 500) -> DataFrame:
    """Return the weak parts that have a complementary part within ``reach`` code points.

    An interval join on blocks of ``reach`` code points: of each block and kind
    only the first and last start are kept, which decide exactly whether one
    lies in reach, so a text full of credentials adds no pairs.
    """
    order = {k: i for i, k in enumerate(KINDS)}
    block = F.floor(F.col("start") / reach)
    anchors = (
        parts.where(F.col("kind").isin(sorted({order[c] for cs in COMPLEMENTS.values() for c in cs})))
        .groupBy("doc_id", F.col("kind").alias("anchor"), block.alias("block"))
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )
    weak = parts.where(F.col("kind").isin([order[k] for k in COMPLEMENTS])).withColumn(
        "block", F.explode(F.array(block - 1, block, block + 1))
    )
    fits = F.lit(False)
    for kind, needs in COMPLEMENTS.items():
        fits = fits | ((F.col("kind") == order[kind]) & F.col("anchor").isin([order[n] for n in needs]))
    near = (F.col("start") - F.col("last") <= reach) & (F.col("first") - F.col("start") <= reach)
    return weak.join(anchors, ["doc_id", "block"]).where(fits & near).select(*parts.columns).distinct()


def scan_secrets(docs: DataFrame, reach: int = 500) -> DataFrame:
    """Return one row per document with all its credential spans.

    Columns: ``doc_id``, the number of spans of each base kind (``n_assign``,
    ``n_access``, ``n_hex``), ``base`` (base spans) and ``spans`` (those and the
    linked weak parts), written ``kind:start:end`` by start and joined by
    commas.  A text without credentials, an empty text and a null text give
    zeros and empty lists; repeated rows are each returned with the same result.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    parts = stage(find_parts(docs), "credential-parts")
    base = parts.where(F.col("kind") < len(BASE))
    names = F.array(*map(F.lit, KINDS))

    def listed(least: int) -> Column:
        chosen = F.filter(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))), lambda s: s["kind"] < least)
        return F.array_join(
            F.transform(chosen, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ","
        )

    found = (
        base.unionByName(link_parts(parts, reach))
        .groupBy("doc_id")
        .agg(
            *[F.count_if(F.col("kind") == i).alias(f"n_{k}") for i, k in enumerate(BASE)],
            listed(len(BASE)).alias("base"),
            listed(len(KINDS)).alias("spans"),
        )
    )
    counts = [F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE]
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("base", "spans")]
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", *counts, *texts)
