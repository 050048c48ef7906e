"""Merkle tree over a document table: one root that vouches for every document.

Each document is hashed to a leaf.  The leaves of a language, in the order of
``doc_id``, are hashed in pairs, then the results, until one is left; the
languages' hashes are joined the same way.  A document's proof is the list of
hashes beside its path to the root.  All hashes are SHA-256 as hexadecimal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.llm._support import stage
from lendspark.operators.ranking import exact_rank

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_LEVELS = 10


def document_leaf(received: dict[str, Column] | None = None) -> Column:
    """Hash of a document's fields, each written as byte length, colon and value, or ``-`` if null.

    ``received`` replaces fields by what a copy of the document holds.
    """
    values = [(received or {}).get(name, F.col(name)).cast("string") for name in FIELDS]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def _climb(nodes: DataFrame) -> DataFrame:
    """Hash blocks of ``2 ** _LEVELS`` neighbouring nodes level by level.

    ``nodes`` has ``tree``, ``slot`` (0, 1, ... in each tree), ``n`` (nodes of the
    tree) and ``node`` (hash).  At level k the first leaf of every node holds its
    hash, so siblings lie ``2 ** k`` rows apart.  Adds ``block`` and ``steps``, the
    siblings of each row's path within its block, and turns ``node`` of the first
    row of each block into the block's hash.  A step is a hash after ``<`` if it
    stands to the left, after ``>`` if to the right, and ``=`` for a node hashed alone.
    """
    rows = nodes.withColumn("block", F.shiftright("slot", _LEVELS))
    order = Window.partitionBy("tree", "block").orderBy("slot")
    steps = []
    for k in range(_LEVELS):
        span = 1 << k
        rows = rows.withColumns({"left": F.lag("node", span).over(order), "right": F.lead("node", span).over(order)})
        several, leads = F.col("n") > span, F.col("slot") % span == 0
        second = F.col("slot").bitwiseAND(F.lit(span)) != 0
        step = F.when(second, F.concat(F.lit("<"), "left")).otherwise(F.coalesce(F.concat(F.lit(">"), "right"), F.lit("=")))
        parent = F.when(leads & ~second, F.sha2(F.concat("node", F.coalesce("right", F.lit(""))), 256))
        rows = rows.withColumns({f"step{k}": F.when(several & leads, step), "node": F.when(several, parent).otherwise(F.col("node"))})
        steps.append(f"step{k}")
    # The first leaf of a node knows the node's sibling; the leaves after it take it over.
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({s: F.last(s, ignorenulls=True).over(so_far) for s in steps})
    return rows.withColumn("steps", F.filter(F.array(*steps), lambda s: s.isNotNull())).drop("left", "right", *steps)


def _prove(nodes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """``nodes`` with the ``steps`` from each to its tree's root, and the roots; no tree has over ``most`` nodes."""
    if most <= 1:
        return nodes.withColumn("steps", F.array().cast("array<string>")), nodes.select("tree", "node")
    climbed = _climb(nodes)
    tops = climbed.where(F.col("slot") % (1 << _LEVELS) == 0).select(
        "tree", F.col("block").alias("slot"), F.shiftright(F.col("n") + ((1 << _LEVELS) - 1), _LEVELS).alias("n"), "node")
    above, roots = _prove(stage(tops, "hashes"), -(-most >> _LEVELS))
    above = above.select("tree", F.col("slot").alias("block"), F.col("steps").alias("above"))
    joined = climbed.join(above, ["tree", "block"]).withColumn("steps", F.concat("steps", "above"))
    return joined.drop("above", "block"), roots


def _plant(rows: DataFrame, order: list[Column]) -> tuple[DataFrame, int]:
    """Number the rows of each ``tree`` from 0 as ``slot``, add their number ``n``, and give the largest ``n``."""
    ranked = exact_rank(rows, ["tree"], order, "slot").withColumn("slot", F.col("slot") - 1)
    sizes = stage(rows.groupBy("tree").agg(F.count("*").alias("n")), "sizes")
    return ranked.join(sizes, "tree"), sizes.agg(F.max("n")).first()[0] or 0


def build_manifest(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Return ``doc_id, leaf, subroot, root, steps, received_leaf`` for every document.

    ``subroot`` is the hash of the document's language, ``root`` that of the whole
    table, ``steps`` the proof that leads from ``leaf`` to ``root`` (see
    :func:`folded_root`).  ``received_leaf`` is the leaf of a copy that differs
    in the fields ``received``; without them it equals ``leaf``.

    Languages are ordered by their bytes, null first; so are null ids within
    one.  Repeated rows are leaves of their own, rows with equal ids are ordered by
    their leaves.  Columns beside the documents' five are ignored; an empty
    table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("-"), F.col("lang")), F.lit(""))
    leaves = stage(docs.select(
        tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), document_leaf().alias("leaf"),
        document_leaf(received).alias("received_leaf")), "leaves")
    planted, most = _plant(leaves, [F.col("doc_id").asc_nulls_first(), F.col("leaf")])
    proved, subroots = _prove(planted.withColumn("node", F.col("leaf")), most)
    whole, languages = _plant(stage(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "node"), "roots"), [F.col("lang")])
    upper, root = _prove(whole.withColumn("subroot", F.col("node")), languages)
    upper = upper.crossJoin(F.broadcast(root.select(F.col("node").alias("root"))))  # one row
    upper = stage(upper.select(F.col("lang").alias("tree"), "subroot", "root", F.col("steps").alias("last_steps")), "roots")
    return proved.join(upper, "tree").select(
        "doc_id", "leaf", "subroot", "root", F.concat("steps", "last_steps").alias("steps"), "received_leaf")


def proof_hashes(steps: Column) -> Column:
    """The hashes that a proof consists of, from the leaf upwards."""
    return F.transform(F.filter(steps, lambda s: s != "="), lambda s: F.substring(s, 2, 64))


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its proof."""

    def up(node: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(steps, leaf, up)
