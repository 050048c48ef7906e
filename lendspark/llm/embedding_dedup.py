"""Group near-duplicate embeddings by cosine within cells of a spherical k-means."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm._support import stage
from lendspark.llm.components import connected_components
from lendspark.session import ship_code


def _centres(vectors: DataFrame, cells: int, fit_rows: int) -> np.ndarray:
    """Unit centres of a spherical k-means on up to ``fit_rows`` vectors, chosen by hash."""
    sample = stage(vectors.orderBy(F.xxhash64("id"), "id").limit(fit_rows).select(array_to_vector("vector").alias("features")), "fit-vectors")
    model = KMeans(k=cells, distanceMeasure="cosine", maxIter=8, seed=5).fit(sample)
    centres = np.array(model.clusterCenters())
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def _near_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the unit vectors of ``left`` and ``right`` whose cosine reaches ``threshold``.

    Single precision settles all pairs but those within its rounding error of
    the threshold; double precision decides these.
    """
    error = (left.shape[1] + 4) * 2.0**-23
    cosine = left.astype(np.float32) @ right.astype(np.float32).T
    i, j = np.divmod(np.flatnonzero(cosine >= threshold - error), len(right))
    unsure = np.flatnonzero(cosine[i, j] < threshold + error)
    near = np.ones(len(i), bool)
    for at in range(0, len(unsure), 50_000):
        some = unsure[at : at + 50_000]
        near[some] = np.einsum("nd,nd->n", left[i[some]], right[j[some]]) >= threshold
    return i[near], j[near]


def _join_groups(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge in ``root``, each row's smallest known fellow, the groups of every ``left[i]`` and ``right[i]``."""
    while len(open_ := np.flatnonzero(root[left] != root[right])):
        left, right = left[open_], right[open_]
        high, low = np.maximum(root[left], root[right]), np.minimum(root[left], root[right])
        np.minimum.at(root, high, low)
        while len(moved := np.flatnonzero(root[root] != root)):
            root[moved] = root[root[moved]]


def link_embeddings(
    embeddings: DataFrame, threshold: float = 0.95, cell_rows: int = 5000, most_cells: int = 1024, fit_rows: int = 50_000
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold``.  ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` that links lead to, and the
    vector with that id is ``kept`` for its group.

    Every vector lives in the cell of its nearest centre, and also visits
    each earlier cell that a vector within the threshold could live in, as the
    plane between two centres tells exactly; so no pair is missed.  Equal
    vectors are compared once, and cells larger than ``cell_rows`` in blocks.
    There is one centre for ``cell_rows`` different vectors, at most
    ``most_cells``; they are fitted on up to ``fit_rows`` vectors.

    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    link with nothing; vectors of different lengths do not link either.
    """
    spark = embeddings.sparkSession
    ship_code(spark)
    # At first the largest number, so that squares neither overflow nor vanish.
    peak = F.array_max(F.transform("vector", F.abs))
    clean = (
        F.size("vector") > 0
    ) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where(clean & (peak > 0))
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stage(distinct.withColumn("vector", F.transform("vector", lambda x: x / F.array_max(F.transform("vector", F.abs)))), "vectors")
    found = None
    for width, n in [(r["w"], r["n"]) for r in distinct.groupBy(F.size("vector").alias("w")).agg(F.count("*").alias("n")).collect()]:
        same = distinct.where(F.size("vector") == width)
        one = _compare(same, int(n), threshold, cell_rows, most_cells, fit_rows)
        found = one if found is None else found.unionByName(one)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stage(found, "embedding-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    first = usable.groupBy("vector").agg(F.min("vec_id").alias("id"))
    member = usable.join(first, "vector").select("vec_id", "id").join(named, "id").drop("id")
    component = F.coalesce("component_id", "vec_id")
    return (
        rows.select("vec_id")
        .join(member, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def _compare(distinct: DataFrame, rows: int, threshold: float, cell_rows: int, most_cells: int, fit_rows: int) -> DataFrame:
    """Return ``id, root, links`` for each vector and block in which it was linked."""
    cells = min(max(rows // cell_rows, 1), most_cells)
    centres = _centres(distinct, cells, fit_rows) if cells > 1 else None
    reach = float(np.sqrt(max(2 - 2 * threshold, 0))) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column("vector").flatten().to_numpy()
            units = flat.reshape(batch.num_rows, -1)
            units = units / np.linalg.norm(units, axis=1, keepdims=True)
            if centres is None:
                row, cell = np.arange(len(units)), np.zeros(len(units), np.int64)
                home = cell
            else:
                near = units @ centres.T
                home = near.argmax(1)
                apart = np.linalg.norm(centres[home][:, None] - centres[None], axis=2) if len(units) * centres.size < 2e7 else None
                if apart is None:
                    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
                visits = near.max(1, keepdims=True) - near <= reach * apart + 1e-9
                visits &= np.arange(len(centres)) <= home[:, None]
                row, cell = np.nonzero(visits)
            column = lambda name: batch.column(name).to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell.astype(np.int32)), pa.array(home[row] == cell), pa.array(column("id")), pa.array(column("copies")),
                 pa.array([units[r].tobytes() for r in row], pa.binary())],
                ["cell", "home", "id", "copies", "unit"],
            )

    placed = stage(distinct.select("vector", "id", "copies").mapInArrow(assign, "cell int, home boolean, id long, copies long, unit binary"), "cells")
    # Those at home in a cell meet each other and its visitors; visitors meet in the home cell of one of them.
    counts = placed.groupBy("cell").agg(
        F.ceil(F.count_if("home") / cell_rows).cast("int").alias("homes"),
        F.ceil(F.count_if(~F.col("home")) / (2 * cell_rows)).cast("int").alias("guests"),
    )
    parts = placed.join(F.broadcast(counts.where("homes > 0")), "cell")
    number = F.xxhash64("id")
    own = F.when(F.col("home"), F.pmod(number, "homes")).otherwise(F.col("homes") + F.pmod(number, "guests")).cast("int")
    last = F.when(F.col("home"), F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1
    parts = parts.select("cell", "id", "copies", "unit", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    parts = parts.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id", ignore_index=True)
        units = np.frombuffer(b"".join(frame["unit"]), np.float64).reshape(len(frame), -1)
        copies, own, low, high = (frame[c].to_numpy() for c in ("copies", "own", "low", "high"))
        links, root = np.zeros(len(frame), np.int64), np.arange(len(frame))
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        same = low[0] == high[0]
        for at in range(0, len(a), 500):
            some = a[at : at + 500]
            # Within a block each pair is met once, from its earlier row.
            others = b[at:] if same else b
            i, j = _near_pairs(units[some], units[others], threshold)
            left, right = some[i], others[j]
            if same:
                left, right = left[left < right], right[left < right]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            _join_groups(root, left, right)
        hit = links > 0
        ids = frame["id"].to_numpy()
        return pd.DataFrame({"id": ids[hit], "root": ids[root[hit]], "links": links[hit]})

    return parts.groupBy("cell", "low", "high").applyInPandas(compare, "id long, root long, links long")
