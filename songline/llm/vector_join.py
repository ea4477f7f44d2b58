"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine c are sqrt(2 - 2c) apart; call the distance at the least wanted cosine
epsilon. The vectors are placed on their leading principal axes and put in the order of a grid with
cells of width epsilon. The sequence is cut into intervals. Pairs of intervals are split again and
again, and a pair is skipped as soon as the boxes around its two parts are more than epsilon apart.
What remains is compared exactly. The axes only decide how much can be skipped, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songline.llm.forest import Forest
from songline.operators.components import connected_components
from songline.session import cut_lineage, read_table

MIN_COSINE = 0.95
# Vectors from which the axes are computed, and the axes that order the whole sequence; the number
# of grid cells on these is bounded, since a unit vector's coordinates lie between -1 and 1.
SAMPLE_ROWS = 4096
GRID_AXES = 4
# Axes of the boxes inside a task, vectors of an interval and of the parts that are compared directly.
BOX_AXES = 16
INTERVAL_ROWS = 4096
LEAF_ROWS = 256
FANOUT = 16


def unit_rows(vectors: list[np.ndarray], length: int | None = None) -> np.ndarray:
    """Vectors as rows of norm 1 in double precision; shorter ones end in zeros."""
    rows = np.zeros((len(vectors), length or max(map(len, vectors), default=0)))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector[:len(row)]
        row /= np.abs(vector).max()
        row /= np.linalg.norm(vector / np.abs(vector).max())
    return rows


def principal_axes(distinct: DataFrame, vector: str) -> np.ndarray:
    """Leading principal axes, as columns, of a bounded sample drawn by a hash of the vectors."""
    sample = distinct.orderBy("hash_a", "hash_b").limit(SAMPLE_ROWS).select(vector).collect()
    rows = unit_rows([np.array(row[0], float) for row in sample])
    if not rows.size:
        return np.zeros((0, 0))
    return np.linalg.eigh(np.cov(rows, rowvar=False, bias=True).reshape(rows.shape[1], -1))[1][:, ::-1][:, :BOX_AXES]


def usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_intervals(distinct: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Adds ``place``, the position on the grid's axes, and ``interval``, the run of the sequence."""
    grid = axes[:, :GRID_AXES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v, float) for v in batch.column("vector").to_pylist()]
            places = pa.array((unit_rows(vectors, len(grid)) @ grid).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, places], [*batch.schema.names, "place"])

    schema = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    placed = cut_lineage(distinct.mapInArrow(run, f"{schema}, place array<double>")
                                 .withColumn("cell", F.transform("place", lambda x: F.floor(x / epsilon))))
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"))
    cells = cells.withColumn("before", F.sum("rows").over(Window.orderBy("cell")) - F.col("rows"))
    # Within a cell the hash gives the order, so its share of the hash range tells a vector's rank.
    share = F.shiftrightunsigned("hash_a", 11) / float(1 << 53)
    return (placed.join(cells, "cell")
                  .withColumn("interval", F.floor((F.col("before") + share * F.col("rows")) / INTERVAL_ROWS))
                  .drop("cell", "before", "rows"))


def interval_pairs(placed: DataFrame, epsilon: float) -> DataFrame:
    """``(left, right)``: pairs of intervals whose boxes on the grid's axes are at most epsilon apart.

    Starts from the whole sequence and splits both sides of each remaining pair level by level.
    """
    n = GRID_AXES  # of vectors with fewer components, the rest are null and make no gap
    boxes = cut_lineage(placed.groupBy("interval").agg(
        *[F.min(F.get("place", F.lit(i))).alias(f"low{i}") for i in range(n)],
        *[F.max(F.get("place", F.lit(i))).alias(f"high{i}") for i in range(n)]))
    last = boxes.agg(F.max("interval")).first()[0] or 0
    level = 0
    while FANOUT ** level <= last:
        level += 1
    pairs = placed.sparkSession.range(1).select(F.col("id").alias("left"), F.col("id").alias("right"))
    for width in [FANOUT ** i for i in reversed(range(level))] or [1]:
        parts = (boxes.groupBy(F.floor(F.col("interval") / width).alias("part"))
                      .agg(*[F.min(f"low{i}").alias(f"low{i}") for i in range(n)],
                           *[F.max(f"high{i}").alias(f"high{i}") for i in range(n)])
                      .withColumn("whole", F.floor(F.col("part") / FANOUT)))
        a, b = parts.alias("a"), parts.alias("b")
        gap = sum((F.pow(F.greatest(F.lit(0.0), F.col(f"a.low{i}") - F.col(f"b.high{i}"),
                                    F.col(f"b.low{i}") - F.col(f"a.high{i}")), 2) for i in range(n)), F.lit(0.0))
        pairs = (pairs.join(a, F.col("left") == F.col("a.whole")).join(b, F.col("right") == F.col("b.whole"))
                      .filter((F.col("a.part") <= F.col("b.part")) & (gap <= epsilon ** 2 * (1 + 1e-9)))
                      .select(F.col("a.part").alias("left"), F.col("b.part").alias("right")))
    return pairs


def compare_intervals(axes: np.ndarray, min_cosine: float, epsilon: float):
    """Function on two intervals' vectors: each vector's links between them, and those that connect them."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = [np.asarray(v, float) for v in rows["vector"]]
        units = unit_rows(vectors)
        places = unit_rows(vectors, len(axes)) @ axes
        order = np.lexsort((*np.floor(places / epsilon).T[::-1], rows["is_right"]))
        units, places = units[order], places[order]
        lengths = np.array(list(map(len, vectors)))[order]
        nodes, copies = rows["node"].to_numpy()[order], rows["copies"].to_numpy()[order]
        counts, forest = np.zeros(len(rows), np.int64), Forest(len(rows))

        def join(a: slice, b: slice) -> None:
            low, high = places[a].min(axis=0), places[a].max(axis=0)
            gap = np.maximum(0, np.maximum(low - places[b].max(axis=0), places[b].min(axis=0) - high))
            if gap @ gap > epsilon ** 2 * (1 + 1e-9):
                return
            if max(a.stop - a.start, b.stop - b.start) > LEAF_ROWS:
                halves = [[slice(s.start, m), slice(m, s.stop)] if (m := (s.start + s.stop) // 2) > s.start else [s]
                          for s in (a, b)]
                for i, x in enumerate(halves[0]):
                    for y in halves[1][i if a == b else 0:]:
                        join(x, y)
                return
            near = (units[a] @ units[b].T >= min_cosine) & (lengths[a][:, None] == lengths[b])
            if a == b:
                np.fill_diagonal(near, False)
            else:
                counts[b] += copies[a] @ near
            counts[a] += near @ copies[b]
            for i in np.flatnonzero(near.any(axis=1)):
                forest.link(a.start + i, b.start + np.flatnonzero(near[i]))

        middle = int((~rows["is_right"]).sum())
        if middle == len(rows):
            join(slice(0, middle), slice(0, middle))
        else:
            join(slice(0, middle), slice(middle, len(rows)))
        linked = np.flatnonzero(counts)
        a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
        return pd.concat([pd.DataFrame({"node": nodes[linked], "links": counts[linked], "other": nodes[linked]}),
                          pd.DataFrame({"node": nodes[a], "links": 0, "other": nodes[b]})])

    return run


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(key, n_links, component_id)``: how many vectors each is linked with, and its group.

    Vectors are linked at a cosine of at least ``min_cosine``, computed in double precision; links
    are followed transitively and ``component_id`` is the group's smallest key. Equal vectors are
    compared as one and counted as many. Vectors that are null, empty, all zero or hold a null or
    non-finite component link with nothing, nor do vectors of different lengths with each other.
    Keys are whole numbers. Other columns are ignored; an empty table gives an empty result.
    """
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    keyed = rows.select(F.col(key).alias("node"), F.col(vector).alias("vector")).withColumns(
        {"hash_a": F.when(usable("vector"), F.xxhash64("vector")), "hash_b": F.xxhash64(F.lit(1), "vector")})
    distinct = cut_lineage(keyed.filter(F.col("hash_a").isNotNull()).groupBy("hash_a", "hash_b")
                                .agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies"),
                                     F.first("vector").alias("vector")))
    axes = principal_axes(distinct, "vector")
    placed = cut_lineage(in_intervals(distinct, axes, epsilon))
    pairs = cut_lineage(interval_pairs(placed, epsilon))
    sides = pairs.select("left", "right", F.col("left").alias("interval"), F.lit(False).alias("is_right")).union(
        pairs.filter("left < right").select("left", "right", F.col("right").alias("interval"), F.lit(True)))
    found = cut_lineage(sides.join(placed.select("interval", "node", "copies", "vector"), "interval").drop("interval")
                             .groupBy("left", "right").applyInPandas(compare_intervals(axes, min_cosine, epsilon),
                                                                     "node long, links long, other long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.filter("node != other").select("node", "other"))
    named = (distinct.select("hash_a", "hash_b", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
                     .select("hash_a", "hash_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "node").alias("component_id")))
    return keyed.drop("vector").join(named, ["hash_a", "hash_b"], "left").select(
        F.col("node").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings, and whether each is the one its group keeps."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
