"""Hard negatives: for each anchor and each of its best matches, other-label vectors that score almost as high.

All rows are scanned in blocks, column by column (a BOND scan). Each anchor reads a block's dimensions
in the order in which its own components fall in magnitude. What the dimensions still to come can add
lies between the products with their smallest and largest value in the block, so every row's score has
a lower and an upper bound. A row is dropped from the candidates as soon as these show that it can't be
among the wanted ones; whoever is left at the last dimension has an exact score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songline.session import cut_lineage, stored_tables

POSITIVES = 5
NEGATIVES = 5
# Scores of negatives, in percent of the positive's.
BAND = (80, 100)
SCALE = 256
BLOCK_BYTES = 1 << 22
# Dimensions that are read before the candidates are looked through again.
STEP = 8
# Lists of best rows that a task holds before it hands them on.
KEPT_LISTS = 100_000
# Quantised vectors up to this length have products that a double holds exactly.
MAX_LENGTH = 2.0 ** 26


def usable(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``(key, label, vector)`` of the rows that take part."""
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x) * float(scale) + 1.0, F.lit(2.0))))
    named = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
                        F.col(vector).alias("vector"))
    return named.dropna().filter(~odd).filter(length < MAX_LENGTH)


def in_blocks(rows: DataFrame) -> DataFrame:
    """The rows packed into one array ``rows`` per block of a few megabytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widest = pc.max(pc.list_value_length(batch.column("vector"))).as_py() or 1
            size = max(1, BLOCK_BYTES // (8 * widest))
            for at in range(0, len(batch), size):
                block = batch.slice(at, size).to_struct_array()
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block)], ["rows"])

    return rows.mapInArrow(pack, f"rows array<{rows.schema.simpleString()}>")


def matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """One column per vector: its components times ``scale``, rounded down; shorter ones end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((lengths.max(initial=0), len(vectors)))
    out[place, row] = np.floor(vectors.flatten().to_numpy().astype(float) * scale)
    return out


def scan(columns: np.ndarray, least: np.ndarray, most: np.ndarray, anchor: np.ndarray, candidates: np.ndarray,
         wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Candidates, as column numbers, that stay wanted up to the last dimension, and their exact scores.

    ``wanted`` gets the candidates and the lower and upper bounds of their scores. ``least`` and
    ``most`` are each dimension's smallest and largest value.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * least, anchor * most], axis=0)[:, order]
    rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
    scores = np.zeros(len(candidates))
    for at in range(0, len(order), STEP):
        dims = order[at:at + STEP]
        values = columns[dims] if len(candidates) == columns.shape[1] else columns[np.ix_(dims, candidates)]
        scores += anchor[dims] @ values
        low, high = rest[:, min(at + STEP, len(order))]
        keep = wanted(candidates, scores + low, scores + high)
        candidates, scores = candidates[keep], scores[keep]
    return candidates, scores


def best(keys: np.ndarray, scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` keys with the highest scores, ties by smaller key; each key counts once."""
    order = np.lexsort((keys, -scores))
    order = order[np.sort(np.unique(keys[order], return_index=True)[1])][:n]
    return keys[order], scores[order]


def best_in_windows(blocks: DataFrame, anchors: DataFrame, same_label: bool, n: int, scale: int) -> DataFrame:
    """``(anchor, window, rank, key, score)``: the ``n`` best rows with a score in each window of an anchor.

    ``anchors`` has ``windows``, an array of ``(low, high)``, beside the columns of the rows. Only rows
    of the same label count, or only those of others, and never the anchor's own. Every block of anchors
    meets every block of rows; a task keeps the best rows of an anchor over the blocks that it sees.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        none = np.empty(0, np.int64), np.empty(0)

        def flush() -> pa.RecordBatch:
            sizes = [len(keys) for keys, _ in found.values()]
            who = np.repeat(np.array(list(found), np.int64).reshape(-1, 2), sizes, axis=0)
            keys, scores = (np.concatenate([pair[i] for pair in [*found.values(), none]]) for i in (0, 1))
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in (*who.T, keys, scores)],
                                              ["anchor", "window", "key", "score"])

        def ask(own: int, query: np.ndarray, windows: list[dict], block: tuple, candidates: np.ndarray) -> None:
            keys, once, columns, least, most = block
            known = [found.get((own, w), none) for w in range(len(windows))]
            floors = [max(window["low"], scores[-1]) if len(scores) == n else window["low"]
                      for window, (_, scores) in zip(windows, known)]

            def wanted(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                keep = np.zeros(len(rows), bool)
                for w, window in enumerate(windows):
                    sure = low[(low >= floors[w]) & (high <= window["high"]) & once[rows]]
                    if len(sure) >= n:
                        floors[w] = np.partition(sure, -n)[-n]
                    keep |= (high >= floors[w]) & (low <= window["high"])
                return keep

            rows, scores = scan(columns, least, most, query, candidates, wanted)
            for w, window in enumerate(windows):
                inside = (scores >= floors[w]) & (scores <= window["high"])
                if inside.any():
                    found[own, w] = best(np.append(known[w][0], keys[rows[inside]]), np.append(known[w][1], scores[inside]), n)

        for batch in batches:
            for asking, rows in zip(*batch.columns):
                keys, labels = (rows.values.field(name).to_numpy() for name in ("key", "label"))
                columns, queries = (matrix(side.values.field("vector"), scale) for side in (rows, asking))
                shared = min(len(columns), len(queries))
                columns, queries = columns[:shared], queries[:shared]
                once = np.zeros(len(keys), bool)
                once[np.unique(keys, return_index=True)[1]] = True
                block = keys, once, columns, columns.min(axis=1), columns.max(axis=1)
                own_keys, own_labels, windows = (asking.values.field(name).to_pylist() for name in ("key", "label", "windows"))
                for own, label, query, wins in zip(own_keys, own_labels, queries.T, windows):
                    ask(own, query, wins, block, np.flatnonzero(((labels == label) == same_label) & (keys != own)))
                if len(found) > KEPT_LISTS:
                    yield flush()
        yield flush()

    pairs = in_blocks(anchors).withColumnRenamed("rows", "anchors").crossJoin(blocks)
    found = pairs.mapInArrow(run, "anchor long, window long, key long, score long")
    once = found.groupBy("anchor", "window", "key").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "key"))
    return once.withColumn("rank", rank).filter(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, band: tuple[int, int] = BAND,
                   scale: int = SCALE) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``anchors`` are rows of the same kind as ``rows``. The score of two vectors is the inner product of
    their components, each multiplied by ``scale`` and rounded down. An anchor's positives are the rows
    of its own label with the highest scores. For each of them, the negatives are the best rows of other
    labels whose score lies between ``band`` percent of the positive's. Ties go to the smaller key, and
    an anchor is never compared with rows of its own key.

    Keys and labels are whole numbers. Rows with a null key, label or vector, or with a component that
    is null or not finite, take no part, nor do vectors so long that a double can't hold their scores
    exactly. A shorter vector counts as if it ended in zeros. Of several rows with one key the best
    score counts; of several anchors with one key the one with the smallest label and vector. Other
    columns are ignored; an empty table gives an empty result.
    """
    with stored_tables(rows.sparkSession, "hard-negatives") as store:
        blocks = store(in_blocks(usable(rows, key, vector, label, scale)), "blocks")
        asking = store(usable(anchors, key, vector, label, scale).groupBy("key").agg(F.min(F.struct("label", "vector")).alias("row"))
                       .select("key", "row.*"), "anchors")
        whole = F.array(F.struct(F.lit(-1 << 62).alias("low"), F.lit(1 << 62).alias("high")))
        first = store(best_in_windows(blocks, asking.withColumn("windows", whole), True, positives, scale), "positives")
        percent = lambda share: F.expr(f"({share} * score - pmod({share} * score, 100)) div 100")
        window = F.struct("rank", (-percent(-band[0])).alias("low"), percent(band[1]).alias("high"))
        windows = first.groupBy("anchor").agg(F.array_sort(F.collect_list(window)).alias("windows"))
        second = best_in_windows(blocks, asking.join(windows.withColumnRenamed("anchor", "key"), "key"), False, negatives, scale)
        chosen = first.select("anchor", F.col("rank").alias("positive"), F.col("key").alias("positive_id"),
                              F.col("score").alias("positive_score"))
        return cut_lineage(second.withColumn("positive", F.col("window") + 1).join(chosen, ["anchor", "positive"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
            F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
