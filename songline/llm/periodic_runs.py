"""Stretches in which a text says the same words over and over, found and collapsed.

Each text gets a dictionary of basic factors: for every power of two, a number for each place that is
equal for two places exactly when the words there are, over that length. Where a factor stands again
no further on than its own length, the distance proposes a period. Neighbouring places with equal
distances, which form an arithmetic progression, extend it to the whole stretch. Factors that stand
only once are left out of the next length, so ordinary text takes little more than one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songline.llm.batches import by_bytes

MIN_WORDS = 6
MIN_PERIODS = 4


def runs_of(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> np.ndarray:
    """``(start, length, period)`` of every run in a sequence of numbers, by start, then period.

    A run repeats its smallest period at least ``min_periods`` times, has ``min_words`` words or more
    and can't be made longer. ``min_periods`` is 3 at least: a run is then sure to show at the
    smallest power of two that its period doesn't exceed.
    """
    found = [np.empty((0, 3), np.int64)]
    places, names, size = np.arange(len(words)), np.asarray(words, np.int64), 1
    while len(places):
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        gaps = np.zeros(len(places), np.int64)
        gaps[order[:-1][again]] = np.diff(places[order])[again]
        # Longer periods show at the next length, shorter ones did at the last.
        near = np.flatnonzero((gaps > size // 2) & (gaps <= size))
        first = np.flatnonzero((np.diff(places[near], prepend=-2) != 1) | (np.diff(gaps[near], prepend=0) != 0))
        last = np.append(first, len(near))[1:] - 1
        start, period = places[near[first]], gaps[near[first]]
        found.append(np.stack([start, places[near[last]] + period + size - start, period], axis=1))

        repeated = np.zeros(len(places), bool)
        repeated[order[:-1][again]] = repeated[order[1:][again]] = True
        ranks = np.empty_like(names)
        ranks[order] = np.cumsum(np.append(False, ~again)[:len(order)])
        places, ranks = places[repeated], ranks[repeated]
        follower = np.searchsorted(places, places + size)
        whole = follower < len(places)
        whole[whole] = places[follower[whole]] == places[whole] + size
        names = ranks[whole] * (ranks.max(initial=0) + 1) + ranks[follower[whole]]
        places, size = places[whole], size * 2
    runs = np.concatenate(found)
    runs = runs[(runs[:, 1] >= min_words) & (runs[:, 1] >= min_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and at which one each text starts, with the end at last."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = parts.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    offsets = parts.offsets.to_numpy()
    return flat.filter(real), before[offsets - offsets[0]]


def collapse(words: pa.Array, starts: np.ndarray, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without those that lie in a run after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    places = np.append(0, np.cumsum(kept))[starts]
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(places, pa.int32()), words.filter(pa.array(kept))), " ")


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                  min_periods: int = MIN_PERIODS) -> DataFrame:
    """``(key, runs, collapsed)``: each text's periodic runs, and its words with one period of each left.

    Words are what ASCII white space separates, numbered from 0. ``runs`` is an array of ``(start,
    length, period)`` by start, then period, counted in words; see ``runs_of``. ``collapsed`` joins the
    words that remain by single spaces. A text that is null, empty or blank has no runs and an empty
    ``collapsed``. Repeated rows stay, other columns are ignored, an empty table gives an empty result.
    """
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            words, starts = split_words(batch.column("text"))
            ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            # Words of different texts get different numbers, so no run crosses from one to the next.
            text_of = np.repeat(np.arange(len(batch)), np.diff(starts))
            runs = runs_of(text_of * (ids.max(initial=0) + 1) + ids, min_words, min_periods)
            fields = [runs[:, 0] - starts[text_of[runs[:, 0]]], runs[:, 1], runs[:, 2]]
            rows = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], fields=list(run_type))
            offsets = pa.array(np.searchsorted(runs[:, 0], starts), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(offsets, rows),
                                              collapse(words, starts, runs)], ["key", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return rows.mapInArrow(find, schema).withColumnRenamed("key", key)


def most_periodic(runs: str) -> Column:
    """The run with the most periods, of several the first; null without a run."""
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, none, lambda best, run: F.when(best.isNull() | more(run, best), run).otherwise(best))


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """The result of ``periodic_runs`` as fixed-size columns.

    ``n_runs``; start, length, period and ``exponent_milli`` (thousandths of periods, rounded down) of
    the run with the most periods, null without one; SHA-256 digests of all runs, written as
    ``start,length,period`` and a line feed each, and of the collapsed text.
    """
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    written = F.concat_ws("\n", F.transform("runs", line), F.when(F.size("runs") > 0, ""))
    return (found.select(key, "runs", "collapsed", most_periodic("runs").alias("most"))
                 .select(key, F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                         F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                         F.sha2(written, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
