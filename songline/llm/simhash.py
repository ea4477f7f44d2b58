"""Near-duplicate texts by SimHash fingerprints, compared per anchor of a covering code.

A fingerprint has 64 bits, each the majority vote of a text's word shingles. Its first 46 bits are
taken as two parts of 23, and compared with pairs of words of the Golay code: each 23-bit value lies
within 3 bits of exactly one code word, so each fingerprint has one pair as its home anchor. If two
fingerprints differ in at most t bits, the second one's parts lie within 3 bits of the first one's home
anchor and at most t more, both parts together. So every distinct fingerprint is kept at its home, visits
all anchors in that reach, and is compared with those at home there; no link is missed. With 16.8 million
anchors, a billion fingerprints leave some sixty at home at each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.llm.batches import by_bytes
from songline.llm.forest import Forest
from songline.operators.components import connected_components
from songline.session import cut_lineage, read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# The perfect binary Golay code: word length, covering radius and generator polynomial.
CODE_BITS, CODE_RADIUS, GENERATOR = 23, 3, 0b110001110101
CHECK_BITS = GENERATOR.bit_length() - 1

# Fingerprints at home in a cell, which is a set of anchors that are compared together, on average; most of
# them, and most visitors, that one task takes at once.
CELL_HOMES = 256
BLOCK_ROWS = 32_768
TILE_CELLS = 1 << 22


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, letters A-Z in lower case; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*[words[i:] for i in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), grams), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(key, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            found = np.array([fingerprint(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))],
                                             ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def syndromes(values: np.ndarray) -> np.ndarray:
    """Remainder of each value's code bits by the generator; values in one coset share it."""
    rest = values.astype(np.int64) & ((1 << CODE_BITS) - 1)
    for bit in reversed(range(CHECK_BITS, CODE_BITS)):
        rest = np.where(rest >> bit & 1, rest ^ GENERATOR << bit - CHECK_BITS, rest)
    return rest


def ways_to_anchors(radius: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns of weight ``least`` to ``radius`` in the order of their syndrome, and where each syndrome starts.

    A value, combined by exclusive or with the patterns of its syndrome, gives all code words at these distances.
    """
    levels = [np.zeros(1, np.int64)]
    for _ in range(radius):
        last = levels[-1][:, None]
        levels.append(np.unique((last | 1 << np.arange(CODE_BITS))[(last >> np.arange(CODE_BITS) & 1) == 0]))
    patterns = np.concatenate(levels[least:])
    found = syndromes(patterns)
    order = np.argsort(found, kind="stable")
    return patterns[order], np.searchsorted(found[order], np.arange((1 << CHECK_BITS) + 1))


def code_words(values: np.ndarray, ways: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All code words that ``ways`` lead to from each value's code bits, with the value's number."""
    patterns, starts = ways
    coset = syndromes(values)
    n = starts[coset + 1] - starts[coset]
    rows = np.repeat(np.arange(len(values)), n)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return rows, (values[rows] & (1 << CODE_BITS) - 1) ^ patterns[starts[coset][rows] + within]


def at_anchors(distinct: DataFrame, reach: int) -> DataFrame:
    """``(anchor, fingerprint)`` for every anchor within the code's radius and ``reach`` more bits of each fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The first part uses up some of the further bits, the second one may use those left.
        ways = [(ways_to_anchors(CODE_RADIUS + used, CODE_RADIUS + used if used else 0),
                 ways_to_anchors(CODE_RADIUS + reach - used)) for used in range(reach + 1)]
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for first_ways, second_ways in ways:
                rows, first = code_words(values, first_ways)
                pairs, second = code_words(values[rows] >> CODE_BITS, second_ways)
                yield pa.RecordBatch.from_arrays([pa.array(first[pairs] | second << CODE_BITS), pa.array(values[rows][pairs])],
                                                 ["anchor", "fingerprint"])

    return distinct.select("fingerprint").mapInArrow(run, "anchor long, fingerprint long")


def compare_block(max_distance: int):
    """Function on the fingerprints at some anchors: links that connect all at one anchor within ``max_distance`` bits."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["anchor", "home"])
        values = rows["fingerprint"].to_numpy().view(np.uint64)  # of signed numbers, numpy counts the bits of the amount
        starts = np.flatnonzero(np.diff(rows["anchor"].to_numpy(), prepend=-1))
        ends = np.append(starts[1:], len(rows))
        homes = ends - np.add.reduceat(rows["home"].to_numpy().astype(np.int64), starts)
        met = (starts < homes) & (homes < ends)
        links = []
        for start, home, end in zip(starts[met].tolist(), homes[met].tolist(), ends[met].tolist()):
            forest = Forest(end - start)
            tile = max(1, TILE_CELLS // (home - start))
            for first in range(home, end, tile):
                near = np.bitwise_count(values[first:min(end, first + tile), None] ^ values[start:home]) <= max_distance
                for i in np.flatnonzero(near.any(axis=1)):
                    forest.link(first - start + i, np.flatnonzero(near[i]))
            links += [(start + a, start + b) for a, b in forest.links]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        apart = values[a] != values[b]
        return pd.DataFrame({"a": values[a][apart].view(np.int64), "b": values[b][apart].view(np.int64)})

    return run


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(a, b)``: links that connect all distinct fingerprints differing in up to ``max_distance`` bits.

    Anchors are dealt over cells, whose number grows with that of the fingerprints. A cell with many of
    them is compared in blocks of bounded size: those at home are dealt over rows of blocks, the visitors
    over columns.
    """
    cells = -(-distinct.count() // CELL_HOMES) or 1
    cell = F.pmod(F.xxhash64("anchor"), F.lit(cells)).alias("cell")
    home = at_anchors(distinct, 0).select(cell, "*", F.lit(True).alias("home"))
    visitors = at_anchors(distinct, max_distance).select(cell, "*", F.lit(False).alias("home"))
    both = home.unionByName(visitors)
    blocks = lambda side: F.greatest(F.lit(1), F.ceil(F.count(F.when(side, 1)) / BLOCK_ROWS).cast("int"))
    cut = cut_lineage(both.groupBy("cell").agg(blocks(F.col("home")).alias("rows"), blocks(~F.col("home")).alias("columns"))
                          .filter("rows + columns > 2"))
    own = F.pmod(F.xxhash64("fingerprint"), F.when(F.col("home"), F.col("rows")).otherwise(F.col("columns")))
    other = F.explode(F.sequence(F.lit(0), F.when(F.col("home"), F.col("columns")).otherwise(F.col("rows")) - 1))
    sized = both.join(cut, "cell", "left").withColumns({"rows": F.coalesce("rows", F.lit(1)), "columns": F.coalesce("columns", F.lit(1))})
    dealt = (sized.select("cell", "anchor", "fingerprint", "home", own.alias("own"), other.alias("other"))
                  .select("cell", "anchor", "fingerprint", "home",
                          F.when(F.col("home"), F.col("own")).otherwise(F.col("other")).alias("row"),
                          F.when(F.col("home"), F.col("other")).otherwise(F.col("own")).alias("column")))
    return dealt.groupBy("cell", "row", "column").applyInPandas(compare_block(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(key, fingerprint, component_id)``: every row's group of near-duplicate texts.

    Rows whose fingerprints differ in up to ``max_distance`` bits are linked, and links are followed
    transitively; ``component_id`` is the group's smallest key. Texts without words, null and empty
    ones included, have fingerprint 0 and link like any other. Rows with equal fingerprints are
    compared as one. Repeated rows stay, other columns are ignored, an empty table gives an empty
    result.
    """
    prints = cut_lineage(fingerprints(docs, key, text, shingle))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    groups = connected_components(fingerprint_links(distinct, max_distance))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
                    .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
