"""Shards along the Hilbert curve: even, gapless, and narrow in every column."""

from __future__ import annotations

import glob
from itertools import product

from pyspark.sql import functions as F

from songline.llm.sharding import curve_index, hilbert_shards, string_bounds, write_shards


def test_the_curve_visits_each_cell_once_by_single_steps(spark):
    for n, bits in ((2, 3), (3, 2)):
        cells = spark.createDataFrame([(list(c),) for c in product(range(1 << bits), repeat=n)], "at array<int>")
        rows = cells.select("at", curve_index(F.col("at"), n, bits).alias("i")).orderBy("i").collect()
        assert [r.i for r in rows] == list(range(1 << n * bits))
        assert all(sum(abs(x - y) for x, y in zip(a.at, b.at)) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_gapless_and_narrow(spark, scratch):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("a"),
                                    F.format_string("s%02d", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(50))).alias("b"),
                                    F.when(F.col("id") % 3 == 0, "hot").alias("shard"))
    placed = hilbert_shards(docs, ["a", "b"], {"size": F.length("b")}, shards=16).cache()
    by_shard = {}
    for r in placed.collect():
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert {len(s) for s in by_shard.values()} <= {187, 188} and len(by_shard) == 16
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    ranges = placed.join(docs.drop("shard"), "doc_id").groupBy("shard").agg((F.max("a") - F.min("a")).alias("width")).collect()
    assert sum(r.width for r in ranges) / 16 < 500
    write_shards(docs.drop("shard"), placed, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 3000 and len(glob.glob(f"{scratch}/shards/shard=*")) == 16


def test_written_shards_hold_each_row_once(spark, documents, odd_rows, scratch):
    docs = documents([*odd_rows, (6, "other"), (None, "no key")]).withColumn("shard", F.lit("own")).withColumn("slot", F.lit(7))
    write_shards(docs, hilbert_shards(docs, ["source", "n_chars"], {}, shards=3), f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert written.columns == [*docs.columns, "shard_"]
    assert sorted(map(str, written.drop("shard_").collect())) == sorted(map(str, docs.collect()))


def test_shards_are_narrow_in_strings_with_a_common_start(spark):
    site = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(50))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.pmod(F.xxhash64("id"), F.lit(1000)).alias("a"),
                                    F.format_string("https://site%02d.org", site).alias("b"), site.alias("site"))
    bounds = string_bounds(docs, "b", [0.25, 0.5, 0.75])
    ordered = sorted(r.b for r in docs.collect())
    assert bounds == [ordered[749], ordered[1499], ordered[2249]]
    placed = hilbert_shards(docs, ["a", "b"], {"at": F.col("site")}, shards=16)
    widths = placed.groupBy("shard").agg((F.max("at") - F.min("at")).alias("width")).collect()
    assert sum(r.width for r in widths) / 16 < 25


def test_odd_rows(documents, odd_rows):
    placed = hilbert_shards(documents(odd_rows), ["source", "lang", "n_chars"], {"size": F.octet_length("text")}, shards=4)
    assert sorted(r.doc_id for r in placed.collect()) == sorted(i for i, _ in odd_rows)
    assert hilbert_shards(documents([]), ["source", "n_chars"], {}).count() == 0
