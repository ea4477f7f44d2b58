"""Runs of lines that stood before, removed from all later documents.

A run counts when its lines hold enough words. Every shortest such run is a window, and its line with the
smallest hash is its fingerprint (winnowing). Neighbouring windows mostly share it, so few lines remain as
fingerprints; and as equal runs have equal ones, a run can only stand elsewhere if its fingerprint does.
The places of each fingerprint are joined. Around those that stand more than once, the match is extended
backwards and forwards until it holds enough words, and compared with the first place where it stands.
Together these matches cover every line of a repeated passage, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from songline.session import cut_lineage, read_table, stored_tables

MIN_WORDS = 50


def lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, line, hash, words, start, end)``: every line with words, and how many words come before it and up to its end."""
    placed = docs.select(F.col(key).alias("key"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
    words = F.size(F.array_remove(F.split("content", " "), ""))
    counted = placed.select("key", "line", F.xxhash64("content").alias("hash"), words.alias("words")).filter("words > 0")
    # Repeated rows of a document give each of its lines once.
    once = counted.repartition("key").groupBy("key", "line").agg(F.min("hash").alias("hash"), F.max("words").alias("words"))
    end = F.sum("words").over(Window.partitionBy("key").orderBy("line"))
    return once.select("*", (end - F.col("words")).alias("start"), end.alias("end"))


def windows(min_words: int) -> dict[str, WindowSpec]:
    """The shortest runs with enough words that begin at a line, and those that end there."""
    by_key = Window.partitionBy("key")
    return {"forwards": by_key.orderBy("start").rangeBetween(0, min_words - 1),
            "backwards": by_key.orderBy("end").rangeBetween(1 - min_words, 0)}


def fingerprints(numbered: DataFrame, min_words: int) -> DataFrame:
    """``(key, line, hash)``: the lines that have the smallest hash of a window, each once."""
    least = [F.when(F.sum("words").over(window) >= min_words, F.min(F.struct("hash", "line")).over(window))
             for window in windows(min_words).values()]
    found = numbered.select("key", F.array(*least).alias("least"))
    return found.select("key", F.inline(F.array_compact("least"))).distinct()


def repeated_places(marks: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(key, line)``: the fingerprints that stand in more than one place.

    Their hashes are stored first. The places then meet them in a plain join, in which Spark can split
    those of a line that stands in a large share of all documents.
    """
    repeated = marks.groupBy("hash").agg(F.count(F.lit(1)).alias("places")).filter("places > 1").select("hash")
    return marks.join(store(repeated, "repeated"), "hash", "left_semi").select("key", "line")


def extended(numbered: DataFrame, places: DataFrame, min_words: int) -> DataFrame:
    """``(key, first, last, from, to, side, content)``: the windows around the given fingerprints.

    Such a window's words are those numbered ``from`` up to before ``to``; ``content`` is a hash of its lines.
    """
    own = numbered.join(places.select("key").distinct(), "key", "left_semi")
    looked_at = own.select("key", *[F.struct(
        F.lit(side).alias("side"), F.min("line").over(window).alias("first"), F.max("line").over(window).alias("last"),
        F.min("start").over(window).alias("from"), F.max("end").over(window).alias("to"),
        F.xxhash64(F.collect_list("hash").over(window)).alias("content"),
        F.min(F.struct("hash", "line")).over(window)["line"].alias("line")).alias(side) for side, window in windows(min_words).items()])
    found = looked_at.select("key", F.inline(F.array(*windows(min_words)))).filter(F.col("to") - F.col("from") >= min_words)
    return found.join(places, ["key", "line"], "left_semi").drop("line")


def later_copies(found: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(key, first, last, from, to)``: runs that stood in an earlier document, or in their own before they begin."""
    origins = store(found.groupBy("side", "content").agg(F.min(F.struct("key", "first", "last")).alias("origin")), "origins")
    later = (F.col("key") > F.col("origin.key")) | (F.col("key") == F.col("origin.key")) & (F.col("first") > F.col("origin.last"))
    return found.join(origins, ["side", "content"]).filter(later).select("key", "first", "last", "from", "to")


def merged(pieces: DataFrame) -> DataFrame:
    """``(key, removed)``: runs of a document that overlap, or have no words between them, made one."""
    earlier = Window.partitionBy("key").orderBy("from", "to")
    reached = F.max("to").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("from") > F.coalesce(reached, F.lit(-1))).cast("int")
    return (pieces.withColumn("apart", apart).withColumn("group", F.sum("apart").over(earlier))
                  .groupBy("key", "group").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                  .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("removed")))


def without(text: Column, removed: Column) -> Column:
    """A text without the lines of the given runs."""
    gone = lambda i: F.exists(removed, lambda run: (i >= run["first"]) & (i <= run["last"]))
    return F.concat_ws("\n", F.filter(F.split(text, "\n"), lambda _, i: ~gone(i)))


def repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(key, removed)``: for each document with any, the runs of lines that stood before.

    A line belongs to them if it lies in a run of lines with ``min_words`` words or more that also
    stands in a document with a smaller key, or as a whole further up in its own. Lines are counted
    from 0; those without words are passed over in the comparison and go with the lines around them.
    """
    with stored_tables(docs.sparkSession, "repeated-lines") as store:
        numbered = store(lines(docs, key, text), "lines")
        places = store(repeated_places(store(fingerprints(numbered, min_words), "fingerprints"), store), "places")
        found = store(extended(numbered, places, min_words), "runs")
        return cut_lineage(merged(later_copies(found, store)))


def remove_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(row, removed)``: every row as a struct with its repeated runs cut from the text, and those runs.

    The first copy of a passage stays. A text that is null stays null, one that is repeated as a
    whole becomes empty. Rows with the same key are taken as one document and all stay; other
    columns are kept as they are. An empty table gives an empty result.
    """
    found = repeated_runs(docs, key, text, min_words)
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(found, F.col("row").getField(key) == found["key"], "left")
    old = F.col("row").getField(text)
    new = F.when(F.col("removed").isNull() | old.isNull(), old).otherwise(without(old, F.col("removed")))
    none = F.array().cast(found.schema["removed"].dataType)
    return joined.select(F.col("row").withField(f"`{text}`", new).alias("row"), F.coalesce("removed", none).alias("removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated runs, and which lines were cut."""
    cut = remove_repeated_runs(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    return cut.select("row.doc_id", "row.text", n_removed.alias("n_removed"), "removed")
