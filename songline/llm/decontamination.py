"""Benchmark passages in training documents, found with a positional inverted index.

The index stores, for every word that any benchmark item uses, the documents and positions where it
stands, and an end mark for each document, whose position is the document's length. A phrase is
looked up from its rarest words: their lists, each shifted by the word's offset in the phrase, must
hold the same start. The few starts left are then compared with the documents' words. The same
lists also tell where an item's rarest words stand near each other in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songline.session import cut_lineage, read_table, stored_tables

PHRASE_WORDS = 10
# Lists intersected for a phrase; words that must stand near each other, and how near.
PHRASE_LISTS = 2
NEAR_LISTS = 3
NEAR_WORDS = 50

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII characters that no word holds.
BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
# Stands for the end of a document in the index; no word is empty.
END = ""


def words(text: Column | str) -> Column:
    """Words of a text, A-Z in lower case: runs of ASCII letters and digits and characters beyond ASCII."""
    spaced = F.translate(text, UPPER + BETWEEN, LOWER + " " * len(BETWEEN))
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def positional_index(docs: DataFrame, vocabulary: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(term, key, position)``: where the words whose hashes ``vocabulary`` lists stand in each document."""
    placed = docs.select(key, F.posexplode(F.array_append(words(text), F.lit(END))).alias("position", "word"))
    return placed.select(F.xxhash64("word").alias("term"), key, "position").join(vocabulary, "term", "left_semi")


def phrases(items: DataFrame, item: str = "item_id", text: str = "text", length: int = PHRASE_WORDS) -> DataFrame:
    """``(item, phrase)``: every run of ``length`` words of an item, or all its words if it has fewer."""
    last = F.greatest(F.size("words") - length, F.lit(0))
    return (items.select(F.col(item).alias("item"), words(text).alias("words")).filter(F.size("words") > 0)
                 .select("item", F.explode(F.transform(F.sequence(F.lit(0), last),
                                                       lambda i: F.slice("words", i + 1, length))).alias("phrase"))
                 .distinct())


def rarest_terms(sought: DataFrame, frequencies: DataFrame, lists: int) -> DataFrame:
    """``(id, term, offset, mark, all_marks)``: the rarest words of each ``(id, words)`` row.

    Each gets one bit as its mark. Rows with a word that the index lacks are left out, since they
    can't occur.
    """
    terms = (sought.select("id", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word"))
                   .select("id", "size", "offset", F.xxhash64("word").alias("term")).join(frequencies, "term"))
    by_id = Window.partitionBy("id")
    ranked = (terms.withColumn("known", F.count(F.lit(1)).over(by_id)).filter("known = size")
                   .withColumn("rank", F.row_number().over(by_id.orderBy("frequency", "offset")))
                   .filter(F.col("rank") <= lists))
    return ranked.select("id", "term", "offset", F.expr("shiftleft(1, rank - 1)").alias("mark"),
                         (F.expr(f"shiftleft(1, least(size, {lists}))") - 1).alias("all_marks"))


def phrase_starts(index: DataFrame, lists: DataFrame, key: str) -> DataFrame:
    """``(key, start, id)``: where the shifted lists of a phrase's rarest words agree."""
    return (index.join(lists, "term")
                 .groupBy(key, (F.col("position") - F.col("offset")).alias("start"), "id")
                 .agg(F.bit_or("mark").alias("marks"), F.max("all_marks").alias("all_marks"))
                 .filter("marks = all_marks and start >= 0").select(key, "start", "id"))


def item_words(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``(id, words)``: the distinct words of each item."""
    own = items.select(F.col(item).alias("id"), F.array_distinct(words(text)).alias("words")).filter("id is not null")
    return own.groupBy("id").agg(F.max("words").alias("words"))


def near_matches(index: DataFrame, lists: DataFrame, key: str, within: int) -> DataFrame:
    """``(key, item)``: items whose rarest words stand within ``within`` words of a document, in any order."""
    reach = Window.partitionBy(key, "id").orderBy("position").rangeBetween(1 - within, 0)
    return (index.join(lists, "term")
                 .withColumn("marks", F.bit_or("mark").over(reach)).filter("marks = all_marks")
                 .select(key, F.col("id").alias("item")).distinct())


def covered(hits: Column) -> Column:
    """Words inside any of the runs ``(start, size)``, given in the order of their starts."""
    start = F.struct(F.lit(0).alias("reached"), F.lit(0).alias("n"))

    def step(state: Column, hit: Column) -> Column:
        end = hit["start"] + hit["size"]
        new = F.greatest(F.lit(0), end - F.greatest(state["reached"], hit["start"]))
        return F.struct(F.greatest(state["reached"], end).alias("reached"), (state["n"] + new).alias("n"))

    return F.aggregate(hits, start, step, lambda s: s["n"])


def phrase_hits(docs: DataFrame, starts: DataFrame, sought: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, hits)``: the starts at which a document's words are those of the phrase, in order."""
    # At most a start for each phrase and word of the document itself.
    tried = (starts.join(sought, "id").groupBy(key)
                   .agg(F.collect_list(F.struct("start", F.size("words").alias("size"), "words")).alias("tried")))
    stands = lambda own: F.filter("tried", lambda t: F.slice(own, t["start"] + 1, t["size"]) == t["words"])
    # The document's words are bound to a variable, so that they are computed once.
    hits = F.transform(F.array(words(text)), stands)[0]
    return (docs.select(key, text).join(tried, key).select(key, F.array_sort(hits).alias("hits"))
                .filter(F.size("hits") > 0))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", length: int = PHRASE_WORDS, near: int | None = NEAR_WORDS) -> DataFrame:
    """How much of each document consists of phrases of benchmark items.

    Returns the key; ``n_words``; ``n_hit``, the words inside any phrase; ``items``, the sorted ids, as
    strings, of items with a phrase in the document; and ``n_near``, the number of items whose rarest
    words stand within ``near`` words there, left out if that is None. A phrase is any run of ``length`` words of an item, or a
    shorter item as a whole. Texts that are null, empty or without words have none and match
    nothing. Rows with the same key are taken as one document, which matches what any of them
    matches. Other columns are ignored, an empty table on either side gives no matches.
    """
    with stored_tables(docs.sparkSession, "decontamination") as store:
        found = store(phrases(items, item, item_text, length), "phrases")
        sought = store(found.select("phrase").distinct()
                            .select(F.xxhash64("phrase").alias("id"), F.col("phrase").alias("words")), "sought")
        used = items.select(F.explode(F.array_append(words(item_text), F.lit(END))).alias("word"))
        vocabulary = used.union(docs.sparkSession.createDataFrame([(END,)], "word string"))
        vocabulary = store(vocabulary.select(F.xxhash64("word").alias("term")).distinct(), "vocabulary")
        index = store(positional_index(docs, vocabulary, key, text), "index")
        frequencies = store(index.groupBy("term").agg(F.count(F.lit(1)).alias("frequency")), "frequencies")

        starts = store(phrase_starts(index, store(rarest_terms(sought, frequencies, PHRASE_LISTS), "lists"), key), "starts")
        hits = store(phrase_hits(docs, starts, sought, key, text), "hits")
        matched = (hits.select(key, F.explode(F.array_distinct(F.transform("hits", lambda h: h["words"]))).alias("phrase"))
                       .join(found, "phrase").groupBy(key)
                       .agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")))
        lengths = index.filter(F.col("term") == F.xxhash64(F.lit(END))).groupBy(key).agg(F.max("position").alias("n_words"))
        hit_words = hits.groupBy(key).agg(F.max(covered("hits")).alias("n_hit"))
        result = lengths.join(hit_words, key, "left").join(matched, key, "left")
        columns = [key, F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                   F.coalesce("items", F.array().cast("array<string>")).alias("items")]
        if near is not None:
            # Stored like those of the phrases, so that Spark knows their size before it moves the index.
            lists = store(rarest_terms(item_words(items, item, item_text), frequencies, NEAR_LISTS), "near-lists")
            counts = near_matches(index, lists, key, near).groupBy(key).agg(F.count(F.lit(1)).alias("n_near"))
            result = result.join(counts, key, "left")
            columns.append(F.coalesce("n_near", F.lit(0)).alias("n_near"))
        return cut_lineage(result.select(*columns))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, the items as a digest."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")
