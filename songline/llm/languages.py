"""Language of whole texts, by multinomial logistic regression on TF-IDF of character n-grams.

Texts are read as letters in lower case with spaces between; runs of one to three characters are
hashed to a fixed number of features. The weights are learned from a bounded sample of labelled
documents with follow-the-regularised-leader and elastic-net penalties, so most stay zero. A
temperature, fitted on sampled documents that the weights haven't seen, makes the scores
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songline.llm.batches import by_bytes
from songline.session import read_table

UNDETERMINED = "und"
FEATURE_BITS = 16
ORDERS = 3
# Labelled documents that the model may be fitted on, over all languages, and the share kept for calibration.
TRAINING_DOCUMENTS = 4000
CALIBRATION_EVERY = 5
EPOCHS = 4
# Step size and its offset, and the penalties on absolute and squared weights.
ALPHA, BETA, LASSO, RIDGE = 0.5, 1.0, 0.02, 0.1


class Model(NamedTuple):
    """Weights by language and feature, already times the features' inverse document frequency."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def features(texts: list[str], letters: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Features at each position of the joined texts by n-gram length, where texts start, and their letters.

    Spaces around each text keep n-grams from reaching into the next one. An n-gram without a letter
    has feature 0.
    """
    padded = [f"  {text.lower()} " for text in texts]
    starts = np.cumsum([0, *map(len, padded)])[:-1]
    codes = np.frombuffer("".join([*padded, "  "]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    known = letters[codes]
    codes = np.where(known, codes, np.uint32(0))
    n = len(codes) - 2
    grams, mixed = [], np.zeros(n, np.uint32)
    for order in range(ORDERS):
        mixed = mixed * np.uint32(0x01000193) + codes[order:order + n]
        grams.append((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS))
    return grams, starts, np.add.reduceat(known[:n], starts, dtype=np.int64) if len(texts) else starts


def sample_features(docs: DataFrame) -> DataFrame:
    """``(place, language, feature, frequency)``: a text's features and how often each stands per 100 letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in by_bytes(batches, "text"):
            rows = []
            for place, language, text in zip(*(batch.column(c).to_pylist() for c in ("place", "language", "text"))):
                grams, _, known = features([text], letters)
                found, counts = np.unique(np.concatenate(grams), return_counts=True)
                if known[0]:
                    rows.append((place, language, found[found > 0], (100 * counts[found > 0] / known[0]).astype(np.float32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.float32())))],
                ["place", "language", "feature", "frequency"])

    return docs.mapInArrow(run, "place long, language string, feature array<int>, frequency array<float>")


def shares(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(sample: pa.Table) -> Model:
    """Weights by follow-the-regularised-leader, then the temperature, from a sample's features."""
    labels = sample["language"].to_pylist()
    languages = sorted(set(labels))
    size, k = 1 << FEATURE_BITS, len(languages)
    if not k:
        return Model([], np.zeros((0, size), np.float32), np.zeros(0), 1.0)
    # Views into two long arrays; as Python lists, the sample would take many times the memory.
    lists = [pa.concat_arrays(sample[name].chunks) for name in ("feature", "frequency")]
    ends = np.cumsum(lists[0].value_lengths().to_numpy())[:-1]
    parts = [np.split(column.flatten().to_numpy(), ends) for column in lists]
    rows = list(zip(map(languages.index, labels), *parts))
    seen = np.bincount(np.concatenate([f for _, f, _ in rows]), minlength=size)
    idf = np.log((1 + len(rows)) / (1 + seen)) + 1
    learned = [row for i, row in enumerate(rows) if i % CALIBRATION_EVERY] or rows
    # The feature after the last is always 1: the bias.
    z, n = np.zeros((size + 1, k)), np.zeros((size + 1, k))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - LASSO, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + RIDGE)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(learned)):
            language, at, x = learned[i]
            at, x = np.append(at, size), np.append(x * idf[at], 1.0)
            w = weights(at)
            error = shares(x @ w)
            error[language] -= 1
            slope = x[:, None] * error
            grown = n[at] + slope ** 2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    w = weights(slice(None))
    kept = rows[::CALIBRATION_EVERY]
    logits = np.array([(x * idf[at]) @ w[at] + w[size] for _, at, x in kept])
    right = np.array([language for language, _, _ in kept])
    loss = lambda t: -np.log(shares(logits / t)[np.arange(len(right)), right] + 1e-12).mean()
    # A small sample may be separated without an error, which would call for any certainty; only doubt is added.
    temperature = min(np.geomspace(1, 20, 61), key=loss)
    return Model(languages, np.ascontiguousarray((w[:size] * idf[:, None]).T, np.float32), w[size], float(temperature))


def train(docs: DataFrame, language: str = "lang", key: str = "doc_id", text: str = "text",
          documents: int = TRAINING_DOCUMENTS) -> Model:
    """A model from up to ``documents`` rows that have a text and a language.

    Languages share the sample equally; within each, a hash of the key chooses the rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text"))
    rows = rows.filter("text is not null and language is not null")
    frequent = (rows.groupBy("language").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "language").limit(documents)
                    .collect())
    each = max(1, documents // max(1, len(frequent)))
    known = docs.sparkSession.createDataFrame(frequent, "language string, n long")
    # A first cut by the hash leaves about twice the rows wanted, whatever their number was.
    draw = F.shiftrightunsigned(F.xxhash64("key"), 11) / float(1 << 53)
    drawn = (rows.select("key", "language", draw.alias("draw")).join(F.broadcast(known), "language")
                 .filter(F.col("draw") * F.col("n") <= 2 * each))
    place = F.row_number().over(Window.partitionBy("language").orderBy("draw", "key"))
    # At most as many keys as documents may be used, so they can go to every task.
    chosen = F.broadcast(drawn.withColumn("place", place).filter(F.col("place") <= each).select("key").distinct())
    sampled = rows.join(chosen, "key", "left_semi").select("language", "text", F.xxhash64("key").alias("place"))
    # Spark returns rows in any order; the model must not depend on it.
    return fit(sample_features(sampled).toArrow().sort_by("place"))


def predict(texts: list[str | None], model: Model, letters: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text, and its probability."""
    if not texts:
        return [], np.zeros(0)
    grams, starts, known = features([t or "" for t in texts], letters)
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    sums = []
    for weights in model.weights:
        per_place = weights[grams[0]]
        for gram in grams[1:]:
            per_place += weights[gram]
        sums.append(np.add.reduceat(per_place, starts, dtype=float))
    logits = np.array(sums).T * (100 / np.maximum(known, 1))[:, None] + model.bias
    chances = shares(logits / model.temperature)
    best = chances.argmax(axis=1)
    return ([model.languages[b] if n else UNDETERMINED for b, n in zip(best, known)],
            np.where(known > 0, chances.max(axis=1), 0.0))


def identify_languages(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, lang_pred, score)``: the language of every row's whole text, from the text alone.

    ``lang_pred`` is one of the languages learned, and ``score`` its probability. Texts that are
    null, empty or without letters are ``und`` with score 0, as is everything if no labelled row was
    there to learn from. Repeated rows stay, other columns are ignored, an empty table gives an
    empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in by_bytes(batches, "text"):
            languages, scores = predict(batch.column("text").to_pylist(), model, letters)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(languages, pa.string()), pa.array(scores)],
                                             ["key", "lang_pred", "score"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def held_out(key: str) -> Column:
    """Whether a row is kept from training: one in four, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model of those not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(docs, train(docs.filter(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
