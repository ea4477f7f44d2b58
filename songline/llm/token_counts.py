"""Token counts of whole texts, for length limits and token budgets.

The tokenizer runs in Arrow functions that return lengths only. Texts are split at spaces and
line feeds. For a tokenizer whose tokens never hold white space these are safe boundaries: the
counts of the pieces add up to the count of the text. Each distinct piece of a task is encoded
once, in batches of about equal bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from songline.llm.batches import by_bytes
from songline.session import read_table

# Counts a task remembers before it starts afresh, and the characters of one call to the tokenizer.
REMEMBERED_PIECES = 800_000
CALL_CHARS = 1 << 16
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer's JSON file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def balanced(pieces: Iterable[str], limit: int = CALL_CHARS) -> Iterator[list[str]]:
    """Pieces in groups of about ``limit`` characters; a longer piece ends its group."""
    group, chars = [], 0
    for piece in pieces:
        group.append(piece)
        chars += len(piece) + 1
        if chars >= limit:
            yield group
            group, chars = [], 0
    if group:
        yield group


class PieceCounter:
    """Counts tokens of texts from the counts of their pieces."""

    def __init__(self, definition: str, remembered: int = REMEMBERED_PIECES):
        self.tokenizer = load_tokenizer(definition)
        self.remembered = remembered
        self.counts = {"": 0}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens per text."""
        if len(self.counts) > self.remembered:
            self.counts = {"": 0}
        split = [text.replace("\n", " ").split(" ") for text in texts]
        for group in balanced(set().union(*split).difference(self.counts)):
            encoded = self.tokenizer.encode_batch_fast(group, add_special_tokens=False)
            self.counts.update(zip(group, map(len, encoded)))
        return [sum(map(self.counts.__getitem__, pieces)) for pieces in split]


def count_tokens(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_tokens)`` of every row, for a tokenizer that drops white space.

    ``definition`` is the tokenizer's JSON. Special tokens spelled out in a text count as the
    tokenizer counts them by default; none are added. A null or empty text has no bytes and no
    tokens. Repeated rows stay, other columns are ignored, an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(definition)
        for batch in by_bytes(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n_bytes"), pa.array(counter.count(texts), pa.int64())],
                ["key", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          tokenizer: str = "word_bpe_49k.json", limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer, tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
