"""Byte-level BPE encoding and decoding of whole texts.

A text longer than a leaf is cut in halves, the halves in halves, and so on. The leaves are
encoded in parallel threads; then neighbours are joined up the tree. A cut may fall inside a word, so each
join encodes a window around the cut anew and widens it until the window's outer tokens equal the
tokens that both sides already have. Only the tokens inside the window are replaced.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.llm.batches import by_bytes
from songline.llm.token_counts import tokenizer_file
from songline.session import read_table

LEAF_CHARS = 4096
WINDOW_TOKENS = 8
THREADS = 2

# How byte-level tokenizers split a text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class TreeEncoder:
    """Encodes texts by halves with a byte-level BPE tokenizer, and decodes token ids."""

    def __init__(self, definition: str, leaf_chars: int = LEAF_CHARS):
        file = json.loads(definition)
        vocabulary, alphabet = file["model"]["vocab"], byte_alphabet()
        merged = [vocabulary["".join(pair if isinstance(pair, list) else pair.split(" "))]
                  for pair in file["model"]["merges"]]
        if merged != sorted(merged) or file["normalizer"] or file["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("not a plain byte-level BPE with ids in merge order")
        self.special = {token["content"]: token["id"] for token in file["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, token)): i
                 for token, i in vocabulary.items() if token not in self.special}
        self.bpe = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=self.special)
        self.bytes_of = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        self.decimal = {i: str(i) for i in self.bytes_of}
        self.spelled_out = re.compile(f"({'|'.join(map(re.escape, self.special))})")
        self.threads = ThreadPoolExecutor(THREADS)
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; special tokens that it spells out count as such."""
        if not any(token in text for token in self.special):
            return self._encode_tree(text)
        ids: list[int] = []
        for part in self.spelled_out.split(text):
            ids += [self.special[part]] if part in self.special else self._encode_tree(part)
        return ids

    def _encode_tree(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.bpe.encode_ordinary(text)
        parts = 1 << ((len(text) - 1) // self.leaf_chars).bit_length()
        cuts = [len(text) * i // parts for i in range(parts + 1)]
        joined = list(self.threads.map(self.bpe.encode_ordinary, [text[a:b] for a, b in zip(cuts, cuts[1:])]))
        while len(joined) > 1:
            joined = [self._join(*joined[i:i + 2]) for i in range(0, len(joined), 2)]
        return joined[0]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """Token ids of two adjoining texts as one text.

        The window's first and last token must come out as they were, and its edges must be places
        where the text outside can't change how the text inside is split into words.
        """
        if not left or not right:
            return left or right
        width = WINDOW_TOKENS
        while True:
            start, end = max(0, len(left) - width), min(len(right), width)
            inside = b"".join(map(self.bytes_of.__getitem__, left[start:] + right[:end]))
            before = b"".join(map(self.bytes_of.__getitem__, left[max(0, start - 4):start]))
            after = b"".join(map(self.bytes_of.__getitem__, right[end:end + 4]))
            if settled(before, inside) and settled(inside, after):
                window = self.bpe.encode_ordinary(inside.decode())
                if (not start or window[0] == left[start]) and (end == len(right) or window[-1] == right[end - 1]):
                    return left[:start] + window + right[end:]
            width *= 2


def settled(before: bytes, after: bytes) -> bool:
    """Whether a text can be cut between two parts without a change to how each is split into words.

    True at the text's ends and after a letter, digit or sign. False within a character, after
    white space, which may belong to the next word, and beside an apostrophe that may start a
    contraction.
    """
    if not before or not after:
        return True
    if 0x80 <= after[0] < 0xC0:
        return False
    last, first = before[-4:].decode("utf-8", "ignore")[-1:], after[:4].decode("utf-8", "ignore")[:1]
    return bool(last) and not last.isspace() and last != "'" and (last.isalnum() or first != "'")


def encode_texts(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids, decoded)``: token ids of every whole text, and the text decoded from them.

    ``definition`` is the JSON of a byte-level BPE tokenizer. Special tokens spelled out in a text
    are encoded as such; none are added. A null or empty text has no ids and decodes to the empty
    text. Repeated rows stay, other columns are ignored, an empty table gives an empty result.
    """

    def encoded(encoder: TreeEncoder, keys: pa.Array, ids: list[list[int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [keys, pa.array(ids, pa.list_(pa.int32())), pa.array(map(encoder.decode, ids), pa.string())],
            ["key", "ids", "decoded"])

    return _over_texts(docs, definition, key, text, encoded, "ids array<int>, decoded string")


def encode_digests(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)``: what ``encode_texts`` returns, as digests.

    They let two runs or two tokenizers be compared without keeping every token. The ids are
    hashed as decimal numbers joined by commas, the decoded text as UTF-8. Odd rows are treated as
    in ``encode_texts``.
    """

    def digests(encoder: TreeEncoder, keys: pa.Array, ids: list[list[int]]) -> pa.RecordBatch:
        sha = [hashlib.sha256(",".join(map(encoder.decimal.__getitem__, x)).encode()).hexdigest() for x in ids]
        texts = [hashlib.sha256(encoder.decode(x).encode()).hexdigest() for x in ids]
        return pa.RecordBatch.from_arrays([keys, pa.array(map(len, ids), pa.int64()), pa.array(sha, pa.string()),
                                           pa.array(texts, pa.string())],
                                          ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _over_texts(docs, definition, key, text, digests,
                       "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _over_texts(docs: DataFrame, definition: str, key: str, text: str, result, columns: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(definition)
        for batch in by_bytes(batches, "text"):
            ids = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            yield result(encoder, batch.column("key"), ids)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {columns}").withColumnRenamed("key", key)


def document_bpe_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                         tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Encode every document, decode it again and return digests of both."""
    return encode_digests(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer, tokenizer_dir))
