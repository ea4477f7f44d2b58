"""Passwords, keys and tokens in whole texts.

Three patterns find secrets that are introduced by a name or have a known shape. Other long runs of
letters and digits are judged by two character Markov models, one of random strings and one of
ordinary words and identifiers: a run is reported when the first makes it likelier by a clear margin
per character, and so is each stretch of a run, as a key may stand in a path or after a name. Both
models are counted from labelled samples: what the patterns find and generated
random strings on one side, the other words of a bounded sample of documents on the other.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.llm.batches import by_bytes
from songline.session import read_table

# Pattern and least length of what it must match: of the value for an assignment, else of the whole.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 16),
}
RANDOM = "random"
# Each is part of whatever the pattern for assignments matches, in lower case.
ASSIGNED = ("passw", "secret", "token", "api")

SYMBOLS = string.ascii_letters + string.digits + "+/_=-"
LEAST_RUN = 20
RUN = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RUN},}}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{3,}")
ALPHABETS = ("0123456789abcdef", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
             string.ascii_uppercase + string.digits, string.ascii_lowercase + string.digits)

TRAINING_DOCUMENTS = 5000
GENERATED_STRINGS = 4000
# Least mean log-likelihood ratio per character, in nats.
MIN_RATIO = 1.2
# A stretch ends where the text after it has lost so many nats.
MAX_LOSS = 10.0

Span = tuple[int, int, str]


def known_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of what the patterns find, in code points."""
    found: list[Span] = []
    lowered = text.lower()
    for kind, (pattern, least) in KINDS.items():
        if kind == "assign" and not any(name in lowered for name in ASSIGNED) or kind == "access" and "AKIA" not in text:
            continue
        found += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[m.lastindex or 0]) >= least]
    return found


def count_pairs(samples: Counter[str]) -> Counter[tuple[str, str]]:
    """Adjacent characters of counted strings, with a mark for each start."""
    counts: Counter[tuple[str, str]] = Counter()
    for sample, n in samples.items():
        for pair in zip("^" + sample, sample):
            counts[pair] += n
    return counts


def generated_strings(n: int = GENERATED_STRINGS, seed: int = 0) -> Counter[str]:
    """Random strings over the usual alphabets of keys."""
    draw = random.Random(seed)
    return Counter("".join(draw.choices(ALPHABETS[i % len(ALPHABETS)], k=draw.randint(16, 64))) for i in range(n))


def labelled_strings(text: str) -> tuple[list[str], list[str]]:
    """A text's ordinary words, and the values of the secrets that the patterns find in it.

    Neighbouring words also count joined in capitals, as they would stand in an identifier.
    """
    ordinary, secret = [], []
    at = 0
    for start, end, _ in [*sorted(known_spans(text)), (len(text), len(text), "")]:
        words = WORD.findall(text, at, max(at, start))
        ordinary += words
        ordinary += [a[-1] + b[:1].upper() + b[1:3] for a, b in zip(words, words[1:])]
        if end > start:
            secret.append(re.split(r"[^A-Za-z0-9+/_=-]", text[start:end])[-1])
        at = max(at, end)
    return ordinary, secret


def ratios(ordinary: Counter, secret: Counter) -> dict[tuple[str, str], float]:
    """Log-likelihood ratio of each character pair between the models, with one added to each count."""
    table = {}
    for a in "^" + SYMBOLS:
        totals = [sum(counts[a, b] + 1 for b in SYMBOLS) for counts in (secret, ordinary)]
        for b in SYMBOLS:
            table[a, b] = float(np.log((secret[a, b] + 1) / totals[0]) - np.log((ordinary[a, b] + 1) / totals[1]))
    return table


def mean_ratio(run: str, table: dict[tuple[str, str], float]) -> float:
    """How much likelier a run is as a random string, per character."""
    return sum(map(table.__getitem__, zip("^" + run, run))) / len(run)


def random_stretches(run: str, table: dict[tuple[str, str], float],
                     min_ratio: float = MIN_RATIO) -> Iterator[tuple[int, int]]:
    """Where a run is random: all of it, or else the stretches that are, widened to whole words.

    Characters count by how far their ratio exceeds half of ``min_ratio``. A stretch begins and ends
    where its sum is largest.
    """
    if mean_ratio(run, table) >= min_ratio:
        yield 0, len(run)
        return
    middle = min_ratio / 2
    start = end = reach = 0
    total = best = 0.0
    for at, pair in enumerate(chain(zip("^" + run, run), [None]), 1):
        total += table[pair] - middle if pair else -inf
        if total > best:
            best, end = total, at
        elif total <= 0 or best - total > MAX_LOSS:
            if end > reach and best >= middle * max(end - start, LEAST_RUN):
                start = max(start, reach)
                while start > reach and run[start - 1].isalnum():
                    start -= 1
                while end < len(run) and run[end].isalnum():
                    end += 1
                if end - start >= LEAST_RUN:
                    yield start, end
                    reach = end
            start, total, best = at, 0.0, 0.0


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = TRAINING_DOCUMENTS) -> dict:
    """Pair ratios from up to ``documents`` rows, chosen by a hash of their key.

    Tasks count pairs, and the driver receives one row for each pair of characters.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for batch in by_bytes(batches, "text"):
            for value in batch.column("text").to_pylist():
                for total, found in zip(counts, labelled_strings(value)):
                    total.update(found)
        rows = [(a, b, label, n) for label, total in enumerate(counts) for (a, b), n in count_pairs(total).items()]
        yield pa.RecordBatch.from_pylist([dict(zip("abln", row)) for row in rows],
                                         pa.schema([("a", pa.string()), ("b", pa.string()), ("l", pa.int32()),
                                                    ("n", pa.int64())]))

    chosen = docs.select(F.col(key).alias("key")).orderBy(F.xxhash64("key"), "key").limit(documents).distinct()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("text is not null")
    counted = (rows.join(chosen, "key", "left_semi").mapInArrow(run, "a string, b string, l int, n long")
                   .groupBy("a", "b", "l").agg(F.sum("n").alias("n")).collect())
    ordinary, secret = (Counter({(r.a, r.b): r.n for r in counted if r.l == label}) for label in (0, 1))
    return ratios(ordinary, secret + count_pairs(generated_strings()))


def find_spans(text: str, table: dict, min_ratio: float = MIN_RATIO) -> list[Span]:
    """All spans of a text by start, then kind: those of the patterns and random stretches between them."""
    known = known_spans(text)
    more: list[Span] = []
    at = 0
    for start, end, _ in [*sorted(known), (len(text), len(text), "")]:
        for m in RUN.finditer(text, at, max(at, start)):
            more += [(m.start() + a, m.start() + b, RANDOM) for a, b in random_stretches(m[0], table, min_ratio)]
        at = max(at, end)
    order = [*KINDS, RANDOM]
    return sorted(known + more, key=lambda span: (span[0], order.index(span[2])))


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def secret_scan(docs: DataFrame, table: dict, key: str = "doc_id", text: str = "text",
                min_ratio: float = MIN_RATIO) -> DataFrame:
    """Secrets in every row's whole text, with the pair ratios that ``train`` returns.

    Returns the key; ``n_assign``, ``n_access`` and ``n_hex``, the counts by pattern; ``base_sha256``,
    a digest of the patterns' spans; and ``spans``, all spans as ``kind:start:end`` in code points,
    the end exclusive, those of kind ``random`` found by the models. A null or empty text has none.
    Repeated rows stay, other columns are ignored, an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            spans = [find_spans(t or "", table, min_ratio) for t in batch.column("text").to_pylist()]
            base = [[s for s in found if s[2] != RANDOM] for found in spans]
            counts = [pa.array([sum(s[2] == kind for s in found) for found in base], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(written(found).encode()).hexdigest() for found in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *counts, pa.array(digests, pa.string()), pa.array(map(written, spans), pa.string())],
                ["key", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
                           ).withColumnRenamed("key", key)


def redact(text: str, spans: str, mask: str = "[secret]") -> str:
    """The text with every span of a ``spans`` column replaced."""
    places = sorted(tuple(map(int, span.split(":")[1:])) for span in spans.split(",") if span)
    out, at = [], 0
    for start, end in places:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with models trained on a sample of them."""
    docs = read_table(spark, data_dir, "documents")
    return secret_scan(docs, train(docs))
