"""Licence notices in whole texts, found by ordered signature rules.

Each rule is a regular expression with a label. Rules are grouped under keywords, and a group is
tried only on texts that hold its keyword. A detection that lies within a longer one is dropped. Of
those that still overlap, or stand on the same words, the one of the highest-ranked rule stays. Four plain phrases are reported
wherever they stand, whatever the rules make of the place.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.llm.batches import by_bytes
from songline.llm.license_rules import SIGNATURES
from songline.session import read_table

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


class Rule(NamedTuple):
    label: str
    rank: int
    pattern: re.Pattern[bytes]


class Detection(NamedTuple):
    start: int
    end: int
    rank: int
    label: str


def read_rules(signatures: str = SIGNATURES) -> dict[bytes, list[Rule]]:
    """Rules by keyword; a rule's rank is its place among all rules."""
    groups: dict[bytes, list[Rule]] = {}
    for rank, line in enumerate(filter(None, signatures.splitlines())):
        if line.startswith("["):
            rules = groups.setdefault(line.strip("[]").encode(), [])
        else:
            label, pattern = line.split(maxsplit=1)
            rules.append(Rule(label, rank, re.compile(rb"(?<= )(?:" + pattern.encode() + rb")(?= )")))
    return groups


def word_text(text: str | None) -> bytes:
    """The words of a text, A-Z in lower case, each between single spaces."""
    return b" ".join([b"", *(text or "").encode().lower().translate(TO_WORDS).split(), b""])


def detections(words: bytes, rules: dict[bytes, list[Rule]]) -> list[Detection]:
    """What the rules find, without detections inside others or in the way of one of a higher rank."""
    found = [Detection(*match.span(), rule.rank, rule.label)
             for keyword, group in rules.items() if keyword in words
             for rule in group for match in rule.pattern.finditer(words)]
    kept: list[Detection] = []
    reach: list[Detection] = []  # those kept that end after the place reached
    # In this order, whatever could hold a detection comes before it.
    for d in sorted(found, key=lambda d: (d.start, -d.end, d.rank)):
        reach = [r for r in reach if r.end > d.start]
        if not any(r.end >= d.end for r in reach):
            kept.append(d)
            reach.append(d)
    # None lies within another now, so each can only overlap those next to it in this order.
    apart: list[Detection] = []
    for d in sorted(kept, key=lambda d: (d.rank, d.start)):
        at = bisect(apart, d)
        if not any(d.start < other.end and other.start < d.end for other in apart[max(0, at - 1):at + 1]):
            apart.insert(at, d)
    return apart


def scan(text: str | None, rules: dict[bytes, list[Rule]], phrases: dict[str, str]) -> dict:
    """Words, phrase places, labels and score of one text."""
    words = word_text(text)
    places = [(m.start(), label) for phrase, label in phrases.items() if phrase.encode() in words
              for m in re.finditer(rb"(?<= )" + phrase.encode() + rb"(?= )", words)]
    found = detections(words, rules)
    base = {label for _, label in places}
    # Each matched word halves the doubt that the text states a licence.
    covered = sum(words.count(b" ", d.start, d.end) + 1 for d in found) + 2 * len(places)
    number = lambda place: words.count(b" ", 0, place) - 1
    return {"n_words": max(0, words.count(b" ") - 1), "n_base": len(places),
            "first_word": number(min(places)[0]) if places else None,
            "last_word": number(max(places)[0]) if places else None,
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {d.label for d in found})),
            "score": 1 - 0.5 ** covered,
            "detections": [{"label": d.label, "first_word": number(d.start),
                            "n_words": words.count(b" ", d.start, d.end) + 1} for d in found]}


RESULT = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                    ("score", pa.float64()),
                    ("detections", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                                       ("n_words", pa.int64())])))])


def license_scan(docs: DataFrame, key: str = "doc_id", text: str = "text", signatures: str = SIGNATURES,
                 phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence labels of every row's whole text.

    Returns the key; ``n_words``; ``n_base``, the places where a phrase of ``phrases`` stands, with the
    smallest and largest start as ``first_word`` and ``last_word`` (words counted from 0, null without
    a place); ``base_labels`` and ``labels``, without and with those of the rules, distinct and sorted;
    ``score``, 0 without any match and nearer to 1 the more words match; and ``detections``, each
    rule's label and words. A null or empty text has no words. Repeated rows stay, other columns are
    ignored, an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = read_rules(signatures)
        for batch in by_bytes(batches, "text"):
            found = pa.RecordBatch.from_pylist([scan(t, rules, phrases) for t in batch.column("text").to_pylist()], RESULT)
            yield pa.RecordBatch.from_arrays([batch.column("key"), *found.columns], ["key", *RESULT.names])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_words long, n_base long, first_word long, last_word long, "
                                "base_labels string, labels string, score double, "
                                "detections array<struct<label: string, first_word: long, n_words: long>>"
                           ).withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan(read_table(spark, data_dir, "documents"))
