"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in the usual way. Other spellings, such as a phone number without its
country code or an address with "at" and "dot", look much like dates, prices and versions. For these,
generous patterns propose spans, which may overlap. Boosted trees rate each by its format and the text
around it, and a threshold per kind, set on examples held out from training so that hardly any accepted
span is wrong, selects those to report. Of overlapping ones the likeliest stays.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect, insort
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songline.llm.batches import by_bytes
from songline.llm.boosting import BoostedTrees
from songline.session import read_table, stored_tables

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Begins at a number's first digit only, as no match starts further on in it.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Generous patterns for other spellings. Their length is bounded, so that no text takes long.
AT = r"(?:\x20?[(\[{]\x20?(?:at|@)\x20?[)\]}]\x20?|\x20at\x20|\x20?@\x20?)"
DOT = r"(?:\x20?[(\[{]\x20?(?:dot|\.)\x20?[)\]}]\x20?|\x20dot\x20|\.)"
SPELT_ADDRESS = re.compile(rf"(?<![\w.%+-])[\w.%+-]{{1,64}}{AT}[A-Za-z0-9-]{{1,63}}(?:{DOT}[A-Za-z0-9-]{{2,63}}){{1,4}}", re.I)
SPELT_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?:\x20?[(\[{]\x20?(?:dot|\.)\x20?[)\]}]\x20?[0-9]{1,3}){3}(?![0-9])", re.I)
# Both hold one of these, in lower case.
SPELT_SIGNS = (" dot ", " @", "@ ", *(bracket + space + sign for bracket in "([{" for space in ("", " ") for sign in ("at", "@", "dot", ".")))
NUMBERS = [re.compile(rf"[0-9+(](?<![\w.,/-][0-9+(])[0-9{space}()./-]{{6,37}}(?<=[0-9])(?![\w/-]|[.,][0-9])") for space in (r"\x20", "")]

CONTEXT = 40
CUES = {
    "email": ("mail", "contact", "kontakt", "write to", "correo"),
    "ip": ("ip", "host", "server", "address", "adresse", "login"),
    "card": ("card", "karte", "carte", "tarjeta", "visa", "credit"),
    "phone": ("phone", "tel", "call", "mobil", "fax", "cell", "anruf", "appel"),
}
ORDINARY = ("version", "isbn", "issn", "order", "no.", "nr.", "page", "date", "doi", "id", "$", "€", "total", "section", "vol")

# Made-up examples put into each document for training, and texts that consist of nothing else.
MADE_UP_EACH = 4
MADE_UP_TEXTS = 500
# Least share of right spans among those accepted, by the examples held out.
MIN_PRECISION = 0.99
# Thresholds are multiples of one part in so many.
THRESHOLD_STEPS = 1000

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    value = digits.lstrip("0")
    return len(value) < 3 or len(value) == 3 and value <= "255"


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right, in time proportional to the text's length."""
    reach = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > reach and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            reach = domain.end()
            yield start, reach
        at = text.find("@", max(at + 1, reach))


def known_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of what the usual patterns find, by kind, then start, in code points."""
    found = [(*span, "email") for span in addresses(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(map(is_byte, m[0].split(".")))]
    for pattern, kind, least, most in ((CARD, "card", 16, 19), (PHONE, "phone", 8, 15)):
        for m in pattern.finditer(text):
            digits = digits_of(m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((*m.span(), kind))
    return found


def proposals(text: str) -> list[Span]:
    """Spans that might be personal data in another spelling. They may overlap."""
    found: list[Span] = []
    lowered = text.lower()
    if any(sign in lowered for sign in SPELT_SIGNS):
        found += [(*m.span(), kind) for pattern, kind in ((SPELT_ADDRESS, "email"), (SPELT_IP, "ip")) for m in pattern.finditer(text)]
    for pattern in NUMBERS:
        for m in pattern.finditer(text):
            digits = digits_of(m[0])
            if 7 <= len(digits) <= 15 or 16 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "phone" if len(digits) < 16 else "card"))
    return list(dict.fromkeys(found))


def features(text: str, span: Span) -> list[float]:
    """Numbers that describe a span's format and the text around it."""
    start, end, kind = span
    own, before, after = text[start:end], text[max(0, start - CONTEXT):start].lower(), text[end:end + CONTEXT].lower()
    groups = re.findall("[0-9]+", own)
    digits = "".join(groups)
    sizes = [*map(len, groups)] or [0]
    return [KINDS.index(kind), len(own), len(digits), len(groups), max(sizes), min(sizes), sizes[0], sizes[-1],
            *(own.count(sign) for sign in " .-/([@"), own[0] in "+(", own[0] == "0",
            sum(len(g) == 4 and g[:2] in ("19", "20") for g in groups), all(map(is_byte, groups)),
            any(cue in before for cue in CUES[kind]), any(cue in before for cue in ORDINARY),
            sum(c.isdigit() for c in before + after), before[-1:].isalnum() + 2 * after[:1].isalnum()]


def made_up(draw: random.Random) -> tuple[str, str, str | None]:
    """A made-up example: words before it, the example, and its kind if it is personal data in an unusual spelling.

    The others are dates, amounts, versions, book and order numbers.
    """
    number = lambda *sizes: [f"{draw.randrange(10 ** n):0{n}d}" for n in sizes]
    kind = draw.choice([*KINDS, *[None] * 4])
    cue = draw.choice(CUES[kind] if kind else ORDINARY) + draw.choice([" ", ": "]) if draw.random() < 0.5 else ""
    if kind == "email":
        at, dot = draw.choice([(" at ", " dot "), (" (at) ", "."), ("(at)", "(dot)"), ("[at]", "."), (" [at] ", " [dot] "), (" @ ", ".")])
        name, more, host = ("".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(2, 9))) for _ in range(3))
        own = draw.choice([name, f"{name}.{more}", f"{name}{draw.randrange(100)}"]) + at + host + dot + draw.choice(["com", "org", "de"])
    elif kind == "ip":
        own = draw.choice(["[.]", "(dot)", "[dot]", "(.)"]).join(str(draw.randrange(256)) for _ in range(4))
    elif kind == "card":
        digits = "".join(number(15))
        digits += next(d for d in "0123456789" if luhn(digits + d))
        if draw.random() < 0.3:
            # After another number the usual pattern takes both for one.
            cue, own = f"{cue}{number(16)[0]} ", digits
        else:
            own = draw.choice("./").join(digits[i:i + 4] for i in range(0, 16, 4))
    elif kind == "phone":
        a, b, c = number(3, 3, 4)
        own = draw.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a} {b}{c}", f"00{a[0]} {a} {b} {c}", f"0{a}/{b}{c}"])
    else:
        year, month, day = draw.randrange(1900, 2100), draw.randrange(1, 13), draw.randrange(1, 29)
        own = draw.choice([
            f"{year}-{month:02d}-{day:02d}", f"{day:02d}.{month:02d}.{year}", f"{day}/{month}/{year}", f"{year}-{year + 3}",
            f"{year}{month:02d}{day:02d}", f"{year}-{month:02d}-{day:02d} {day}", "-".join(["978", *number(1, 2, 6, 1)]),
            *number(7, 8, 9, 10, 12, 16), ".".join(number(1, 2, 2, 3)), " ".join(number(3, 3, 3)), ".".join(number(3, 3, 3)),
            "-".join(number(4, 4)), "/".join(number(4, 5)), "-".join(number(5, 5, 5)), " ".join(number(2, 2, 2, 2))])
    return cue, own, kind


def examples(text: str, draw: random.Random) -> Iterator[tuple[list[float], bool]]:
    """Labelled features from one text, with made-up examples put between its words.

    A proposal is right if it is the whole of an example with personal data. The text's own proposals
    are wrong; those that the usual patterns find, wholly or in part, are left out.
    """
    for span in apart(proposals(text), known_spans(text)):
        yield features(text, span), False
    for _ in range(MADE_UP_EACH):
        at = text.find(" ", draw.randrange(len(text) + 1)) + 1
        cue, own, kind = made_up(draw)
        before = text[max(0, at - CONTEXT):at] + cue
        written = f"{before}{own} {text[at:at + CONTEXT]}"
        start, end = len(before), len(before) + len(own)
        for span in proposals(written):
            if span[0] < end and start < span[1]:
                yield features(written, span), span == (start, end, kind)


class Detector:
    """The trees, and per kind the least probability at which a span is reported."""

    def __init__(self, examples: DataFrame, min_precision: float = MIN_PRECISION):
        """Learn from all rows of ``(features, label, held_out)``; those held out only set the thresholds."""
        self.trees = trees = BoostedTrees().learn(examples.filter("not held_out"))
        self.thresholds = dict.fromkeys(KINDS, inf)

        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
                steps = np.floor(trees.predict(rows) * THRESHOLD_STEPS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(rows[:, 0].astype(np.int64)), pa.array(steps), batch.column("label")],
                                                 ["kind", "step", "label"])

        rated = examples.filter("held_out").select("features", "label").mapInArrow(rate, "kind long, step long, label boolean")
        counts = rated.groupBy("kind", "step").agg(F.count_if("label").alias("right"), F.count(F.lit(1)).alias("n"))
        right, n = np.zeros(len(KINDS)), np.zeros(len(KINDS))
        for row in counts.filter(F.col("step") >= THRESHOLD_STEPS // 2).orderBy(F.desc("step")).collect():
            right[row.kind] += row.right
            n[row.kind] += row.n
            if right[row.kind] >= min_precision * n[row.kind]:
                self.thresholds[KINDS[row.kind]] = row.step / THRESHOLD_STEPS

    def select(self, texts: list[str]) -> list[list[Span]]:
        """Accepted spans of each text that overlap neither each other nor what the usual patterns find."""
        proposed = [(i, span) for i, text in enumerate(texts) for span in proposals(text)]
        accepted: list[list[Span]] = [[] for _ in texts]
        if not proposed:
            return accepted
        chances = self.trees.predict(np.array([features(texts[i], span) for i, span in proposed], float))
        for chance, i, span in sorted(((c, i, s) for c, (i, s) in zip(chances, proposed)), key=lambda x: (-x[0], x[1], x[2])):
            if chance >= self.thresholds[span[2]]:
                accepted[i].append(span)
        return accepted


def apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans``, the first ones first, that overlap neither ``taken`` nor one kept before."""
    starts = sorted((start, end) for start, end, _ in taken)
    kept = []
    for span in spans:
        at = bisect(starts, (span[1],))
        if at == 0 or max(end for _, end in starts[max(0, at - len(KINDS)):at]) <= span[0]:
            kept.append(span)
            insort(starts, span[:2])
    return kept


def train(docs: DataFrame, key: str = "doc_id", text: str = "text") -> Detector:
    """Learn from all documents, with made-up examples put into each.

    A quarter of the documents, by a hash of their key, only sets the thresholds. Without documents,
    made-up examples suffice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            rows = [(seed, found, right) for seed, value in zip(*(batch.column(c).to_pylist() for c in ("seed", "text")))
                    for found, right in examples(value, random.Random(seed))]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
                (pa.int64(), pa.list_(pa.float64()), pa.bool_()))], ["seed", "features", "label"])

    rows = docs.select(F.xxhash64(key).alias("seed"), F.col(text).alias("text")).dropna()
    alone = docs.sparkSession.range(MADE_UP_TEXTS).select(F.col("id").alias("seed"), F.lit("").alias("text"))
    found = rows.unionByName(alone).mapInArrow(run, "seed long, features array<double>, label boolean")
    with stored_tables(docs.sparkSession, "personal-data") as store:
        return Detector(store(found.select("features", "label", (F.col("seed") % 4 == 0).alias("held_out")), "examples"))


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end`` by kind, then start, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (KINDS.index(s[2]), s)))


def personal_data(docs: DataFrame, detector: Detector, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in every row's whole text, with the detector that ``train`` returns.

    Returns the key; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, what the usual patterns find;
    ``base_sha256``, a digest of these spans; and ``spans``, them and those the detector adds, as
    ``kind:start:end`` in code points, the end exclusive. A null or empty text has none. Repeated rows
    stay, other columns are ignored, an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            texts = [value or "" for value in batch.column("text").to_pylist()]
            base = [known_spans(value) for value in texts]
            spans = [known + apart(more, known) for known, more in zip(base, detector.select(texts))]
            counts = [pa.array([sum(span[2] == kind for span in known) for known in base], pa.int64()) for kind in KINDS]
            digests = [hashlib.sha256(written(known).encode()).hexdigest() for known in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *counts, pa.array(digests, pa.string()), pa.array(map(written, spans), pa.string())],
                ["key", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    counts = ", ".join(f"n_{name} long" for name in KINDS)
    return rows.mapInArrow(run, f"key {kind}, {counts}, base_sha256 string, spans string").withColumnRenamed("key", key)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a detector trained on all of them."""
    docs = read_table(spark, data_dir, "documents")
    return personal_data(docs, train(docs))
