"""Personal data: the usual patterns as plainly written, and the detector on examples that it hasn't seen.

All addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time

import numpy as np
import pytest

from songline.llm import personal_data as module
from songline.llm.boosting import BoostedTrees
from songline.llm.personal_data import (KINDS, apart, document_personal_data, known_spans, made_up, personal_data, proposals, train,
                                        written)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plainly(text):
    """The patterns written out, with every condition checked on its own."""
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else False,
                    "card": 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((*m.span(), kind))
    return found


def test_usual_patterns_equal_plain_ones():
    draw = random.Random(5)
    pieces = ["a", "b.c", "@", "@", ".", "-", "+", "+4", " ", "(", ")", "1", "25", "255", "256", "0007", "4539578763621486", "12345678",
              "é", "٣", "_", "%", "192.168.0.1", "x@y.z", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        assert known_spans(text) == plainly(text), text


@pytest.mark.parametrize("piece", ["x", "1", "1.", "1 ", "(", "+1 ", "a@", "a@b", ". ", "[at]", "a at ", "@ "])
def test_long_texts_take_no_time(piece):
    text = piece * (300_000 // len(piece))
    start = time.process_time()
    known_spans(text)
    proposals(text)
    assert time.process_time() - start < 5


def test_trees_learn_an_interaction():
    draw = np.random.default_rng(0)
    rows = draw.normal(size=(4000, 5))
    labels = (rows[:, 1] > 0) ^ (rows[:, 3] > 0.5)
    trees = BoostedTrees().fit(rows[:3000], labels[:3000])
    assert ((trees.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


@pytest.fixture(scope="module")
def detector(spark):
    words = "the order of number page and call to from with at server mail".split()
    draw = random.Random(1)
    texts = [(i, " ".join(draw.choices(words, k=60))) for i in range(300)]
    return train(spark.createDataFrame(texts, "doc_id long, text string"))


def test_every_document_takes_part_in_training(spark, monkeypatch):
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('order number ', id) AS text", "xxhash64(id) AS seed")
    monkeypatch.setattr(module, "Detector", lambda found: found.count())
    texts = [(row.text, row.seed) for row in docs.collect()] + [("", seed) for seed in range(module.MADE_UP_TEXTS)]
    assert train(docs) == sum(len(list(module.examples(text, random.Random(seed)))) for text, seed in texts)


def test_unseen_examples(detector):
    draw = random.Random("unseen")
    found, wanted, right, wrong = 0, 0, 0, 0
    for _ in range(3000):
        cue, own, kind = made_up(draw)
        text = f"so they said {cue}{own} and left"
        spans = apart(detector.select([text])[0], known_spans(text))
        at = text.index(own, len("so they said " + cue))
        wanted += kind is not None
        found += (at, at + len(own), kind) in spans
        right += kind is not None and bool(spans)
        wrong += kind is None and bool(spans)
    assert found > 0.9 * wanted and wrong < 0.02 * right


def test_rows(spark, documents, odd_rows, detector):
    text = "Ünï: mail jo.doe@example.org or jo (at) example (dot) org, card 4539 5787 6362 1486, from 10.0.0.255 or 10.0.0.256, +49 (30) 123-4567"
    got = {r.doc_id: r for r in personal_data(documents([*odd_rows, (10, text)]), detector).collect()}
    place = lambda kind, own: f"{kind}:{text.index(own)}:{text.index(own) + len(own)}"
    email, *others = map(place, KINDS, ("jo.doe@example.org", "10.0.0.255", "4539 5787 6362 1486", "+49 (30) 123-4567"))
    base = ",".join([email, *others])
    row = got[10]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert written(known_spans(text)) == base and row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
    assert row.spans == ",".join([email, place("email", "jo (at) example (dot) org"), *others])
    assert {(r.spans, r.base_sha256) for i, r in got.items() if i != 10} == {("", hashlib.sha256(b"").hexdigest())}
    assert personal_data(documents(odd_rows), detector).count() == len(odd_rows)
    assert personal_data(documents([]).limit(0), detector).count() == 0


def test_job_without_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert document_personal_data(spark, scratch).columns == ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
