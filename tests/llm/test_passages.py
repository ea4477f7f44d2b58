"""Benchmark phrases and repeated lines equal those of plain searches."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from songline.llm.decontamination import contamination
from songline.llm.repeated_lines import remove_repeated_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def searched(docs, items, length=10):
    """Per document: words, words inside phrases, and items found, by trying every phrase everywhere."""
    sought = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - length + 1)) if w else ():
            sought.setdefault(tuple(w[i:i + length]), set()).add(str(item))
    result = {}
    for key, text in docs:
        w, hit, found = words(text), set(), set()
        for phrase, ids in sought.items():
            for i in range(len(w) - len(phrase) + 1):
                if tuple(w[i:i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    found |= ids
        result[key] = (len(w), len(hit), sorted(found))
    return result


def test_phrases_equal_a_plain_search(spark, documents, odd_rows):
    draw = random.Random(1)
    common = ["the", "of", "É", "é", "a1"]
    text = lambda n: " ".join(draw.choice(common) if draw.random() < 0.7 else f"w{draw.randint(0, 60)}" for _ in range(n))
    items = [(1, text(25)), (2, text(12)), (2, text(11)), (3, "The of THE."), (4, "same"), (5, None), (6, ""), (7, "..."),
             (8, "the " * 12), (None, text(14)), (10, text(25)), (11, "absent words entirely here")]
    docs = [(i, text(60)) for i in range(20, 50)]
    docs += [(60 + i, f"{text(9)}, {t.upper()}-{text(7)}") for i, (_, t) in enumerate(items) if t]
    docs += [(r, t) for r, t in odd_rows if r != 4]
    found = contamination(documents(docs), spark.createDataFrame(items, "item_id long, text string"))
    expected = searched(docs, [(i, t) for i, t in items if i is not None] + [(None, t) for i, t in items if i is None])
    result = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert result == {k: (n, hit, [i for i in ids if i != "None"]) for k, (n, hit, ids) in expected.items()}
    assert sum(hit > 0 for _, hit, _ in result.values()) > 10


def test_words_near_each_other_in_any_order(spark, documents):
    items = spark.createDataFrame([(1, "alpha beta gamma " + "the " * 9)], "item_id long, text string")
    far = " ".join(["the"] * 60)
    docs = documents([(1, "gamma the beta the alpha"), (2, f"alpha {far} beta gamma"), (3, "alpha beta the")])
    assert {r.doc_id: r.n_near for r in contamination(docs, items).collect()} == {1: 1, 2: 0, 3: 0}


def test_no_items_or_documents(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in contamination(documents([(1, "a b")]), none).collect()] == [(2, 0, [])]
    assert contamination(documents([]), none).count() == 0


def repeated(docs, least):
    """Each text without the lines of any run with enough words that stood before, by trying every run.

    In its own document, the run must have ended before it begins again.
    """
    seen, result = set(), {}
    for key, text in sorted(set((k, t) for k, t in docs if t is not None)):
        lines = [(i, line, sum(map(bool, line.split(" ")))) for i, line in enumerate(text.split("\n"))]
        lines = [line for line in lines if line[2]]
        gone, own = set(), {}
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(line for _, line, _ in lines[a:b + 1])
                if sum(n for *_, n in lines[a:b + 1]) >= least:
                    if run in seen or own.setdefault(run, b) < a:
                        gone |= set(range(lines[a][0], lines[b][0] + 1))
        seen |= set(own)
        for (a, *_), (b, *_) in zip(lines, lines[1:]):
            if a in gone and b in gone:
                gone |= set(range(a, b))
        result[key] = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return result


def test_repeated_runs_equal_a_plain_search(documents, odd_rows):
    draw = random.Random(4)
    pool = [" ".join(f"w{draw.randint(0, 99)}" for _ in range(draw.choice([1, 2, 3, 8]))) for _ in range(12)] + ["", " "]
    docs = [(i, "\n".join(draw.choices(pool, k=draw.randint(1, 14)))) for i in range(10, 60)]
    docs += [(i, "\n".join(draw.choices(pool[:3], k=20))) for i in range(60, 66)]
    docs += [(70, docs[0][1]), *odd_rows]
    result = remove_repeated_runs(documents(docs), min_words=8).select("row.*", "removed")
    assert result.columns.count("removed") == 2  # the documents' own column and the runs
    found = result.toDF(*result.columns[:-1], "runs").collect()
    expected = repeated(docs, 8)
    assert len(found) == len(docs)
    for row in found:
        assert row.text == expected.get(row.doc_id)
    assert sum(bool(row.runs) for row in found) > 10


def test_passage_of_several_lines_goes_from_all_later_documents(documents):
    line = lambda k, n: " ".join(f"{k}{i}" for i in range(n))
    passage = "\n".join([line("a", 30), line("b", 25), line("c", 4)])
    docs = documents([(i, f"{line(f'x{i}y', 9)}\n{passage}\nend{i}") for i in range(5)] + [(9, line("a", 30))])
    texts = {r.doc_id: r.text for r in remove_repeated_runs(docs).select("row.doc_id", "row.text").collect()}
    assert passage in texts[0] and all(texts[i] == f"{line(f'x{i}y', 9)}\nend{i}" for i in range(1, 5))
    assert texts[9] == line("a", 30)
    assert remove_repeated_runs(docs.filter(F.lit(False))).count() == 0


def test_first_copy_stays_whole_where_a_text_repeats_itself(documents):
    line = " ".join(f"w{i}" for i in range(10))
    row = remove_repeated_runs(documents([(1, "\n".join([line] * 10))])).first()
    assert row.row.text == "\n".join([line] * 5) and [tuple(run) for run in row.removed] == [(5, 9)]
