"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from songline.llm.periodic_runs import periodic_runs, run_digests, runs_of


def plain_runs(words, min_words=6, min_periods=4):
    """Every stretch that a period explains as far as possible, if no smaller period does."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            at = start
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            stretch = words[start:at + period]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if len(stretch) >= max(min_words, min_periods * period) and not smaller:
                found.append((start, len(stretch), period))
            start = at + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_words, min_periods", [(6, 4), (1, 3), (12, 5)])
def test_runs_equal_plain_search(min_words, min_periods):
    draw = random.Random(7)
    for _ in range(600):
        words = draw.choices(range(draw.choice([1, 2, 3, 6])), k=draw.randrange(70))
        if len(words) > 8 and draw.random() < 0.5:
            a = draw.randrange(len(words))
            p = draw.randint(1, max(1, (len(words) - a) // 4))
            words = [words[i if i < a else a + (i - a) % p] for i in range(len(words))]
        got = runs_of(np.array(words, np.int64), min_words, min_periods)
        assert [tuple(run) for run in got.tolist()] == plain_runs(words, min_words, min_periods), words


def test_runs_of_texts(spark, documents, odd_rows):
    again = " ".join(["so it goes"] * 4)
    rows = odd_rows + [(10, f"well\t{again} \n so on"), (11, again), (12, again), (13, "la " * 100_000), (14, "no no no no no")]
    got = {r.doc_id: r for r in periodic_runs(documents(rows)).collect()}
    as_pairs = {i: [tuple(run) for run in r.runs] for i, r in got.items()}
    assert as_pairs == {1: [], 2: [], 3: [], 4: [(0, 40_000, 977)], 5: [], 6: [], 7: [], 8: [], 10: [(1, 13, 3)],
                        11: [(0, 12, 3)], 12: [(0, 12, 3)], 13: [(0, 100_000, 1)], 14: []}
    assert (got[1].collapsed, got[3].collapsed, got[7].collapsed) == ("", "", "x" * 50_000)
    assert (got[10].collapsed, got[13].collapsed, got[14].collapsed) == ("well so it goes on", "la", "no no no no no")
    assert periodic_runs(documents(rows)).filter("doc_id = 6").count() == 2
    assert periodic_runs(documents([]).limit(0)).count() == 0


def test_digests(documents):
    text = "a b a b a b a b x c c c c c c c c y"
    row, empty = run_digests(periodic_runs(documents([(1, text), (2, None)]))).orderBy("doc_id").collect()
    sha = lambda written: hashlib.sha256(written.encode()).hexdigest()
    assert tuple(row) == (1, 2, 9, 8, 1, 8000, sha("0,8,2\n9,8,1\n"), sha("a b x c y"))
    assert tuple(empty) == (2, 0, None, None, None, None, sha(""), sha(""))
