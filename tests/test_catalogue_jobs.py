"""Credit ranking, section patterns, vocabulary by period and the dashboard tables, against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from songline.operators.clean import clean_lyrics
from songline.operators.credits import credit_network_rank
from songline.operators.tags import section_order_patterns
from songline.plans import jobs
from songline.plans.mart import LYRICS_MART_SQL
from songline.schemas import RAW_ZONE
from tests.compare import differences

LINKS = "artist string, credited string, occurrences long"


def dense_rank(links, damping=0.85):
    weights = Counter()
    for artist, credited, n in links:
        if artist is not None and artist != credited:
            weights[artist, credited] += n
    names = sorted({name for pair in weights for name in pair})
    moves = np.zeros((len(names), len(names)))
    for (a, b), n in weights.items():
        moves[names.index(b), names.index(a)] = n
    moves = np.where(moves.sum(axis=0) > 0, moves / np.maximum(moves.sum(axis=0), 1), 1 / len(names))
    scores = np.linalg.solve(np.eye(len(names)) - damping * moves, np.full(len(names), (1 - damping) / len(names)))
    return {name: (pytest.approx(score, rel=1e-5), len({a for a, b in weights if b == name})) for name, score in zip(names, scores)}


def test_ranks_equal_the_dense_solution(spark, data_root):
    made_up = [("a", "b", 3), ("b", "a", 1), ("b", "c", 2), ("c", "c", 9), (None, "a", 5), ("d", "c", 1), ("a", "b", 1), ("e", "f", 1), ("f", "e", 1)]
    given = [tuple(r) for r in jobs.section_credits(spark, f"{data_root}/sf0.01").collect()]
    for links in (made_up, given):
        ranked = credit_network_rank(spark.createDataFrame(links, LINKS)).collect()
        assert {r.name: (r.score, r.credited_by) for r in ranked} == dense_rank(links)
        assert sum(r.score for r in ranked) == pytest.approx(1)
    assert credit_network_rank(spark.createDataFrame([], LINKS)).count() == 0


def test_patterns_equal_a_plain_count(spark):
    orders = ["vcvcb", "vcvc", "ivcvco", "v", "", "vvv", "cv", "ivbv", "vcvcb", "c"]
    raw = spark.createDataFrame([("a", "b", None, None, str(i), f"u{i}", "[" + "".join(f"[{tag.upper()} {n}: X]\nla\n" for n, tag in enumerate(order))[1:]
                                  if order else "[open", "f", None) for i, order in enumerate(orders)], RAW_ZONE)
    counts = Counter(pattern for order in orders for pattern in {p for n in range(2, 7) for p in combinations(order, n)})
    for share in (0.1, 0.3):
        got = {tuple(r.pattern): (r.tracks, r.share) for r in section_order_patterns(raw, share).collect()}
        assert got == {p: (n, n / 10) for p, n in counts.items() if n >= 10 * share}
    assert section_order_patterns(raw.limit(0)).count() == 0


def test_vocabulary_of_periods_is_close_to_exact_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows, words = Counter(), defaultdict(set)
    for r in clean_lyrics(spark.read.parquet(f"{data_dir}/raw_lyrics.parquet"), extra_columns=("landed_at",)).collect():
        month = r.landed_at.date().replace(day=1)
        rows[month] += 1
        words[month] |= set(r.lyrics.split(" ")) - {""}
    got = {(r.first_month, r.last_month): (r.records, r.distinct_words) for r in jobs.vocabulary_by_period(spark, data_dir).collect()}
    months = sorted(rows)
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), (records, distinct) in got.items():
        own = [m for m in months if a <= m <= b]
        assert records == sum(rows[m] for m in own) and distinct == pytest.approx(len(set().union(*(words[m] for m in own))), rel=0.05)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mart_keeps_its_keys(spark, data_root, scratch, scale):
    data_dir = f"{data_root}/{scale}"
    once = jobs.build_lyrics_mart(spark, data_dir, f"{scratch}/mart")
    assert differences(once.drop("artist_key", "album_key", "track_key"), data_dir, LYRICS_MART_SQL) == []
    rows = sorted(map(tuple, once.collect()), key=str)
    for name, width in (("artist", 1), ("album", 2), ("track", 4)):
        keys = {(r[f"{name}_key"], tuple(r[3:3 + width])) for r in once.collect()}
        assert len(keys) == len({key for key, _ in keys}) == len({own for _, own in keys})
        assert spark.read.parquet(f"{scratch}/mart/{name}s").count() == len(keys)
    assert sorted(map(tuple, jobs.build_lyrics_mart(spark, data_dir, f"{scratch}/mart").collect()), key=str) == rows
