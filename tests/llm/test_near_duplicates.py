"""SimHash groups and vector links equal those of a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from songline.llm import simhash, vector_join
from songline.llm.forest import Forest


def groups(near: np.ndarray, ids: np.ndarray) -> dict:
    """Smallest id reachable from each row by the links of a matrix."""
    label = ids.copy()
    while True:
        new = np.array([min([own, *label[row]]) for own, row in zip(label, near)])
        if (new == label).all():
            return dict(zip(ids.tolist(), label.tolist()))
        label = new


def test_forest_keeps_groups_connected():
    forest = Forest(6)
    forest.link(0, np.array([0, 1, 2]))
    forest.link(1, np.array([0, 2]))
    forest.link(4, np.array([5]))
    forest.link(5, np.array([2]))
    assert len(set(forest.group)) == 2 and len(forest.links) == 4


def test_every_value_has_one_home_anchor():
    ways = simhash.ways_to_anchors(simhash.CODE_RADIUS)
    values = np.random.default_rng(0).integers(0, 1 << 23, 1000)
    rows, words = simhash.code_words(values, ways)
    assert rows.tolist() == list(range(1000)) and (simhash.syndromes(words) == 0).all()
    assert (np.bitwise_count(words ^ values) <= 3).all()


def test_fingerprint_by_hand():
    import xxhash
    text = "A b\tC\x0bd É"
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in ("a b c", "b c d", "c d É")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("One  two") == xxhash.xxh64_intdigest(b"one two", 42) and simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("block, homes", [(32_768, 256), (60, 100)])
def test_links_equal_all_pairs(spark, monkeypatch, block, homes):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    monkeypatch.setattr(simhash, "CELL_HOMES", homes)
    draw = random.Random(5)
    values = {0, 2**64 - 1}
    for _ in range(25):
        base = draw.getrandbits(64)
        values |= {base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for _ in range(30)}
    unsigned = np.array(sorted(values), np.uint64)
    signed, near = unsigned.view(np.int64), np.bitwise_count(unsigned[:, None] ^ unsigned) <= 2
    distinct = spark.createDataFrame([(int(v),) for v in signed], "fingerprint long")
    links = simhash.fingerprint_links(distinct, 2).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= 2 for r in links)
    found = np.eye(len(signed), dtype=bool)
    place = {int(v): i for i, v in enumerate(signed)}
    for r in links:
        found[place[r.a], place[r.b]] = found[place[r.b], place[r.a]] = True
    assert groups(found, signed) == groups(near, signed)


def test_near_duplicate_texts(documents, odd_rows):
    words = [f"word{i}" for i in range(400)]
    changed = [*words[:-1], "last"]
    rows = odd_rows + [(20, " ".join(words)), (21, " ".join(words).upper()), (30, " ".join(changed)), (40, "something else here now")]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(rows)).collect()}
    ids = np.array(sorted(found))
    prints = np.array([simhash.fingerprint(dict(rows)[i]) for i in ids], np.uint64)
    expected = groups(np.bitwise_count(prints[:, None] ^ prints) <= 2, ids)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert expected[21] == 20 and found[3].component_id == 1 and found[40].component_id == 40
    assert simhash.near_duplicates(documents([])).count() == 0


@pytest.mark.parametrize("interval, leaf", [(4096, 256), (40, 8)])
def test_vector_links_equal_all_pairs(spark, monkeypatch, interval, leaf):
    monkeypatch.setattr(vector_join, "INTERVAL_ROWS", interval)
    monkeypatch.setattr(vector_join, "LEAF_ROWS", leaf)
    monkeypatch.setattr(vector_join, "FANOUT", 2)
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 12))
    good = np.concatenate([c + draw.normal(size=(12, 12)) * s for c, s in zip(centres, draw.uniform(0, 0.4, 30))])
    good = np.concatenate([good, good[:5], good[:5] * 3]).astype(np.float32)
    rows = [v.tolist() for v in good] + [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [float("inf")] * 12,
                                         good[0][:6].tolist()]
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, node string")
    found = {r.vec_id: r for r in vector_join.near_duplicate_vectors(df.repartition(3)).collect()}
    unit = good.astype(float) / np.linalg.norm(good.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert [found[i].n_links for i in range(len(good))] == near.sum(axis=1).tolist()
    assert {i: found[i].component_id for i in range(len(good))} == groups(near, np.arange(len(good)))
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(len(good), len(rows)))


def test_no_vectors(spark):
    for rows in ([], [(1, None)], [(1, [1.0])]):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        assert [tuple(r) for r in vector_join.near_duplicate_vectors(df).collect()] == [(i, 0, i) for i, _ in rows]
