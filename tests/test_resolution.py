"""Typed artist names against plain edit distances to every listed artist."""

from __future__ import annotations

import random

from songline.operators.resolution import resolve_typed_artists


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def mistyped(draw: random.Random, name: str) -> str:
    for _ in range(draw.randrange(4)):
        at = draw.randrange(len(name) + 1)
        name = name[:at] + draw.choice(["", "a", "é", "\U0001F3B5", " "]) + name[at + draw.randrange(2):]
    return draw.choice([name, name.upper(), f" {name}\t"])


def test_equals_plain_distances(spark):
    draw = random.Random(11)
    names = ["", "a", "ab", "b a", "aab", "Ana Bee", "ana  bee", "Ana B", *("".join(draw.choices("ab é", k=draw.randint(1, 24))) for _ in range(80))]
    names += ["long name " * 5 + end for end in ("", "x", "xyz")]
    listed = [(str(i % 70), name) for i, name in enumerate(names)] + [(None, "nobody"), ("9", None), ("0", "ana bee")]
    typed = [mistyped(draw, draw.choice(names)) for _ in range(500)] + ["", "Ana Bee", "q" * 5000]
    got = resolve_typed_artists(spark.createDataFrame([(t, 1) for t in typed], "artist_typed string, asked_at int"),
                                spark.createDataFrame(listed, "artist_id string, artist_name string")).collect()
    plain = lambda name: " ".join(name.lower().split())
    want = set()
    for term in set(typed):
        near = min((edits(plain(name), plain(term)), name, i) for i, name in listed if i and name is not None
                   and (len(term) < 1000 or not name))
        found = (near[2], near[1], near[0]) if near[0] <= 2 else (None, None, None)
        want.add((term, *found, typed.count(term)))
    assert set(map(tuple, got)) == want and len(got) == len(want)
