"""Small made-up documents with odd rows, for every operator over documents."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, removed int, position int"


@pytest.fixture()
def documents(spark):
    """Builds documents from ``(doc_id, text)`` pairs; further columns have names that operators use inside."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t), "k", 1, None) for i, t in rows],
                                     SCHEMA).repartition(3)

    return build


@pytest.fixture()
def odd_rows():
    """Null, empty, blank, very long and non-ASCII texts, and a row that is there twice."""
    long = " ".join(f"w{i % 977}" for i in range(40_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, long), (5, "Ünï cödé \U0001F600 İ K ſ 'll"), (6, "same"), (6, "same"),
            (7, "x" * 50_000), (8, "\x00 \x1c null byte")]
