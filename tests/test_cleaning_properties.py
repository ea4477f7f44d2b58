"""Property checks of the cleaner on generated text against an independent Python version."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from songline.operators.clean import clean_lyrics
from songline.schemas import RAW_ZONE

# Characters that stress each cleaning step (brackets, ASCII and Unicode spaces, accents, quotes, emoji).
ALPHABET = ["[", "]", "a", "Z", "9", "_", "'", " ", "\n", "\r", "\t", "\x0b", "\x0c", "-", ",", ":",
            "\u00e9", "\u2005", "\u205f", "\u00a0", "\u2019", "\u0130", "\U0001f600"]

_TAG = re.compile(r"\[[^\]]*\]")
_DELETE = re.compile(r"[^A-Za-z0-9_'\t\n\x0b\x0c\r ]")
_SPACES = re.compile(r"[\t\n\x0b\x0c\r ]+")


def python_clean(text):
    if text is None or "[" not in text:
        return None
    body = text[text.index("["):][:100_000].lower()
    return _SPACES.sub(" ", _DELETE.sub("", _TAG.sub("", body))).strip(" ")


texts = st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(ALPHABET), max_size=40)),
                 min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=texts)
def test_cleaner_matches_python_and_invariants(spark, batch):
    rows = [("a", "b", None, None, str(i), "u", t, "raw/2025-01-01/x.jsonl", None) for i, t in enumerate(batch)]
    got = {int(r.track_title): r.lyrics for r in clean_lyrics(spark.createDataFrame(rows, RAW_ZONE)).collect()}
    want = {i: python_clean(t) for i, t in enumerate(batch) if python_clean(t) is not None}
    assert got == want
    for text in got.values():
        assert set(text) <= set("abcdefghijklmnopqrstuvwxyz0123456789_' ")
        assert "  " not in text and text == text.strip(" ")
