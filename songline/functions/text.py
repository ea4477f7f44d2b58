"""Column expressions that normalise lyric text.

Every function maps Columns to a Column and stays inside Spark's native expressions, so a
cleaning projection compiles into one whole-stage-codegen span with no Python in it.

Regexes run on Java's engine without UNICODE_CHARACTER_CLASS, so ``\\w`` is ``[A-Za-z0-9_]``
and ``\\s`` is ASCII white space (space, tab, LF, VT, FF, CR).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from songline.constants import ASCII_DELETE_PATTERN, ASCII_SPACE_RUN, MARKER, MAX_LYRICS_CHARS

# A tag runs from '[' to the nearest ']' (tags do not nest). An unclosed '[' tail is consumed
# once by the second branch and written back through $1, which keeps the scan linear.
SECTION_TAG_PATTERN = r"\[[^\]]*+\]|(\[[^\]]*+\z)"
SECTION_TAG_REPLACEMENT = "$1"

# The Unicode variant: word characters and White_Space in Unicode's sense.
UNICODE_DELETE_PATTERN = r"(?U)([\w\s']++)|[^\w\s']++"
UNICODE_SPACE_RUN = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def marker_position(text, marker: str = MARKER) -> Column:
    """1-based code-point position of the first marker, 0 when absent, null for null text."""
    return F.instr(_col(text), marker)


def has_marker(text, marker: str = MARKER) -> Column:
    """True when the text is not null and contains the marker."""
    return _col(text).isNotNull() & (marker_position(text, marker) > 0)


def strip_preamble(text, max_chars: int = MAX_LYRICS_CHARS, marker: str = MARKER) -> Column:
    """Keep at most ``max_chars`` code points, starting at the first marker itself."""
    return F.substring(_col(text), marker_position(text, marker), F.lit(max_chars))


def lowercase_text(text) -> Column:
    """Lower-case with Unicode rules (JVM, locale independent)."""
    return F.lower(_col(text))


def strip_section_tags(text) -> Column:
    """Delete each '[' ... nearest ']' span, across lines; an unclosed '[' tail stays."""
    return F.regexp_replace(_col(text), SECTION_TAG_PATTERN, SECTION_TAG_REPLACEMENT)


def strip_punctuation(text, unicode: bool = False) -> Column:
    """Delete everything but word characters, white space and the ASCII apostrophe.

    The patterns match the runs to keep too, written back through $1: Java searches a text for the characters
    to delete alone several times slower.
    """
    return F.regexp_replace(_col(text), UNICODE_DELETE_PATTERN if unicode else ASCII_DELETE_PATTERN, "$1")


def collapse_whitespace(text, unicode: bool = False) -> Column:
    """Turn each white-space run, line breaks included, into one space."""
    return F.regexp_replace(_col(text), UNICODE_SPACE_RUN if unicode else ASCII_SPACE_RUN, " ")


def trim_text(text) -> Column:
    """Remove leading and trailing spaces."""
    return F.trim(_col(text))


def strip_whitespace(text) -> Column:
    """Remove white space of any kind, Unicode's included, at both ends."""
    return F.regexp_replace(_col(text), r"(?U)\A\s+|(?<!\s)\s+\z", "")


def tagged_body(text, max_chars: int = MAX_LYRICS_CHARS) -> Column:
    """The text after the cap, lower-casing and tag removal: the part of cleaning before deletion."""
    return strip_section_tags(lowercase_text(strip_preamble(text, max_chars)))


def normalise_body(text, unicode: bool = False) -> Column:
    """The deletion, collapse and trim steps of cleaning, for text that has no tags left."""
    return trim_text(collapse_whitespace(strip_punctuation(text, unicode), unicode))


def normalise_lyrics(text, max_chars: int = MAX_LYRICS_CHARS, unicode: bool = False) -> Column:
    """The full cleaning chain: cap, lower-case, drop tags, delete, collapse, trim."""
    return normalise_body(tagged_body(text, max_chars), unicode)


def normalise_phrase(text) -> Column:
    """Normalise free text like lyric bodies, without the marker and tag steps."""
    return normalise_body(lowercase_text(text))


def words(text) -> Column:
    """Words of cleaned text: split on single spaces; the empty string has none."""
    c = _col(text)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def bigrams(word_array) -> Column:
    """Adjacent word pairs of a word array, each joined by one space."""
    w = _col(word_array)
    n = F.size(w)
    return F.when(n < 2, F.array().cast("array<string>")).otherwise(
        F.zip_with(F.slice(w, 1, n - 1), F.slice(w, 2, n - 1), lambda a, b: F.concat_ws(" ", a, b))
    )


def first_occurrence_flags(sorted_words: str) -> Column:
    """Each word of an already sorted word-array column, flagged 1 at its first occurrence.

    Lets one ``explode`` feed both "rows containing the word" and "total occurrences" without
    a per-row identifier. The argument names a column (not an expression), because lambda
    bodies are evaluated per element and would otherwise recompute the sort.
    """
    s = F.col(sorted_words)
    return F.transform(
        s,
        lambda w, i: F.struct(
            w.alias("word"),
            F.when((i == 0) | (s[i - 1] != w), F.lit(1)).otherwise(F.lit(0)).alias("first"),
        ),
    )


def build_search_key(title, artist) -> Column:
    """Song-search key: title, one space, artist; null when either is null."""
    return F.concat(_col(title), F.lit(" "), _col(artist))
