"""Reading stored JSON answers with Spark's VARIANT type.

A body counts only if all of it is one JSON value (a cut-off or HTML body gives null, never a partial
result), and ``try_variant_get`` reads a path with a cast that yields null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def parse_body(body) -> Column:
    """VARIANT of a JSON body, or null when the body is null or not valid JSON.

    The parser stops at the end of a value and takes no notice of what follows. So the body is read as
    the first of two elements of a list; text after it would end the list early or add to it. The second
    is a hash of the body, so no body can bring it along. Of an object's repeated keys the last one
    counts. Numbers of over 1,000 digits and over 1,000 levels are too much for the parser.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    c = F.col(body) if isinstance(body, str) else body
    mark = F.xxhash64(c).cast("string")
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), mark, F.lit('"]'))), "$", "array<variant>")
    return F.when((F.size(both) == 2) & (F.try_variant_get(both[1], "$", "string") == mark), both[0])


def variant_path(v: Column, path: str, type_: str) -> Column:
    """Value at a JSON path cast to ``type_``; null when missing or of another shape."""
    return F.try_variant_get(v, path, type_)


def variant_list(v: Column, path: str) -> Column:
    """The list at ``path`` as array<variant>; null unless the value there is a JSON array."""
    return variant_path(v, path, "array<variant>")
