"""Lines of landed JSON Lines files told apart: records, blank lines and broken ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songline.functions.json import parse_body, variant_path
from songline.schemas import RAW_RECORD

# What JSON itself counts as white space.
JSON_SPACE = " \t\n\r"


def read_lines(lines: DataFrame) -> DataFrame:
    """Adds ``parsed``, the line's JSON object or null, and cuts the white space around ``line``."""
    cut = lines.withColumn("line", F.btrim("line", F.lit(JSON_SPACE)))
    return cut.withColumn("parsed", F.when(F.col("line").startswith("{"), parse_body("line")))


def broken_lines(parsed: DataFrame) -> DataFrame:
    """``(source_file, line, landed_at)`` of lines that are neither blank nor exactly one JSON object."""
    return parsed.filter(F.col("parsed").isNull() & (F.col("line") != "")).select("source_file", "line", "landed_at")


def line_records(parsed: DataFrame) -> DataFrame:
    """The raw record of every line that holds one, with ``source_file`` and ``landed_at``.

    Missing fields and values of another type become null; years and titles may be text or numbers.
    """
    value: Column = F.col("parsed")
    fields = [variant_path(value, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in RAW_RECORD.fields]
    return parsed.filter(value.isNotNull()).select(*fields, "source_file", "landed_at")
