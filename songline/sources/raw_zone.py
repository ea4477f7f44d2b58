"""The raw zone: landed JSON Lines records, schema discovery and catalog registration."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from songline.schemas import RAW_RECORD
from songline.sources.warehouse import create_database

# Timestamps are written with microseconds (Spark's JSON default keeps milliseconds).
JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# On a local or mounted disk Hadoop starts a process for every file and folder it creates, and keeps a checksum
# file beside each file; a zone of many small files is landed without those. Other file systems ignore this.
SMALL_FILE_OPTIONS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

# Fields that older files lack.
YEAR_FIELDS = ("album_recorded_year", "album_release_year")

# Rows per landed JSON Lines file before a source file is split over several writers.
ROWS_PER_LANDED_FILE = 100_000

# Reference SQL (DuckDB): reading the landed zone gives back the raw records.
READ_RAW_ZONE_SQL = """
SELECT artist, album, album_recorded_year, album_release_year, track_title, genius_url, lyrics FROM raw_lyrics
"""
LAND_RAW_RECORDS_SQL = """
SELECT artist, album, album_recorded_year, album_release_year, track_title, genius_url, lyrics,
       source_file, landed_at
FROM raw_lyrics
"""


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks per core; Spark's default is a task for each folder, up to 10,000."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_raw_zone(spark: SparkSession, path: str, schema: StructType = RAW_RECORD) -> DataFrame:
    """Read every JSON Lines file below ``path`` with a fixed schema.

    Five-field and seven-field files read alike: a missing field is null. The fixed schema
    avoids an inference pass and keeps numeric-looking titles as strings.
    """
    with few_listing_tasks(spark):
        return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)


def write_jsonl(df: DataFrame, path: str, keep_nulls: bool = True) -> int:
    """Write ``df`` as UTF-8 JSON Lines into ``path``, replacing what was there.

    Non-ASCII text is written as itself. Zero rows leave an existing folder untouched and write
    nothing. Returns the number of records written, counted during the write.
    """
    if df.isEmpty():
        return 0
    written = Observation("jsonl_write")
    (df.observe(written, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite")
       .options(**JSON_WRITE_OPTIONS)
       .option("ignoreNullFields", "false" if keep_nulls else "true")
       .json(path))
    return int(written.get["rows"])


def landing_folders(source_file) -> tuple:
    """Day folder and file name of a landed file path such as ``raw/DAY/NAME.jsonl``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    parts = F.split(c, "/")
    day = F.when(F.size(parts) >= 2, F.element_at(parts, -2)).otherwise(F.lit(""))
    return day.alias("day"), F.element_at(parts, -1).alias("file")


def land_by_source_file(raw: DataFrame, root: str, record_schema: StructType = RAW_RECORD,
                        rows_per_file: int = ROWS_PER_LANDED_FILE) -> int:
    """Land raw records as JSON Lines below ``root/day=DAY/file=NAME`` for each ``source_file``.

    Every line holds all fields of the schema, nulls included; only in a file without any album year
    both year fields are left out. Rows are counted per source file first (a small aggregate); each
    file's rows are then dealt by hash to ``ceil(rows / rows_per_file)`` writers. A normal file gets
    one writer and one JSON Lines file; one with a large share of all rows is split over many
    writers instead of landing on one task. Writers take neighbouring files, so a day's folder is made by
    one or two tasks and moved into place as a whole. Zero rows write nothing.
    """
    if raw.isEmpty():
        return 0
    day, file_ = landing_folders("source_file")
    fields = [f.name for f in record_schema.fields]
    years = [name for name in fields if name in YEAR_FIELDS]
    per_file = raw.groupBy(F.col("source_file").alias("_file")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(F.coalesce(*years, F.lit(None))).alias("_dated"))
    as_line = lambda names: F.to_json(F.struct(*names), {**JSON_WRITE_OPTIONS, "ignoreNullFields": "false"})
    undated = [name for name in fields if name not in years]
    out = (raw.select("source_file", *fields, day, file_)
              .join(per_file, F.col("source_file").eqNullSafe(F.col("_file")))
              .withColumn("_writer", F.pmod(F.xxhash64(*fields), F.ceil(F.col("_rows") / F.lit(rows_per_file))))
              .repartitionByRange("day", "source_file", "_writer")
              .select(F.when(F.col("_dated") > 0, as_line(fields)).otherwise(as_line(undated)).alias("value"), "day", "file"))
    written = Observation("landing")
    (out.observe(written, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite").options(**SMALL_FILE_OPTIONS).partitionBy("day", "file").text(root))
    return int(written.get["rows"])


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Discover one schema over every JSON Lines file below ``path``.

    The lines are read as text, since discovery from the files themselves lists each of them once more on its own.
    They are handed on as a Java data set: PySpark's reader takes only an RDD, which sends every line through Python.
    """
    with few_listing_tasks(spark):
        lines = spark.read.option("recursiveFileLookup", "true").text(path)
    texts = getattr(lines._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return StructType.fromJson(json.loads(spark._jsparkSession.read().json(texts).schema().json()))


def schema_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """The columns of a schema as rows ``(column_name, data_type)`` with Spark's simple type names."""
    rows = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string")


def register_table(spark: SparkSession, table: str, path: str, schema: StructType) -> DataFrame:
    """Publish a raw-zone folder as the catalog table ``database.table`` over its JSON Lines files."""
    create_database(spark, table.split(".")[0])
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    with few_listing_tasks(spark):
        return spark.catalog.createTable(table, path=path, source="json", schema=schema,
                                         recursiveFileLookup="true")
