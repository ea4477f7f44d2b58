"""The analytics side: databases, the lyrics table, loading by column name, preview and count.

The session catalog takes the place of a warehouse. A table is replaced by dropping and
re-creating it with a fixed schema; staged Parquet files are aligned to that schema by column
name (case-insensitively) and appended, so a rerun rebuilds the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from songline.schemas import CLEAN_RECORD
from songline.session import cut_lineage

LYRICS_TABLE = "lyrics_data"
LYRICS_DATABASE = "music_analysis_db"


def create_database(spark: SparkSession, database: str) -> None:
    """Create a namespace if it is missing; the session's current one stays."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def replace_table(spark: SparkSession, table: str, location: str, schema: StructType = CLEAN_RECORD) -> None:
    """Drop any earlier ``table`` and create it empty at ``location`` with a fixed schema."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(location)
    spark.catalog.createTable(table, path=location, source="parquet", schema=schema)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match ``df``'s columns to ``schema`` by name, ignoring case and order.

    A schema column with no match becomes a typed null; columns not in the schema are dropped.
    """
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def register_stage(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name a Parquet location so it can be read by name; files may differ in their column sets."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING parquet "
              f"OPTIONS (path '{path}', mergeSchema 'true')")
    return spark.table(name)


def stage(spark: SparkSession, path: str, name: str = "processed_stage") -> DataFrame:
    """The staged Parquet files of ``path`` as a named view."""
    return register_stage(spark, name, path)


def bulk_load(spark: SparkSession, staged: DataFrame, table: str) -> None:
    """Append staged rows to ``table``, matching columns by name."""
    schema = spark.table(table).schema
    align_to_schema(staged, schema).write.insertInto(table)


def preview(spark: SparkSession, table: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table."""
    return spark.table(table).limit(n)


def count_rows(spark: SparkSession, table: str) -> DataFrame:
    """One row with the table's row count."""
    return spark.table(table).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def load_table(spark: SparkSession, stage_path: str, location: str, table: str = LYRICS_TABLE,
               database: str = LYRICS_DATABASE, schema: StructType = CLEAN_RECORD) -> DataFrame:
    """Rebuild ``database.table`` at ``location`` from a staged Parquet folder and return the table.

    The stage is resolved before the table is dropped, so a missing stage leaves the old table.
    """
    staged = stage(spark, stage_path)
    create_database(spark, database)
    qualified = f"{database}.{table}"
    replace_table(spark, qualified, location, schema)
    bulk_load(spark, staged, qualified)
    return spark.table(qualified)


def compact(spark: SparkSession, path: str, n_files: int) -> DataFrame:
    """Rewrite a Parquet folder in place as at most ``n_files`` files with the same rows.

    The rows are first checkpointed, so the overwrite never reads the files it replaces.
    """
    rows = cut_lineage(spark.read.parquet(path))
    rows.coalesce(n_files).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
