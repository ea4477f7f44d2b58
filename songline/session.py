"""Session helpers: table paths, shared work folders and lineage cuts."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write their zones and state into: the session's ``spark.checkpoint.dir``.

    Only a local session may go without that setting; it then uses a folder under its SQL warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_songline"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/songline/{job}/{uuid.uuid4().hex}"


def zone_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which ``job`` keeps its zones for one data folder; each run replaces them."""
    return f"{shared_root(spark)}/songline/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage.

    Used before overwriting a location the plan reads from, and before reusing a result
    in several actions, so a lost executor never forces a recomputation from old inputs.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that stores a DataFrame as Parquet under a name and reads it back.

    For large intermediate results that are read more than once. The tables lie in a fresh folder
    under the shared root and are deleted at the end, so results that outlive the block must not
    read them any more (see ``cut_lineage``).
    """
    folder = run_folder(spark, job)

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    try:
        yield store
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def epoch_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp column, with or without time zone.

    Wall-clock (NTZ) values are counted as written, so the order never depends on the session's
    time zone.
    """
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")
    return F.unix_micros(F.col(name))
