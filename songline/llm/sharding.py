"""Shards of equal row counts along a Hilbert curve through several metadata columns.

Each column is quantised into ranges of about equal row counts. A Hilbert curve visits the cells
of that grid so that neighbours on the curve are neighbours in every column. The rows are ranked
along the curve and cut into runs, so each shard covers a small range of every column and a filter
on any of them skips most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from songline.session import cut_lineage, read_table

SHARDS = 16
GRID_BITS = 4
# Rows of a grid cell that are ranked together; a fuller cell is ranked in several parts.
PART_ROWS = 100_000
LEAST_PARTS = 16


def curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """Position within a cell, and the next orientation, by orientation and corner.

    An orientation is an entry corner and a direction: ``entry * dimensions + direction``. The
    index of a step is ``orientation * 2**dimensions + corner``.
    """
    corners = 1 << dimensions
    turn = lambda x, by: (x << by % dimensions | x >> (dimensions - by % dimensions)) & (corners - 1)
    gray = lambda x: x ^ x >> 1
    rank = {gray(x): x for x in range(corners)}
    ones = lambda x: (~x & x + 1).bit_length() - 1
    positions, following = [], []
    for entry in range(corners):
        for direction in range(dimensions):
            for corner in range(corners):
                at = rank[turn(corner ^ entry, dimensions - direction - 1)]
                first = gray((at - 1) // 2 * 2) if at else 0
                along = ones(at if at % 2 else at - 1) if at else 0
                positions.append(at)
                following.append((entry ^ turn(first, direction + 1)) * dimensions
                                 + (direction + along + 1) % dimensions)
    return positions, following


def curve_index(coordinates: Column, dimensions: int, bits: int) -> Column:
    """Index on the Hilbert curve of a cell, given as an array of coordinates of ``bits`` bits."""
    positions, following = (F.array(*map(F.lit, table)) for table in curve_steps(dimensions))

    def step(state: Column, bit: Column) -> Column:
        corner = sum((F.call_function("shiftright", state["at"][i], bit).bitwiseAND(1) * (1 << i)
                      for i in range(dimensions)), F.lit(0))
        # Looked up once for both tables.
        return F.transform(F.array(state["turn"] * (1 << dimensions) + corner), lambda at: F.struct(
            state["at"].alias("at"), (state["index"] * (1 << dimensions) + positions[at]).alias("index"),
            following[at].alias("turn")))[0]

    start = F.struct(coordinates.alias("at"), F.lit(0).alias("index"), F.lit(0).alias("turn"))
    return F.aggregate(F.array(*[F.lit(b) for b in reversed(range(bits))]), start, step, lambda s: s["index"])


def string_bounds(docs: DataFrame, column: str, shares: list[float]) -> list[str]:
    """The values of a string column up to which the given shares of its rows reach; none without values.

    Distinct values are counted, sorted in ranges and their counts added up, so whole values count,
    however long a start they share.
    """
    counts = docs.select(F.col(column).alias("value")).dropna().groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ranges = cut_lineage(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()))
    before = ranges.groupBy("range").agg(F.sum("n").alias("n")).select(
        "range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    total = ranges.agg(F.sum("n")).first()[0]
    if not total:
        return []
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    sums = ranges.join(F.broadcast(before), "range").select("value", reached.alias("reached"))
    return list(sums.agg(*[F.min(F.when(F.col("reached") >= share * total, F.col("value"))).alias(f"b{i}")
                           for i, share in enumerate(shares)]).first())


def range_bounds(docs: DataFrame, column: str, shares: list[float]) -> list:
    """Bounds of ranges of about equal row counts; none for a column without values."""
    if isinstance(docs.schema[column].dataType, StringType):
        return string_bounds(docs, column, shares)
    return docs.agg(F.percentile_approx(column, shares)).first()[0] or []


def range_number(value: Column, bounds: list) -> Column:
    """How many of the bounds a value exceeds; 0 for null. The value is computed once."""
    start = F.struct(value.alias("value"), F.lit(0).alias("passed"))
    passed = lambda s, bound: s["passed"] + F.coalesce((s["value"] > bound).cast("int"), F.lit(0))
    return F.aggregate(F.array(*map(F.lit, bounds)), start,
                       lambda s, bound: F.struct(s["value"].alias("value"), passed(s, bound).alias("passed")),
                       lambda s: s["passed"])


def curve_cells(docs: DataFrame, dimensions: list[str], bits: int = GRID_BITS) -> Column:
    """Index on the curve of each row's cell; nulls and values in the lowest range share a coordinate."""
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = [range_bounds(docs, c, shares) for c in dimensions]
    coordinates = [range_number(F.col(c), found) if found else F.lit(0) for c, found in zip(dimensions, bounds)]
    return curve_index(F.array(*coordinates), len(dimensions), bits)


def hilbert_shards(docs: DataFrame, dimensions: list[str], keep: dict[str, Column], key: str = "doc_id",
                   shards: int = SHARDS, bits: int = GRID_BITS) -> DataFrame:
    """``(key, *keep, shard, slot)``: every row's shard and its place in it, counted from 0.

    Shards are runs of the curve whose row counts differ by one at most. ``dimensions`` are two or
    more number, time or string columns; ``keep`` names expressions to carry along. Rows with equal
    or null metadata share a cell, where the order is by a hash of the key, so no cell has to be
    ranked in one task. Repeated rows each get a slot. An empty table gives an empty result.
    """
    total = docs.count()
    parts = max(LEAST_PARTS, total // PART_ROWS)
    placed = docs.select(F.col(key), *[c.alias(name) for name, c in keep.items()],
                         curve_cells(docs, dimensions, bits).alias("_cell"),
                         F.pmod(F.xxhash64(key), F.lit(parts)).alias("_part"))
    filled = cut_lineage(placed.groupBy("_cell", "_part").agg(F.count(F.lit(1)).alias("_rows")))
    cells = (filled.groupBy("_cell").agg(F.sum("_rows").alias("_rows"))
                   .select("_cell", (F.sum("_rows").over(Window.orderBy("_cell")) - F.col("_rows")).alias("_before")))
    parts_before = F.sum("_rows").over(Window.partitionBy("_cell").orderBy("_part")) - F.col("_rows")
    starts = (filled.select("_cell", "_part", parts_before.alias("_within")).join(cells, "_cell")
                    .select("_cell", "_part", (F.col("_before") + F.col("_within")).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_cell", "_part").orderBy(key, *keep)) - 1
    ranked = (placed.withColumn("_within", within).join(starts, ["_cell", "_part"])
                    .withColumn("_rank", F.col("_start") + F.col("_within")))
    shard = F.expr(f"_rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int"))
                  .select(key, *keep, "shard", (F.col("_rank") - first).alias("slot")))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write whole rows as Parquet, a folder per shard, each in the order of its slots.

    Rows with one key take the places of that key in any order, each once. Folders are named ``shard=0``
    and so on; if the documents have a column ``shard``, underscores are added to the folders' name.
    """
    folder = "shard"
    while folder in docs.columns:
        folder += "_"
    turn = lambda *order: F.row_number().over(Window.partitionBy(key).orderBy(*order)).alias("turn")
    rows = docs.select(F.col(key).alias("key"), turn(key), F.struct(*docs.columns).alias("row"))
    places = placed.select(F.col(key).alias("key"), turn("shard", "slot"), F.col("shard").alias("place"), "slot")
    joined = rows.join(places.withColumnRenamed("key", "own"), F.col("key").eqNullSafe(F.col("own")) & (rows["turn"] == places["turn"]))
    (joined.repartitionByRange("place", "slot").sortWithinPartitions("place", "slot").select("row.*", F.col("place").alias(folder))
           .write.partitionBy(folder).parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document by its source, language and length, with its size and checksum.

    ``law`` says what is equal between shards: their row counts. ``grown_shard`` is for placements
    that a further shard would leave in place, which runs of a curve don't promise, so it is null.
    """
    text = F.coalesce("text", F.lit(""))
    placed = hilbert_shards(read_table(spark, data_dir, "documents"), ["source", "lang", "n_chars"],
                            {"size": (F.octet_length(text) + 1).cast("long"),
                             "text_crc32": F.crc32(F.encode(text, "utf-8"))})
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
