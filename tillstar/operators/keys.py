"""Global ordering operators that never funnel a table through one task.

A window with ``orderBy`` and no ``partitionBy`` runs in a single partition.
These operators give the same answers (dense row numbers, exact tiles,
running maxima over a global order) by splitting the order into ranges,
counting or summarising each range, and carrying a small per-range offset
(one row per range, so its size is bounded by the range count) to every row.
"""

from __future__ import annotations

import math
import tempfile

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1

ROWS_PER_RANGE = 2_000_000
MIN_ROWS_PER_RANGE = 50_000
MAX_RANGES = 20_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session: ``spark.checkpoint.dir`` when set.

    Only a local session without that setting gets a fresh temporary folder;
    on a cluster the setting must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tillstar-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def range_count(rows: int, parallelism: int = 1) -> int:
    """Number of ranges for a table of ``rows`` rows.

    At most ``ROWS_PER_RANGE`` rows per range; a table large enough is also
    spread over at least ``parallelism`` ranges (each of at least
    ``MIN_ROWS_PER_RANGE`` rows), so the numbered table is written, and later
    scanned, in parallel.
    """
    by_size = math.ceil(rows / ROWS_PER_RANGE)
    by_cores = min(parallelism, rows // MIN_ROWS_PER_RANGE)
    return max(1, min(MAX_RANGES, max(by_size, by_cores)))


def range_splits(df: DataFrame, column: str, ranges: int) -> list[float]:
    """Approximate quantile boundaries of a numeric column, ready for ``Bucketizer``."""
    if ranges <= 1:
        return [-math.inf, math.inf]
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.approxQuantile(column, probs, 1.0 / (4 * ranges))
    inner = sorted({float(b) for b in bounds if b is not None})
    return [-math.inf, *inner, math.inf]


def with_range(df: DataFrame, column: str, splits: list[float], out: str = "_range") -> DataFrame:
    """Attach the ordered range index of ``column`` (NULL keys go to range 0)."""
    if len(splits) <= 2:
        return df.withColumn(out, F.lit(0))
    tmp = f"{out}_value"
    staged = df.withColumn(tmp, F.coalesce(F.col(column).cast("double"), F.lit(-math.inf)))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out, handleInvalid="keep").transform(staged)
    return bucketed.drop(tmp).withColumn(out, F.col(out).cast("int"))


def _offsets(counts: DataFrame, part: str, n: str) -> DataFrame:
    """Rows before each range: a running sum over a frame of at most ``MAX_RANGES`` rows."""
    w = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(part, F.coalesce(F.sum(n).over(w), F.lit(0)).alias("_offset"))


def dense_keys(
    df: DataFrame,
    order_column: str,
    key_name: str,
    rows: int | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Number the rows 1..n in ascending ``order_column`` (a unique numeric key).

    The numbering depends only on the set of key values.  ``key_source`` is a
    cheap-to-scan frame holding the same keys (a stored table); it serves the
    quantile and counting passes so ``df`` itself is computed once.
    """
    source = key_source if key_source is not None else df
    if rows is None:
        rows = source.count()
    ranges = range_count(rows, df.sparkSession.sparkContext.defaultParallelism)
    splits = range_splits(source.select(order_column), order_column, ranges)
    counts = with_range(source.select(order_column), order_column, splits).groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n")
    )
    offsets = _offsets(counts, "_range", "_n")
    ranged = with_range(df, order_column, splits)
    within = Window.partitionBy("_range").orderBy(F.col(order_column).asc_nulls_first())
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(key_name, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_range", "_offset")
    )


def global_positions(df: DataFrame, order: list[Column | str], pos_name: str = "_pos") -> DataFrame:
    """Position 1..n of every row in a global sort order of any columns.

    The sort is range-partitioned by Spark and saved with ``checkpoint`` so
    the per-partition counts and the rows come from the same materialised
    partitions; each row's position is the rows of earlier partitions plus
    its place within its own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = df.columns
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_mid", _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, "_part", "_n")
    return ordered.join(F.broadcast(offsets), part == F.col("_part")).select(
        *cols, (F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("bigint").alias(pos_name)
    )


def tile_of_position(pos: Column, n: Column, tiles: int) -> Column:
    """Tile 1..tiles of position ``pos`` among ``n`` rows, as SQL's NTILE assigns it.

    Tiles are consecutive, their sizes differ by at most one and the earlier
    tiles take the remainder.
    """
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(pos - 1 - big, q)) + 1
    ).cast("int")


def exact_ntile(df: DataFrame, order: list[Column | str], tiles: int, tile_name: str) -> DataFrame:
    """Add an exact NTILE(tiles) over a global order without a single-partition window."""
    positioned = global_positions(df, order, "_pos")
    total = F.lit(positioned.count())
    return positioned.withColumn(tile_name, tile_of_position(F.col("_pos"), total, tiles)).drop("_pos")


def running_max_before(
    df: DataFrame, order_column: str, value_column: str, out: str, rows: int | None = None
) -> DataFrame:
    """Largest ``value_column`` over all rows with a smaller ``order_column`` (NULL when none).

    ``order_column`` must be unique.  Each range's own maximum is computed,
    the maxima of earlier ranges are combined over a frame of at most
    ``MAX_RANGES`` rows, and the rest is a window within one range.
    """
    if rows is None:
        rows = df.count()
    splits = range_splits(df.select(order_column), order_column, range_count(rows))
    ranged = with_range(df, order_column, splits)
    per_range = ranged.groupBy("_range").agg(F.max(value_column).alias("_range_max"))
    w = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select("_range", F.max("_range_max").over(w).alias("_carry"))
    within = (
        Window.partitionBy("_range").orderBy(order_column).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranged.join(F.broadcast(carried), "_range")
        .withColumn(out, F.greatest(F.col("_carry"), F.max(value_column).over(within)))
        .drop("_range", "_carry")
    )

