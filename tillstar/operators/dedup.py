"""Order-aware de-duplication.

Which copy of a repeated key survives is decided by ``load_seq`` (export
order), never by Spark's arbitrary choice in ``dropDuplicates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.keys import ensure_checkpoint_dir

REPEATED_KEYS = 10_000_000  # eight bytes each, so well below a gigabyte when broadcast


def keep_first(df: DataFrame, key: str | list[str], order: str = "load_seq") -> DataFrame:
    """Keep, per key, the row with the smallest ``order``.

    Planned as a group-limited window: each task first keeps its own first
    row per key, so at most one row per key and task crosses the shuffle.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def first_copies(df: DataFrame, key: str, order: str = "load_seq") -> DataFrame:
    """The rows of ``keep_first`` for a table in which most keys occur once.

    A first pass shuffles hashes of the keys only, to find those that occur
    more than once.  Rows with such a hash go through ``keep_first``; all
    others stay in place.  Different keys with one hash are told apart there.
    With more than ``REPEATED_KEYS`` such hashes, all rows do.
    """
    ensure_checkpoint_dir(df.sparkSession)
    hashed = df.withColumn("_hash", F.xxhash64(key))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash").checkpoint()
    if repeated.count() > REPEATED_KEYS:
        return keep_first(df, key, order)
    repeated = F.broadcast(repeated)
    single, several = (hashed.join(repeated, "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return single.unionByName(keep_first(several, key, order))


def lookup_keep_last(df: DataFrame, key: Column, value: str, key_name: str, order: str = "load_seq") -> DataFrame:
    """One ``value`` per ``key``; when several rows share a key the largest ``order`` wins."""
    return (
        df.select(key.alias(key_name), value, order)
        .where(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.max_by(value, order).alias(value))
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct."""
    return df.distinct()


def copies_summary(df: DataFrame, key: str, compared: list[str], order: str = "load_seq") -> DataFrame:
    """Per key exported more than once: copies, first ``order``, and whether the copies disagree.

    Some copy differs from the first exactly when the copies hold more than
    one distinct tuple of ``compared`` values (NULL equal to NULL).  Counting
    distinct tuples is a two-level aggregation, so a hot key is combined
    map-side instead of meeting all its rows in one task.
    """
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(order).alias(f"first_{order}"),
            (F.count_distinct(F.struct(*compared)) > 1).alias("conflicting"),
        )
        .where(F.col("copies") > 1)
    )
