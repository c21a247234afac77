"""Joins against lookup tables and dimensions.

A lookup side is broadcast only when its row count, measured on the stored
table, is below a limit.  Beyond it the join shuffles both sides on the
key.  A key that carries a large share of the other side (a key account, a
best-selling product) must not end up in one task: adaptive execution splits
such partitions while the join runs.  In sessions without it, hot keys are
searched and split off first, which reads the other side several times: their
few lookup rows are broadcast to wherever those rows are, and the remaining
rows take the ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000
MAX_HOT_KEYS = 10_000

_counts: dict[int, int] = {}


def row_count(df: DataFrame) -> int:
    """Row count of ``df``, remembered per query plan.

    Stored tables are never changed in place (a rebuild writes new files),
    so a plan's count stays valid for the whole application.
    """
    key = df.semanticHash()
    if key not in _counts:
        _counts[key] = df.count()
    return _counts[key]


def sized_broadcast(lookup: DataFrame, rows: int | None = None, limit: int | None = None) -> DataFrame:
    """``broadcast(lookup)`` when its measured row count is within ``limit`` (default ``BROADCAST_ROWS``)."""
    limit = BROADCAST_ROWS if limit is None else limit
    if rows is None:
        rows = row_count(lookup)
    return F.broadcast(lookup) if rows <= limit else lookup


def hot_keys(df: DataFrame, key: str, rows: int, max_keys: int) -> DataFrame:
    """Keys holding more than ``rows / max_keys`` rows of ``df``: at most ``max_keys`` of them.

    One aggregation over the key column, combined map-side before its shuffle.
    """
    threshold = max(1, rows // max_keys)
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > threshold)
        .select(key)
    )


def skew_split_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left", max_keys: int | None = None
) -> DataFrame:
    """Equi-join ``df`` to a one-row-per-key ``lookup`` on ``key`` with hot keys split off.

    The hot-key set and the lookup rows for it have at most ``max_keys``
    rows, so both are broadcast; every other row of ``df`` goes through a
    shuffle join.  Rows with a NULL key match nothing and are not shuffled.
    The result equals ``df.join(lookup, key, how)`` for ``how`` in ``left``
    and ``inner``.
    """
    keyless, df = df.where(F.col(key).isNull()), df.where(F.col(key).isNotNull())
    rows = df.count()
    hot = hot_keys(df, key, rows, MAX_HOT_KEYS if max_keys is None else max_keys)
    hot_b = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    marked = df.join(hot_b, key, "left")
    hot_rows = marked.where(F.col("_hot")).drop("_hot")
    cold_rows = marked.where(F.col("_hot").isNull()).drop("_hot")
    hot_lookup = F.broadcast(lookup.join(F.broadcast(hot), key, "left_semi"))
    joined = hot_rows.join(hot_lookup, key, how).unionByName(cold_rows.join(lookup, key, how))
    return joined.unionByName(keyless, allowMissingColumns=True) if how == "left" else joined


def splits_skew(spark: SparkSession) -> bool:
    """Whether the session splits skewed join partitions by itself."""
    return all(spark.conf.get(f"spark.sql.adaptive.{part}enabled") == "true" for part in ("", "skewJoin."))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "left",
    rows: int | None = None,
    limit: int | None = None,
    skewed: bool = True,
) -> DataFrame:
    """Equi-join ``df`` to a one-row-per-key ``lookup``; a left join never drops or repeats rows of ``df``.

    ``rows`` is the lookup's row count when known (a stored table's count);
    ``limit`` defaults to ``BROADCAST_ROWS``.  Beyond it, hot keys are split
    off unless the session does so itself, ``skewed`` is false or ``df`` is a
    stream, which cannot be counted.
    """
    limit = BROADCAST_ROWS if limit is None else limit
    if rows is None:
        rows = row_count(lookup)
    if rows <= limit:
        return df.join(F.broadcast(lookup), on, how)
    split = skewed and not df.isStreaming and not splits_skew(df.sparkSession)
    return skew_split_join(df, lookup, on, how) if split else df.join(lookup, on, how)


def unmatched(df: DataFrame, lookup: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key has no row in ``lookup``."""
    return df.join(lookup, on, "left_anti")
