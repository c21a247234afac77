"""Key, reference and required-field checks.

Parquet has no constraints, so each rule is a job that returns its
violations; the pipeline runs them on a freshly written layer and refuses
to make it current when any is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class LayerCheckError(RuntimeError):
    """A layer broke one of its rules; the layer was not replaced."""


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row per key value that is NULL or appears more than once.

    Aggregates the key column alone, with map-side partial counts.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col(key).isNull() | (F.col("occurrences") > 1))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.col(key).cast("string").alias("key_value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )
    )


def dense_key_stats(dim: DataFrame, key: str) -> tuple[int, int, int]:
    """(rows, min key, max key) of a dimension, in one aggregation."""
    row = dim.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
    return int(row[0]), row[1], row[2]


def missing_references(fact: DataFrame, fk: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Fact rows whose non-NULL ``fk`` has no row in ``dim``.

    When the dimension's keys are exactly 1..n (unique, as its own key check
    proves) membership is a range test on the fact and needs no join;
    otherwise it is an anti-join on the key.
    """
    rows, lo, hi = dense_key_stats(dim, dim_key)
    distinct = dim.select(dim_key).distinct().count() if rows else 0
    present = fact.where(F.col(fk).isNotNull())
    if rows == 0:
        missing = present
    elif lo == 1 and hi == rows and distinct == rows:
        missing = present.where((F.col(fk) < 1) | (F.col(fk) > rows))
    else:
        missing = present.join(dim.select(F.col(dim_key).alias(fk)), fk, "left_anti")
    return missing.select(
        "item_id", F.lit(fk).alias("key_column"), F.col(fk).cast("bigint").alias("key_value")
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Several violation frames of one shape as one, so they are checked in a single job."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def first_violations(violations: DataFrame, limit: int = 5) -> list:
    return violations.limit(limit).collect()


def require_none(violations: DataFrame, what: str) -> None:
    """Raise ``LayerCheckError`` when ``violations`` has rows."""
    found = first_violations(violations)
    if found:
        sample = "; ".join(str(r.asDict()) for r in found)
        raise LayerCheckError(f"{what}: {sample}")
