"""Sums along a linked list that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import saved

REST = 100_000  # entries that are few enough to be summed one after another


def sums_before(entries: DataFrame, values: list[str], rest: int | None = None) -> DataFrame:
    """(id, *values): for each entry of a list, the sum of every value over the entries before it.

    ``entries`` has a long ``id``, the ``next`` entry's id (one that no entry
    has ends the list) and long ``values``.  In each round every entry flips a
    coin, and heads take over a tail that follows them, so about a quarter of
    the entries leave.  When at most ``rest`` are left, they are summed in
    order; the others then follow, last out first in, from the entry that took
    them over.
    """
    rest = REST if rest is None else rest
    entries = saved(entries.select("id", "next", *values))
    rounds = []
    while entries.count() > rest:
        tail = F.xxhash64("id", F.lit(len(rounds))) % 2 == 0
        after = entries.where(tail).select(*(F.col(c).alias(f"{c}_after") for c in entries.columns))
        met = saved(entries.where(~tail).join(after, F.col("next") == F.col("id_after"), "full_outer"))
        both = F.col("id").isNotNull() & F.col("id_after").isNotNull()
        rounds.append(met.where(both).select(F.col("id_after").alias("id"), F.col("id").alias("taken_by"), *values))
        sums = [(F.coalesce(v, F.lit(0)) + F.coalesce(f"{v}_after", F.lit(0))).alias(v) for v in values]
        entries = met.select(F.coalesce("id", "id_after").alias("id"), F.coalesce("next_after", "next").alias("next"), *sums)

    left = {row[0]: row[1:] for row in entries.collect()}  # at most ``rest`` rows
    first = left.keys() - {row[0] for row in left.values()}
    at, total, found = next(iter(first), None), [0] * len(values), []
    while at in left:
        found.append((at, *total))
        following, *own = left[at]
        at, total = following, [a + b for a, b in zip(total, own, strict=True)]
    sums = entries.sparkSession.createDataFrame(found, ", ".join(f"{c} bigint" for c in ("id", *values)))
    for taken in reversed(rounds):
        known = sums.select(F.col("id").alias("taken_by"), *(F.col(v).alias(f"{v}_before") for v in values))
        late = taken.join(known, "taken_by").select("id", *((F.col(v) + F.col(f"{v}_before")).alias(v) for v in values))
        sums = saved(sums.union(late))
    return sums
