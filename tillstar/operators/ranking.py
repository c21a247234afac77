"""Ranking and top-k operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rnk") -> DataFrame:
    """Rows whose RANK() within ``group`` is at most ``k``; ties share a rank, so more than ``k`` rows can survive."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= k)


def first_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, pos_name: str = "rnk") -> DataFrame:
    """The first ``k`` rows of each group in a total order, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(pos_name, F.row_number().over(w)).where(F.col(pos_name) <= k)


def dense_rank_in_group(df: DataFrame, group: list[str], order: list[Column], rank_name: str = "rnk") -> DataFrame:
    """DENSE_RANK() within ``group``: equal values share a rank and no rank is skipped."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.dense_rank().over(w))
