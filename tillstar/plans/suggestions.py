"""The most similar customers for order names that match nobody.

Two names at most d edits apart share an exact piece: cut one into d + 1
pieces, and some piece stands in the other unchanged, at most d characters
away from its place.  So customers are listed by their pieces, a name looks up
the few substrings that could be one, and only names that share a piece are
compared.  No similar pair is missed.  A pair counts at the first piece it
shares, so pairs are summed where they are found and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import name_match_key
from tillstar.operators.linking import sized_broadcast


def _pieces(length: Column, count: int) -> Column:
    """For a text of this length: place (from 0) and size of each of ``count`` pieces, in an array of structs."""
    at = lambda i: F.floor(length * i / F.lit(count)).cast("int")
    return F.array(*(F.struct(F.lit(i).alias("piece"), at(i).alias("at"), (at(i + 1) - at(i)).alias("size")) for i in range(count)))


def listed_names(names: DataFrame, distance: int) -> DataFrame:
    """``names`` with length, piece and part: every distinct name under each of its pieces."""
    cut = names.select("*", F.length("name").alias("length"), F.explode(_pieces(F.length("name"), distance + 1)).alias("p"))
    return cut.select("length", "p.piece", F.expr("substring(name, p.at + 1, p.size)").alias("part"), *names.columns)


def looked_up_parts(keys: DataFrame, distance: int) -> DataFrame:
    """(length, piece, part, match_key): the substrings of each key that can be a piece of a name of any near length."""
    size = F.length("match_key")
    lengths = keys.select("match_key", F.explode(F.sequence(F.greatest(size - distance, F.lit(0)), size + distance)).alias("length"))
    cut = lengths.select("match_key", "length", F.explode(_pieces(F.col("length"), distance + 1)).alias("p"))
    moved = cut.select("match_key", "length", "p.*", F.explode(F.sequence(F.col("p.at") - distance, F.col("p.at") + distance)).alias("start"))
    inside = moved.where((F.col("start") >= 0) & (F.col("start") + F.col("size") <= F.length("match_key")))
    return inside.select("length", "piece", F.expr("substring(match_key, start + 1, size)").alias("part"), "match_key").distinct()


def _shares_earlier_piece(distance: int) -> Column:
    """Whether ``match_key`` also holds a piece of ``name`` before the joined one, near enough to its place."""
    within = lambda p: F.substring("match_key", F.greatest(p["at"] - distance, F.lit(0)) + 1, p["size"] + distance + F.least(p["at"], F.lit(distance)))
    earlier = F.filter(_pieces(F.length("name"), distance + 1), lambda p: p["piece"] < F.col("piece"))
    return F.exists(earlier, lambda p: F.contains(within(p), F.substring("name", p["at"] + 1, p["size"])))


def near_pairs(keys: DataFrame, names: DataFrame, distance: int) -> DataFrame:
    """Each pair of a ``match_key`` and a row of ``names`` at most ``distance`` edits apart, once, with its distance."""
    tasks = 4 * keys.sparkSession.sparkContext.defaultParallelism  # few rows, but each is compared with many
    parts = sized_broadcast(looked_up_parts(keys.select("match_key").repartition(tasks, "match_key"), distance))
    alike = listed_names(names.repartition(tasks, "name"), distance).join(parts, ["length", "piece", "part"])
    near = alike.withColumn("distance", F.levenshtein("match_key", "name", distance)).where("distance >= 0")
    return near.where(~_shares_earlier_piece(distance)).select("match_key", "distance", *names.columns)


def unmatched_customer_suggestions(orders: DataFrame, customers: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each name key of orders without a customer, the nearest customer at most ``max_distance`` edits away.

    An edit inserts, deletes or replaces one character.  ``candidates`` counts
    the customers at the smallest distance; of these, ``customer_id`` is the
    one exported last.  ``orders`` counts the orders with this key.
    """
    keys = orders.where(F.col("customer_id").isNull()).groupBy("match_key").agg(F.count(F.lit(1)).alias("orders"))
    names = customers.groupBy(name_match_key("name").alias("name")).agg(
        F.count(F.lit(1)).alias("customers"), F.max("load_seq").alias("load_seq"), F.max_by("customer_id", "load_seq").alias("customer_id")
    )
    best = near_pairs(keys, names, max_distance).groupBy("match_key", "distance").agg(
        F.sum("customers").alias("candidates"), F.max_by("customer_id", "load_seq").alias("customer_id")
    )
    nearest = best.groupBy("match_key").agg(F.min_by(F.struct("customer_id", "distance", "candidates"), "distance").alias("x"))
    return nearest.join(keys, "match_key").select("match_key", "x.customer_id", "x.distance", "x.candidates", "orders")
