"""Benchmark passages inside documents, found with DataFrame functions alone.

Each benchmark item is compared with the windows of a document that have as
many words as the item.  SimHash fingerprints (64 bits, one vote per word)
propose pairs: they are cut into blocks, and two fingerprints that differ in
at most ``RADIUS`` bits agree in at least one of ``RADIUS + 1`` blocks, so the
join on blocks misses none of them.  Proposed pairs are then verified by the
weighted similarity of their 5-word shingles.

Functions that look an array up inside a lambda take it as a column of its
own; an expression in its place would be computed again for every element.
For the same reason arrays are unfolded by the outer variants: for the others
Spark adds a filter on the array's size and moves the whole expression there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5  # words
LEAST_SIMILARITY = 0.75
RADIUS = 15
_BITS = 64
_BLOCK = _BITS // (RADIUS + 1)


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-case words, parted by spaces and control characters 9 to 13; NULL is one empty word."""
    blank = F.lit(" \t\n\x0b\f\r")
    words = F.split(F.trim(F.lower(F.coalesce(text, F.lit(""))), blank), "[\\x20\\x09-\\x0D]+")
    return F.transform(words, lambda w: F.xxhash64(w))


def word_shingles(column: str) -> Column:
    """Hash of every run of five words of an array column, repeats included."""
    words = F.col(column)
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE)))
    )
    return F.when(F.size(words) >= SHINGLE, runs).otherwise(F.array().cast("array<bigint>"))


def fingerprint(column: str) -> Column:
    """SimHash of an array column of word hashes: each bit is the majority of that bit over all words."""
    hashes = F.col(column)
    majority = lambda i: 2 * F.size(F.filter(hashes, lambda h: F.getbit(h, i) == 1)) > F.size(hashes)
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(_BITS - 1)),
        F.lit(0).cast("bigint"),
        lambda bits, i: bits.bitwiseOR(F.call_function("shiftleft", majority(i).cast("bigint"), i)),
    )


def _blocks(bits: Column) -> Column:
    """The fingerprint's blocks, each joined with its number."""
    mask = (1 << _BLOCK) - 1
    return F.array(*(F.shiftrightunsigned(bits, b * _BLOCK).bitwiseAND(F.lit(mask)) + b * (mask + 1) for b in range(RADIUS + 1)))


def _first_agreement(differing: Column, block: Column) -> Column:
    """Whether ``block`` is the lowest one without a differing bit, so that each pair is proposed once."""
    ones = sum(1 << (b * _BLOCK) for b in range(RADIUS + 1))  # the lowest bit of every block
    touched = differing
    for shift in range(1, _BLOCK):
        touched = touched.bitwiseOR(F.shiftrightunsigned(differing, shift))
    below = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(block, _BLOCK).cast("int") * _BLOCK) - 1
    return F.bitwise_not(touched).bitwiseAND(F.lit(ones)).bitwiseAND(below) == 0


def weighted_similarity(left_column: str, right_column: str) -> Column:
    """Shared weight over total weight of two shingle columns; a shingle weighs as often as it occurs."""
    left, right = F.col(left_column), F.col(right_column)
    times = lambda shingles, x: F.size(F.filter(shingles, lambda y: y == x))
    shared = F.aggregate(F.array_distinct(left), F.lit(0), lambda n, x: n + F.least(times(left, x), times(right, x)))
    return shared / (F.size(left) + F.size(right) - shared)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, one row per pair.

    Returns ``doc_id``, ``item_id``, ``similarity`` of the best window and its
    first word ``start`` (from 0).  A document shorter than an item is
    compared as a whole.  NULL texts, and items of fewer than five words, which
    have no shingle, match nothing; repeated rows give one pair.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
    items = items.select(
        "item_id", F.size("words").alias("length"), "words", word_shingles("words").alias("item_shingles")
    )
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    # Only windows where three quarters of an item's shingles could be found are fingerprinted; others are not similar.
    known = items.select(F.explode_outer("item_shingles").alias("shingle"), "length").distinct()
    worded = texts.select("row", word_hashes(F.col("text")).alias("words"))
    found = worded.select("row", F.posexplode_outer(word_shingles("words")).alias("at", "shingle"))
    hits = found.join(known, "shingle").groupBy("row", "length").agg(F.collect_set("at").alias("hits"))

    near = hits.join(texts, "row").select("doc_id", "length", "hits", word_hashes(F.col("text")).alias("words"))
    near = near.withColumn("last", F.greatest(F.lit(0), F.size("words") - F.col("length")))
    reach = F.col("length") - SHINGLE
    starts = F.array_distinct(F.flatten(F.transform(
        "hits", lambda at: F.sequence(F.least("last", F.greatest(F.lit(0), at - reach)), F.least(F.col("last"), at))
    )))
    within = lambda start: F.size(F.filter("hits", lambda at: at.between(start, start + reach)))
    windows = (
        near.withColumn("starts", starts)
        .withColumn("starts", F.filter("starts", lambda start: within(start) >= LEAST_SIMILARITY * (reach + 1)))
        .select("doc_id", "length", "words", F.explode_outer("starts").alias("start"))
        .where("start IS NOT NULL")
        .select("doc_id", "length", "start", F.slice("words", F.col("start") + 1, F.col("length")).alias("words"))
    )
    windows = windows.select(
        "doc_id", "length", "start", word_shingles("words").alias("shingles"), fingerprint("words").alias("bits")
    )

    asked = items.select("item_id", "item_shingles", "length", fingerprint("words").alias("item_bits"))
    asked = asked.withColumn("block", F.explode_outer(_blocks(F.col("item_bits"))))
    differing = F.col("bits").bitwiseXOR(F.col("item_bits"))
    proposed = windows.withColumn("block", F.explode_outer(_blocks(F.col("bits")))).join(asked, ["length", "block"]).where(
        (F.bit_count(differing) <= RADIUS) & _first_agreement(differing, F.col("block"))
    )
    scored = proposed.withColumn("similarity", weighted_similarity("shingles", "item_shingles")).where(
        F.col("similarity") >= LEAST_SIMILARITY
    )
    best = F.max_by(F.struct("similarity", "start"), F.struct("similarity", -F.col("start")))
    return scored.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
