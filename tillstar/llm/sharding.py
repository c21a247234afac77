"""Contiguous shards of equal byte size over a global order of the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.keys import ensure_checkpoint_dir

ROW_OVERHEAD = 8  # bytes that a stored document takes besides its text
_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def balanced_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal documents out to ``shards`` contiguous shards of nearly equal bytes.

    Documents are put in the order of ``doc_id`` (NULL first; then by size and checksum).  Each partition
    of that order is totalled once; the totals of the partitions before it
    give every document its global byte offset, and the shards are cut at
    equal shares of the grand total.  Shards differ by at most the largest
    document.  One row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the
    text plus 8; a NULL text counts as empty), ``text_crc32``, ``shard`` and
    ``slot``, the gapless place within the shard.  Repeated rows are separate
    documents; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    # Saved once: the totals and the rows below must see the same partitions.
    ordered = sized.orderBy("doc_id", "size", "text_crc32").withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _ROW_BITS))

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = ordered.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_part").orderBy("_mid")
    placed = ordered.join(F.broadcast(offsets), "_part").select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("_rows_before") + F.row_number().over(within) - 1).alias("_row"),
        F.expr(f"""CAST((_bytes_before + sum(size) OVER (PARTITION BY _part ORDER BY _mid ROWS UNBOUNDED PRECEDING)
                         - size) * {int(shards)} DIV _total AS INT)""").alias("shard"),
    )
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).cast("bigint").alias("slot")
    )
