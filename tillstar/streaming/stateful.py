"""Landing the first exported copy of each key across micro-batches.

Structured Streaming's ``dropDuplicates`` keeps whichever copy a batch
happens to see first; the exports need the copy with the smallest
``load_seq``.  So each batch is reduced to its first copies by a window,
keys that an earlier batch landed are taken out by an anti-join, and what is
left is stored before it is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstar.operators.dedup import keep_first
from tillstar.sources.warehouse import AppendOnlyTable, publish_folder


def first_copy_lander(
    key: str, sink_dir: str, finish: Callable[[DataFrame], DataFrame], order: str = "load_seq"
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds ``finish`` of each batch's new first copies to ``sink_dir``.

    Rows with a NULL ``key`` are dropped.  A batch becomes one partition
    folder, ``batch=<number>``, which appears whole or not at all; a batch
    that is run again after a failure uses the copies stored by its first run
    and lands once.  The stored copies lie in ``sink_dir`` in a folder whose
    name readers skip.
    """

    def land(batch: DataFrame, number: int) -> None:
        copies = AppendOnlyTable(batch.sparkSession, f"{sink_dir}/_first_copies")
        known = copies.read(batch.schema).select(key)
        copies.append(keep_first(batch.where(batch[key].isNotNull()), key, order).join(known, key, "left_anti"), number)
        new = batch.sparkSession.read.schema(batch.schema).parquet(copies.part_paths()[-1])
        publish_folder(finish(new), sink_dir, f"batch={number}")

    return land
