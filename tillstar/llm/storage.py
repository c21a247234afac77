"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame

from tillstar.operators.keys import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder beside the checkpoints and read it back.

    Like ``checkpoint``, this cuts the lineage and survives lost executors,
    but as compressed Parquet.
    """
    # Spark deletes the shuffle files of finished steps when the driver's JVM collects its garbage.
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
