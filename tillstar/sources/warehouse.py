"""Layered Parquet warehouse with all-or-nothing replacement per layer.

Layout under ``root``::

    <layer>/runs/<run_id>/<table>/      Parquet files of one table of one run
    <layer>/_commits/<run_id>           empty marker: that run is complete

A layer's current tables are those of its newest committed run.  A rebuild
writes a new run, checks it, and only then creates the marker, so readers
never see a half-written layer and a failed rebuild leaves the previous run
current.  Creating one marker file is atomic on HDFS, local and object
stores alike; switching several layers is not (each layer switches on its
own).  Earlier runs are left in place for the operator's retention policy.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("bronze", "silver", "gold")


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the millisecond plus a random suffix."""
    now = time.time()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now))
    return f"{stamp}{int(now * 1000) % 1000:03d}Z-{uuid.uuid4().hex[:8]}"


class _FileSystem:
    """The few Hadoop FileSystem calls the warehouse needs, so any cluster store works."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def touch(self, path: str) -> None:
        self._fs.create(self._Path(path), False).close()

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def list_names(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(p))

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def rename(self, path: str, new_path: str) -> None:
        if not self._fs.rename(self._Path(path), self._Path(new_path)):
            raise OSError(f"cannot rename {path} to {new_path}")

    def write_text(self, path: str, content: str) -> None:
        """Create a new small file; fails if it already exists."""
        out = self._fs.create(self._Path(path), False)
        try:
            out.write(bytearray(content.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()


@dataclass
class LayerRun:
    """One in-progress rebuild of a layer."""

    warehouse: "Warehouse"
    layer: str
    run_id: str

    def path(self, table: str) -> str:
        return f"{self.warehouse.root}/{self.layer}/runs/{self.run_id}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write one table of this run and return it read back from storage."""
        return self.write_counted(table, df)[0]

    def write_counted(self, table: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Write one table of this run; return it read back and its row count (from the Parquet footers)."""
        df.write.mode("errorifexists").parquet(self.path(table), compression="zstd")
        stored = self.read(table)
        return stored, stored.count()

    def read(self, table: str) -> DataFrame:
        return self.warehouse.spark.read.parquet(self.path(table))

    def commit(self) -> None:
        """Make this run the layer's current one."""
        self.warehouse._fs.mkdirs(f"{self.warehouse.root}/{self.layer}/_commits")
        self.warehouse._fs.touch(f"{self.warehouse.root}/{self.layer}/_commits/{self.run_id}")


class Warehouse:
    """Bronze, silver and gold layers stored as Parquet under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def create_layers(self) -> None:
        """Create the three layer folders if they are absent."""
        for layer in LAYERS:
            self._fs.mkdirs(f"{self.root}/{layer}/runs")

    def start(self, layer: str, run_id: str | None = None) -> LayerRun:
        return LayerRun(self, layer, run_id or new_run_id())

    def current_run(self, layer: str) -> str | None:
        commits = self._fs.list_names(f"{self.root}/{layer}/_commits")
        return commits[-1] if commits else None

    def path(self, layer: str, table: str, run: str | None = None) -> str:
        """Folder of a table in ``run``, by default the layer's current run."""
        run = run or self.current_run(layer)
        if run is None:
            raise LookupError(f"layer {layer} has no committed run under {self.root}")
        return f"{self.root}/{layer}/runs/{run}/{table}"

    def read(self, layer: str, table: str, run: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table, run))


class AppendOnlyTable:
    """A table that grows by committed parts, each recording the highest ``load_seq`` it holds.

    A part is written to a fresh folder, then a marker naming it is created
    under ``_parts``; readers see only marked parts, and a retried merge that
    finds its marker already present does nothing, so each batch lands once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)
        self._fs.mkdirs(f"{self.root}/_parts")

    def _markers(self) -> list[str]:
        return self._fs.list_names(f"{self.root}/_parts")

    def high_water_mark(self) -> int | None:
        """Highest load_seq merged so far (None before the first part)."""
        marks = self._markers()
        return int(marks[-1].split("-")[0]) if marks else None

    def part_paths(self) -> list[str]:
        return [self._fs.read_text(f"{self.root}/_parts/{m}") for m in self._markers()]

    def read(self, schema) -> DataFrame:
        paths = self.part_paths()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def append(self, df: DataFrame, high: int) -> bool:
        """Commit ``df`` as the part ending at load_seq ``high``; False when that part is already committed."""
        marker = f"{high:020d}"
        if any(m.startswith(marker) for m in self._markers()):
            return False
        path = f"{self.root}/data/{marker}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        self._fs.write_text(f"{self.root}/_parts/{marker}", path)
        return True


def publish_folder(df: DataFrame, root: str, name: str) -> bool:
    """Write ``df`` aside and rename it to ``root/name``, so readers of ``root`` see all of it or nothing.

    False, with nothing written, when ``root/name`` is there already.
    """
    fs = _FileSystem(df.sparkSession, root)
    if fs.exists(f"{root}/{name}"):
        return False
    staged = f"{root}/_staged/{uuid.uuid4().hex}"
    df.write.parquet(staged)
    fs.rename(staged, f"{root}/{name}")
    return True
