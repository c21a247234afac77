"""The five raw shop exports: fixed all-text schemas and readers.

Every business column lands as text; ``load_seq`` is the row's position in
its export and decides which copy of a duplicated row is "first" or "last".
"""

from __future__ import annotations

import csv
import io
import os
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Business columns of each export, in file order.
EXPORT_COLUMNS: dict[str, list[str]] = {
    "raw_stores": ["store_id", "title", "city", "region"],
    "raw_products": ["product_id", "title", "category", "cost"],
    "raw_customers": ["customer_id", "name", "city", "registration_date", "type"],
    "raw_orders": ["order_nr", "customer_name", "store", "order_date", "status"],
    "raw_order_items": ["item", "order_nr", "product", "qty", "price"],
}

# Key column of each export, the one whose blank value makes silver drop a row.
EXPORT_KEYS: dict[str, str] = {
    "raw_stores": "store_id",
    "raw_products": "product_id",
    "raw_customers": "customer_id",
    "raw_orders": "order_nr",
    "raw_order_items": "item",
}

RAW_TABLES = list(EXPORT_COLUMNS)


def export_schema(name: str) -> T.StructType:
    """All-text schema of an export plus its bigint ``load_seq``."""
    fields = [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS[name]]
    fields.append(T.StructField("load_seq", T.LongType(), True))
    return T.StructType(fields)


def read_export(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one landed export (Parquet) with its fixed schema; nothing is inferred."""
    path = os.path.join(raw_dir, f"{name}.parquet")
    return spark.read.schema(export_schema(name)).parquet(path)


def read_exports(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """All five exports, keyed by raw table name."""
    return {name: read_export(spark, raw_dir, name) for name in RAW_TABLES}


def read_csv_export(spark: SparkSession, path: str, columns: list[str], multiline: bool = False) -> DataFrame:
    """Read a CSV export unchanged as text, binding columns by position.

    The header line is skipped, an unquoted empty field is NULL while a quoted
    empty field stays '' (Spark's default would make both NULL), a doubled
    quote is an escaped quote, and a ragged row fails the read.  ``load_seq``
    numbers the rows 1..n in file order (file path, then byte offset of the
    split, then position within the split), densely and independently of how
    the file was split.  ``multiline`` allows newlines inside quoted fields,
    which makes each file a single split, so it is opt-in.  A carriage return
    ends a line here, so one within an unquoted value fails the read.
    """
    from tillstar.operators.keys import global_positions

    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("nullValue", "\u0001")
        .option("emptyValue", "")
        .option("multiLine", multiline)
        .csv(path)
    )
    # With nullValue moved to an unused character, the parser reports an
    # unquoted empty field as NULL and a quoted one as ''.
    located = df.select(
        *columns,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    numbered = global_positions(located, ["_file", "_block", "_row"], "load_seq")
    return numbered.select(*columns, "load_seq")


def read_csv_exports(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """All five exports from ``raw_stores.csv`` ... ``raw_order_items.csv`` (files or folders of files)."""
    return {
        name: read_csv_export(spark, os.path.join(raw_dir, f"{name}.csv"), columns, multiline=True)
        for name, columns in EXPORT_COLUMNS.items()
    }


def csv_records(content: str, width: int) -> Iterator[list[str | None]]:
    """Records of a CSV file's text after its header line; unquoted empty values are None, quoted ones ''.

    Lines end in LF or CRLF; a carriage return anywhere else belongs to its value.
    """
    csv.field_size_limit(sys.maxsize)
    # The parser ends a record at every carriage return, so those within values are parsed as a character the text lacks.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in content)
    lines = io.StringIO(re.sub(r"\r(?!\n|\Z)", stand_in, content.partition("\n")[2]), newline="")
    for place, record in enumerate(csv.reader(lines, quoting=csv.QUOTE_NOTNULL, strict=True), 1):
        if len(record) != width:
            raise ValueError(f"record {place} has {len(record)} values, not {width}")
        yield [value and value.replace(stand_in, "\r") for value in record]


def parse_csv_files(files: DataFrame, name: str) -> DataFrame:
    """An export given as a table of whole files (``file_id``, ``content``), with ``load_seq`` in file order.

    A record with too few or too many values stops the job; a NULL file has no records.
    """
    from tillstar.operators.keys import global_positions

    columns = EXPORT_COLUMNS[name]
    schema = pa.schema([("file_id", pa.int64()), ("place", pa.int64()), *((c, pa.string()) for c in columns)])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column("file_id"), batch.column("content"), strict=True):
                numbered = enumerate(csv_records(content.as_py() or "", len(columns)))
                for some in batched(numbered, 10_000):
                    rows = [(file_id.as_py(), place, *record) for place, record in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, f.type) for values, f in zip(zip(*rows), schema, strict=True)], schema=schema
                    )

    fields = ", ".join(f"{c} string" for c in columns)
    records = files.select("file_id", "content").mapInArrow(parse, f"file_id bigint, place bigint, {fields}")
    return global_positions(records, ["file_id", "place"], "load_seq").select(*columns, "load_seq")
