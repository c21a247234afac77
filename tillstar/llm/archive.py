"""A web archive that stores each payload once, under its digest.

The archive is a folder with two Parquet tables: ``payloads`` (SHA-256 digest,
bytes) and ``records`` (page id, exact WARC record header, digest).  Joining
them gives the original records back.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CRLF = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # the format's name for such revisits


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base-32 characters: four runs of 40 bits, each 10 hex digits or 8 characters."""
    digest = F.sha1(payload)
    runs = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*runs), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``.

    Of rows with equal payloads the smallest ``page_id`` becomes a
    ``response`` record; the others become ``revisit`` records that refer to
    it and have no body.  A NULL page counts as empty, a NULL URL has an
    empty target, and a NULL id sorts first.  A repeated row of the response
    is a response again; its payload is still stored once.  Pages carry no
    date, so all records bear the time of writing.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    keyed = rows.select(
        "page_id", "url", "digest", F.octet_length("payload").alias("length"), base32_sha1(F.col("payload")).alias("sha1")
    )
    # min() skips NULL, so NULL ids are ordered by a flag of their own.
    order = F.struct(F.col("page_id").isNotNull().alias("known"), F.col("page_id").alias("id"))
    first = keyed.groupBy("digest").agg(F.min(order).alias("first"))
    placed = keyed.join(first, "digest").withColumn("is_response", F.col("page_id").eqNullSafe(F.col("first.id")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1" + _CRLF),
        _line("WARC-Type", F.when(F.col("is_response"), "response").otherwise("revisit")),
        _line("WARC-Record-ID", name(F.col("page_id"))),
        _line("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]", "")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(F.col("is_response"), F.lit("")).otherwise(
            F.concat(_line("WARC-Profile", F.lit(_SAME_PAYLOAD)), _line("WARC-Refers-To", name(F.col("first.id"))))
        ),
        _line("Content-Length", F.when(F.col("is_response"), F.col("length")).otherwise(0).cast("string")),
        F.lit(_CRLF),
    )
    placed.select("page_id", "digest", header.alias("header")).write.parquet(os.path.join(path, "records"))
    # Joined and de-duplicated on the same two columns, so that payloads are shuffled once.
    keeper = lambda c: F.coalesce(c.cast("string"), F.lit("")).alias("keeper")
    (
        rows.select("digest", keeper(F.col("page_id")), "payload")
        .join(first.select("digest", keeper(F.col("first.id"))), ["digest", "keeper"], "left_semi")
        .dropDuplicates(["digest", "keeper"])
        .select("digest", "payload")
        .write.parquet(os.path.join(path, "payloads"))
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``, with fields read back from their headers.

    Every payload is checked against the digest that it is stored under; a
    damaged one stops the job, as does a header that names another SHA-1 than
    the payload's, which is ``payload_digest``.  ``record`` holds the whole record: header,
    body (none for a revisit) and the closing blank lines.
    """
    stored = spark.read.parquet(os.path.join(path, "payloads"))
    damaged = F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest"))
    payloads = stored.select(
        "digest",
        "payload",
        F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload"))
        .otherwise(damaged.cast("int")).cast("bigint").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("sha1"),
    )
    field = lambda name, pattern: F.regexp_extract("header", f"\n{name}: {pattern}\r\n", 1)
    kind = field("WARC-Type", "(\\w+)")
    wrong = F.raise_error(F.concat(F.lit("header does not match the payload stored under "), "digest"))
    body = F.when(kind == "response", F.col("payload")).otherwise(F.lit(b""))
    return spark.read.parquet(os.path.join(path, "records")).join(payloads, "digest").select(
        "page_id",
        "header",
        "payload",
        F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"),
        "payload_bytes",
        F.when(field("WARC-Payload-Digest", "sha1:(\\w+)") == F.col("sha1"), F.col("sha1"))
        .otherwise(wrong.cast("string")).alias("payload_digest"),
        kind.alias("record_type"),
        F.expr("try_cast(nullif(regexp_extract(header, '\nWARC-Refers-To: <urn:page:([^>]*)>', 1), '') AS BIGINT)")
        .alias("refers_to"),
    )


def whole_records(records: DataFrame) -> DataFrame:
    """The rows of ``read_archive``; one whose rebuilt record is not as long as its header says stops the job."""
    body = F.regexp_extract("header", "\nContent-Length: (\\d+)\r\n", 1).cast("bigint")
    whole = F.octet_length("record") == F.octet_length("header") + body + len(_CRLF * 2)
    cut = F.raise_error(F.concat(F.lit("record is not as long as its header says: "), "header"))
    return records.where(F.when(whole, F.lit(True)).otherwise(cut.cast("boolean")))
