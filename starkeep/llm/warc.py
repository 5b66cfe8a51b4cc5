"""Read and write deduplicated WARC archives, storing duplicate payloads as revisit records.

A capture is a row with `page_id`, `url`, `fetched_at` (ISO 8601 text), `http_head` and `payload`.
`write_archives` writes captures and `resolve_revisits(read_archives(...))` restores them, so
combining the two deduplicates existing archives. Only headers are shuffled to determine which
capture is the original.
"""

from __future__ import annotations

import gzip
import hashlib
import sys
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import attrgetter
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions.logic import first_matching_label
from starkeep.llm import warc_format
from starkeep.llm.tasks import OUTPUT_BATCH_BYTES, chunk_by_size, map_rows, stored
from starkeep.operators.skew import spread_join
from starkeep.sources.files import HadoopFolder

CAPTURE_COLUMNS = ("page_id", "url", "fetched_at", "http_head", "payload")

_HEADER_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, fetched_at string, "
    "declared_digest string, declared_original string, payload_bytes long, payload_digest string"
)
# Every header line contains this byte, so no archive chunk is longer than a record.
_CHUNK_DELIMITER = b"\r"


def pages_to_captures(
    pages: DataFrame, fetched_at: datetime | None = None
) -> DataFrame:
    """Convert pages (`page_id`, `url`, `html`) to captures of UTF-8 HTTP 200 responses.

    `fetched_at` defaults to now. Null HTML becomes an empty payload. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.lit(_format_warc_date(fetched_at or datetime.now(UTC))).alias("fetched_at"),
        F.format_string(head, F.length(payload)).cast("binary").alias("http_head"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame, folder: str, min_bytes: int = 100, level: int = 4
) -> None:
    """Write one record per capture, with new ids and digests, as .warc.gz files in a new folder.

    Identical payloads of at least `min_bytes` are deduplicated. The first capture by page id
    (nulls last), fetch time and URL is written as the response. The rest, including its exact
    duplicates, become revisit records. A null URL is written as about:blank. `level` is the gzip
    compression level.
    """
    run_id = uuid.uuid4()
    written_at = _format_warc_date(datetime.now(UTC))

    def make_record_id(key: object) -> str:
        return f"<urn:uuid:{uuid.uuid5(run_id, str(key))}>"

    def build_record(
        warc_type: str, key: object, date: str | None, extra_fields: dict, block: bytes
    ) -> tuple[bytes]:
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": make_record_id(key),
            "WARC-Date": date,
        }
        return (
            _strip_last_byte(
                warc_format.encode_record(fields | extra_fields, block, level)
            ),
        )

    def encode_partition(rows: Iterator[Any]) -> Iterator[tuple]:
        for index, row in enumerate(rows):
            if not index:
                info_fields = {"Content-Type": "application/warc-fields"}
                info_block = b"software: starkeep\r\nformat: WARC File Format 1.1\r\n"
                yield build_record(
                    "warcinfo",
                    f"info {row.serial}",
                    written_at,
                    info_fields,
                    info_block,
                )
            date = row.fetched_at or written_at
            head = row.http_head or b"HTTP/1.1 200 OK\r\n\r\n"
            fields = {
                "WARC-Target-URI": warc_format.sanitize_uri(row.url),
                "WARC-Payload-Digest": f"sha256:{row.digest}",
                "Page-ID": row.page_id,
                "Content-Type": warc_format.HTTP_RESPONSE,
            }
            if row.role != "revisit":
                key = row.digest if row.role == "original" else row.serial
                yield build_record("response", key, date, fields, head + row.payload)
                continue
            fields["WARC-Profile"] = warc_format.IDENTICAL_PAYLOAD
            fields["WARC-Refers-To"] = make_record_id(row.digest)
            fields["WARC-Refers-To-Target-URI"] = warc_format.sanitize_uri(
                row.first_url
            )
            fields["WARC-Refers-To-Date"] = row.first_fetched_at or written_at
            yield build_record("revisit", row.serial, date, fields, head)

    classified = _assign_dedup_roles(captures, min_bytes)
    numbered = classified.withColumn("serial", F.monotonically_increasing_id())
    lines = map_rows(numbered, encode_partition, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.text(folder, compression="none", lineSep="\0")
    output_dir = HadoopFolder(captures.sparkSession, folder)
    for filename in output_dir.names():
        if filename.endswith(".txt"):
            output_dir.rename(filename, filename.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from a folder's .warc.gz and .warc files.

    `payload_bytes` and `payload_digest` (SHA-256) are computed from the actual response payload
    and are null for revisits. If `payloads` is false, only headers are returned. A corrupt file
    fails the job. A .warc.gz file is streamed and can be any size; a .warc file is loaded into
    memory and must be under 2 GB.
    """

    def decode_partition(rows: Iterator[Any]) -> Iterator[tuple]:
        files = (
            _reassemble_chunks(chunks)
            for _, chunks in groupby(rows, attrgetter("file"))
        )
        records = (
            record for file in files for record in warc_format.decode_records(file)
        )
        for fields, block in records:
            if (warc_type := fields.get("warc-type")) not in ("response", "revisit"):
                continue
            head, payload = warc_format.split_http(block)
            is_response = warc_type == "response"
            yield (
                fields.get("warc-record-id"),
                warc_type,
                int(fields["page-id"]) if "page-id" in fields else None,
                fields.get("warc-target-uri"),
                fields.get("warc-date"),
                fields.get("warc-payload-digest"),
                fields.get("warc-refers-to"),
                len(payload) if is_response else None,
                hashlib.sha256(payload).hexdigest() if is_response else None,
                *((head, payload if is_response else None) if payloads else ()),
            )

    schema = _HEADER_SCHEMA + (", http_head binary, payload binary" if payloads else "")
    return map_rows(_pieces(spark, folder), decode_partition, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return all records, adding the original's payload and page id (`refers_to`) to each revisit.

    The original is the first response matching the revisit's declared digest or, if there is no
    digest, the referenced record id. These columns stay null if the original is missing.
    """
    records = stored(records, "records")
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit").drop(*payload_cols)
    revisits = revisits.withColumn(
        "wanted", F.coalesce("declared_digest", "declared_original")
    )
    candidates = responses.withColumn(
        "wanted", F.explode(F.array("declared_digest", "record_id"))
    )
    lookup_keys = stored(
        revisits.select("wanted").distinct().hint("rebalance"), "wanted"
    )
    original = F.struct(F.col("page_id").alias("refers_to"), *payload_cols)
    originals = (
        spread_join(candidates, lookup_keys, ["wanted"], "left_semi")
        .groupBy("wanted")
        .agg(F.min_by(original, _capture_sort_key()).alias("original"))
        .select("wanted", "original.*")
    )
    resolved = spread_join(revisits, originals, ["wanted"], "left").drop("wanted")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `file` as ordered `content` chunks, splitting .warc.gz files on `_CHUNK_DELIMITER`.

    Spark's text reader decompresses a gzip file incrementally in one task and preserves its bytes.
    Uncompressed files are read whole, as the text reader would split them across tasks mid-record.
    """
    gzipped = spark.read.text(
        folder, lineSep=_CHUNK_DELIMITER.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc")
    file_id = F.xxhash64("_metadata.file_path").alias("file")
    return uncompressed.select(file_id, "content").union(
        gzipped.select(file_id, F.col("value").cast("binary"))
    )


def _reassemble_chunks(chunks: Iterator[Any]) -> Iterator[bytes]:
    """Yield a file's bytes in batches, restoring the delimiter between chunks."""
    batches = chunk_by_size(
        (chunk.content for chunk in chunks), sys.getsizeof, OUTPUT_BATCH_BYTES
    )
    for index, batch in enumerate(batches):
        yield _CHUNK_DELIMITER.join([b"", *batch] if index else batch)


def _capture_sort_key() -> Column:
    return F.struct(
        F.isnull("page_id").alias("lacks_id"), "page_id", "fetched_at", "url"
    )


def _assign_dedup_roles(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Assign each capture a `role` (single, original or revisit) and drop revisit payloads."""
    captures = captures.select(*CAPTURE_COLUMNS).withColumn(
        "payload", F.coalesce("payload", F.lit(b""))
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    headers = stored(
        captures.filter(F.length("payload") >= min_bytes).drop("payload"), "headers"
    )
    # Aggregate exact duplicates so they are shuffled as a single row with a count.
    header_counts = headers.groupBy(*headers.columns).agg(F.count("*").alias("times"))
    capture_key = F.struct(_capture_sort_key().alias("order"), "http_head")
    first = F.min(
        F.struct(capture_key.alias("first"), (F.col("times") > 1).alias("is_repeated"))
    )
    groups = header_counts.groupBy("digest").agg(
        first.alias("least"), F.sum("times").alias("size")
    )
    duplicate_groups = groups.filter("size > 1").select("digest", "least.*")
    originals = stored(duplicate_groups.hint("rebalance"), "originals")
    is_first = capture_key == F.col("first")
    revisits = spread_join(header_counts, originals, ["digest"], like=headers).select(
        *headers.columns,
        F.col("first.order.url").alias("first_url"),
        F.col("first.order.fetched_at").alias("first_fetched_at"),
        F.explode(
            F.array_repeat(
                F.lit("revisit"), F.col("times").cast("int") - is_first.cast("int")
            )
        ).alias("role"),
    )
    # Payloads are shuffled only here, and only if there are too many shared digests to broadcast.
    joined = spread_join(captures, originals, ["digest"], "left", like=headers)
    role = first_matching_label(
        {"single": F.isnull("first"), "original": is_first & ~F.col("is_repeated")}
    )
    responses = joined.select(*captures.columns, role.alias("role")).dropna(
        subset="role"
    )
    if not (repeated := originals.filter("is_repeated")).isEmpty():
        duplicates = spread_join(
            captures, repeated, ["digest"], where=is_first, like=headers
        )
        deduplicated = duplicates.dropDuplicates(["digest"]).select(
            *captures.columns, F.lit("original")
        )
        responses = responses.union(deduplicated)
    return responses.unionByName(revisits, allowMissingColumns=True)


def _strip_last_byte(member: bytes) -> bytes:
    """Strip a gzip member's last byte, which Spark's text writer restores as the line separator.

    The text writer commits each task's file exactly once on any file system. A member ends with the
    high byte of its uncompressed size, which is 0 below 16 MB. Larger members get an empty member
    appended so that the last byte is still 0.
    """
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
