from __future__ import annotations

import gzip
import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starkeep.llm import queries, queries_sql, warc, warc_format
from tests.llm.support import assert_equals_sql
from tests.support import assert_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic payloads; TRICKY embeds WARC record delimiters and headers.
SHARED = "é" * 50
TRICKY = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0😀" * 5
ROWS = [
    *(
        (page_id, f"http://example.com/{page_id}", SHARED)
        for page_id in range(40, 10, -1)
    ),
    (1, "http://example.com/a b\r\nX: y", TRICKY),
    (2, None, TRICKY),
    (3, "http://example.com/3", "x" * 99),
    (4, "http://example.com/4", "x" * 99),
    (5, "http://example.com/5", None),
    (6, "", ""),
]


def members(folder):
    """Yield each gzip member of every archive in `folder`, decompressed independently."""
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_round_trip_deduplicates_payloads_and_restores_all_pages(
    spark, tmp_path, any_size
):
    rows = [
        *ROWS,
        ROWS[29],
        ROWS[32],
        (None, "u", SHARED),
        (7, "u", "long " * 3_500_000),
    ]
    pages_df = table(spark, PAGE_SCHEMA, rows).withColumns(
        {"payload": F.lit(1), "digest": F.lit(2)}
    )
    warc.write_archives(
        warc.pages_to_captures(pages_df), str(folder := tmp_path / "archives")
    )

    # A record larger than 16 MB is followed by an empty gzip member.
    non_empty_members = filter(None, members(folder))
    records = [
        record for (record,) in map(warc_format.decode_records, non_empty_members)
    ]
    headers_by_id = {headers["warc-record-id"]: headers for headers, _ in records}
    assert len(headers_by_id) == len(records)
    for headers, block in records:
        assert (
            headers["warc-block-digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        assert "x" not in headers
        if headers["warc-type"] == "revisit":
            original = headers_by_id[headers["warc-refers-to"]]
            assert original["warc-type"] == "response" and block.endswith(b"\r\n\r\n")
            assert original["warc-payload-digest"] == headers["warc-payload-digest"]
            assert original["warc-target-uri"] == headers["warc-refers-to-target-uri"]
    assert Counter(headers["warc-type"] for headers, _ in records)["response"] == 8

    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(folder)))
    restored_df = resolved_df.select("page_id", F.col("payload").cast("string"))
    assert_rows(restored_df, ((page_id, html or "") for page_id, _, html in rows))
    assert_rows(resolved_df.groupBy("refers_to").count(), [(None, 8), (11, 31), (1, 1)])


def test_resolves_and_rewrites_third_party_archives(spark, tmp_path):
    def build_record(record_type, name, extra_headers, payload=""):
        block = f"HTTP/1.1 200 OK\r\nServer: {name}\r\n\r\n{payload}"
        headers = f"WARC-Type: {record_type}\r\nWARC-Record-ID: <{name}>\r\nWARC-Target-URI: {name}\r\n{extra_headers}"
        return f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    digest = "WARC-Payload-Digest: sha1:ABC\r\n"
    body = "b" * 200
    (input_dir := tmp_path / "old").mkdir()
    uncompressed = build_record("request", "q", "") + build_record(
        "response", "a", digest, body
    )
    (input_dir / "one.warc").write_bytes(
        uncompressed + build_record("response", "b", "", body)
    )
    revisits = build_record("revisit", "c", digest) + build_record(
        "revisit", "d", "WARC-Refers-To: <b>\r\n"
    )
    (input_dir / "two.warc.gz").write_bytes(
        gzip.compress(revisits + build_record("revisit", "lost", ""))
    )

    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(input_dir)))
    expected_sizes = [*((name, 200) for name in "abcd"), ("lost", None)]
    assert_rows(resolved_df.select("url", "payload_bytes"), expected_sizes)
    warc.write_archives(resolved_df.dropna(subset="payload"), str(tmp_path / "new"))
    rewritten_df = warc.read_archives(spark, str(tmp_path / "new"))
    server = F.regexp_extract(F.col("http_head").cast("string"), r"Server: (\w+)", 1)
    expected = [("response", "a"), *(("revisit", name) for name in "bcd")]
    assert_rows(rewritten_df.select("record_type", server), expected)


def test_round_trip_preserves_binary_payloads(spark, tmp_path):
    rng = random.Random(0)
    payloads = [
        b"\r" * 70_000,
        b"\xef\xbb\xbf\xff\r",
        b"\r\n\r\r\n\r\n",
        gzip.compress(b"x"),
    ]
    payloads += [rng.randbytes(rng.randrange(200_000)) for _ in range(60)]
    rows = [
        (page_id, "u", None, None, payload) for page_id, payload in enumerate(payloads)
    ]
    schema = (
        "page_id long, url string, fetched_at string, http_head binary, payload binary"
    )
    warc.write_archives(
        table(spark, schema, rows).coalesce(2), folder := str(tmp_path / "new")
    )
    records_df = warc.read_archives(spark, folder).select("page_id", "payload")
    assert_rows(records_df, enumerate(payloads))


def test_decode_records_consumes_input_lazily():
    record = gzip.decompress(
        warc_format.encode_record({"WARC-Type": "response"}, b"body", 1)
    )
    chunks = iter([record[:7], b"", record[7:]] * 1000)
    assert next(warc_format.decode_records(chunks))[1] == b"body"
    assert len(list(chunks)) == 2997


@pytest.mark.parametrize("cut", ["packed", "unpacked"])
def test_truncated_file_fails_job(spark, tmp_path, cut):
    """An intact file in the same folder must not mask the simulated truncation."""
    intact = warc_format.encode_record({"WARC-Type": "response"}, b"body" * 50, 1)
    truncated = (
        intact[:-20] if cut == "packed" else gzip.compress(gzip.decompress(intact)[:-5])
    )
    (tmp_path / "damaged.warc.gz").write_bytes(intact + truncated)
    (tmp_path / "whole.warc.gz").write_bytes(intact)
    with pytest.raises(Exception, match="damaged.warc.gz|is cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "archive", [b"junk", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"]
)
def test_rejects_malformed_archive(archive):
    with pytest.raises(ValueError):
        list(warc_format.decode_records(archive))


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd pages", "no pages"])
def test_archived_pages_matches_reference_sql(spark, tmp_path, rows):
    table(spark, PAGE_SCHEMA, rows).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert_equals_sql(result_df, queries_sql.ARCHIVED_PAGES_SQL, str(tmp_path))
