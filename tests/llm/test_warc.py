"""Tests for WARC write/read round trips and for grouping records into captures."""

import gzip

import pytest
from pyspark.errors import PySparkException

from gleanery.llm import warc
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.support import collect_rows, collect_tuples


def make_warc_record(record_type, record_id, *concurrent_ids, block=b""):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{ref_id}>\r\n" for ref_id in concurrent_ids
    )
    headers = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    embedded_record = "\r\n\r\n" + make_warc_record("response", "inside").decode()
    htmls = [*EDGE_CASE_TEXTS, embedded_record, *["ñ" * 500] * 3, *["a" * 999] * 2]
    urls = [None, " ", "http://h/a b\r\nWARC-Type: x"] + ["http://h/ñ"] * len(htmls)
    rows = [(n - 2, url, html) for n, (url, html) in enumerate(zip(urls, htmls))]
    pages = table(
        spark, "page_id long, url string, html string", [*rows, *rows, (None, "u", "x")]
    )
    output_dir = tmp_path / "a crawl"
    records = warc.build_page_records(
        pages.selectExpr("*", "1 AS payload", "2 AS stored")
    )
    assert (
        warc.write_archives(records, str(output_dir), 2000)
        == len(list(output_dir.iterdir()))
        > 2
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(records, str(output_dir))

    captures = warc.assemble_captures(warc.read_records(spark, str(output_dir)))
    actual = {}
    for capture in collect_rows(warc.resolve_revisits(captures)):
        (request,), (metadata,) = capture["requests"], capture["metadata"]
        response = capture["response"]
        assert request["http"].startswith(f"GET {response['target_uri']} HTTP/1.1")
        page_id = int(metadata["payload"].removeprefix(b"page-id:"))
        resolved_response = (capture["original"] or capture)["response"]
        actual[page_id] = resolved_response["payload"], response["record_type"]
    assert actual == {
        page_id: (
            (html or "").encode(),
            "revisit" if page_id in (9, 10) else "response",
        )
        for page_id, _, html in rows
    }


def test_captures_are_assembled_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    uncompressed_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "r1", "q1"),
        make_warc_record("metadata", "m1", "q1"),
        make_warc_record("request", "q2", "r2"),
        make_warc_record("request", "q3", "lost"),
        make_warc_record("metadata", "alone"),
    ]
    gzip_records = [
        make_warc_record("request", "q1"),
        make_warc_record("metadata", "m2", "r2", "q2", "r1"),
        make_warc_record("metadata", "m3", "lost"),
        *[make_warc_record("revisit", "r2")] * 2,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    captures = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    id_exprs = [
        f"{column}.record_id AS {column}"
        for column in ("response", "requests", "metadata")
    ]
    assert collect_tuples(captures.selectExpr("capture_id", *id_exprs)) == [
        ("<alone>", None, [], ["<alone>"]),
        ("<lost>", None, ["<q3>"], ["<m3>"]),
        ("<r1>", "<r1>", ["<q1>"], ["<m1>", "<m2>"]),
        ("<r2>", "<r2>", ["<q2>"], []),
    ]


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # The record is deliberately truncated.
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", "r", block=b"x" * 50)[:-20]
    )
    with pytest.raises(PySparkException, match="cut.warc cannot be read"):
        warc.read_records(spark, str(tmp_path)).collect()
