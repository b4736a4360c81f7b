"""Write pages as WARC 1.1 archives, read archives, and assemble their records into captures.

A crawler logs one fetch as several records, which may be in different archives and which reference
each other through ``WARC-Concurrent-To``. ``assemble_captures`` joins them back together. Records
are built and their headers parsed in Spark; Python tasks only stream the bytes through gzip.
"""

import gzip
import io
import itertools
import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.llm.frames import left_join_annotations, deduplicate_by_key, save
from gleanery.scale.joins import salted_join
from gleanery.scale.scratch import get_row_bound
from gleanery.sources.batches import iter_bounded_batches
from gleanery.sources.paths import Location
from gleanery.sources.task_files import draft_folder, file_system, open_drafts

MAX_ARCHIVE_BYTES = 256 << 20
# The standard WARC profile for a revisit whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_IS_RESPONSE_RECORD = "record_type IN ('response', 'revisit', 'resource')"
_CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.I | re.M)
_HTTP_CONTENT_TYPE = re.compile(rb"^content-type:\s*application/http", re.I | re.M)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "header": pa.string(),
        "http": pa.string(),
        "payload": pa.binary(),
    }
)


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Build three serialised ``record`` values per page: request, response and metadata.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` stores the payload and the
    others get revisit records. The metadata record holds the ``page-id``. A null or blank ``url``
    becomes ``urn:page:<id>``, and whitespace within a URL becomes ``%20``. Pages without an id are
    dropped and duplicate ids are deduplicated. Other columns are ignored, payloads are never
    truncated, and empty input produces no records.
    """
    uri = r"nullif(regexp_replace(trim(url), '[\\x00-\\x20\\x7F]', '%20'), '')"
    pages = deduplicate_by_key(pages, "url", "html", key="page_id").selectExpr(
        "page_id",
        f"coalesce({uri}, concat('urn:page:', page_id)) AS uri",
        "binary(coalesce(html, '')) AS payload",
    )
    pages = left_join_annotations(
        pages, save(_find_revisits(pages, min_revisit_bytes)), "page_id"
    )

    is_revisit = F.col("stored").isNotNull()
    response_id = _record_id("answer", F.col("page_id"), captured_at)

    def build_record(
        warc_type: Column, name: str, block: Column, fields: dict[str, Column]
    ) -> Column:
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": _record_id(name, F.col("page_id"), captured_at),
            "WARC-Date": F.lit(captured_at),
            "WARC-Target-URI": F.col("uri"),
            **fields,
            "Content-Length": F.length(block),
        }
        return F.concat(
            _format_header(F.lit("WARC/1.1"), fields), block, F.lit(b"\r\n\r\n")
        )

    host = F.regexp_extract("uri", r"^[^/?#]*//([^/?#]*)", 1)
    request = build_record(
        F.lit("request"),
        "request",
        _format_header(
            F.concat(F.lit("GET "), "uri", F.lit(" HTTP/1.1")), {"Host": host}
        ),
        {
            "WARC-Concurrent-To": response_id,
            "Content-Type": F.lit("application/http;msgtype=request"),
        },
    )
    http_header = _format_header(
        F.lit("HTTP/1.1 200 OK"),
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    response = build_record(
        F.when(is_revisit, "revisit").otherwise("response"),
        "answer",
        F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload")),
        {
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
            "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": _record_id(
                "answer", F.col("stored.page_id"), captured_at
            ),
            "WARC-Refers-To-Target-URI": F.col("stored.uri"),
            "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
            "Content-Type": F.lit("application/http;msgtype=response"),
        },
    )
    metadata = build_record(
        F.lit("metadata"),
        "metadata",
        F.concat(F.lit("page-id: "), "page_id", F.lit("\r\n")).cast("binary"),
        {
            "WARC-Concurrent-To": response_id,
            "Content-Type": F.lit("application/warc-fields"),
        },
    )
    return pages.select(F.explode(F.array(request, response, metadata)).alias("record"))


def write_archives(
    records: DataFrame, folder: str, archive_bytes: int = MAX_ARCHIVE_BYTES
) -> int:
    """Write each ``record`` as a gzip member to ``*.warc.gz`` files in a new ``folder``.

    Archives are staged until every task has succeeded, and only the output of committed attempts
    is published, so failed or retried tasks never duplicate records. Returns the archive count.
    """
    location = Location(records.sparkSession, folder)
    if location.exists():
        raise FileExistsError(f"{folder} already exists.")
    with draft_folder(records.sparkSession, folder) as staging_dir:
        write = partial(
            _write_staged_archives, drafts=staging_dir, archive_bytes=archive_bytes
        )
        archive_names = save(records.select("record").mapInArrow(write, "name string"))
        publish = partial(
            _publish_archives, drafts=staging_dir, folder=location.qualified()
        )
        return get_row_bound(save(archive_names.mapInArrow(publish, "name string")))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in ``folder`` into one row per record.

    A block containing an HTTP message is split into its header, ``http``, and its ``payload``; any
    other block is entirely payload. Missing header fields are null. Archives are streamed, and a
    corrupt archive raises an error that includes its path.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    records = files.select("path").mapInArrow(
        _read_archives, from_arrow_schema(_RAW_RECORD_SCHEMA)
    )

    def header_values(name: str) -> Column:
        return F.regexp_extract_all(
            "header", F.lit(rf"\n(?i:{name}):[ \t]*([^\r\n]*[^\s])")
        )

    return records.select(
        "archive",
        F.get(header_values("WARC-Record-ID"), 0).alias("record_id"),
        F.lower(F.get(header_values("WARC-Type"), 0)).alias("record_type"),
        F.get(header_values("WARC-Target-URI"), 0).alias("target_uri"),
        F.get(header_values("WARC-Date"), 0).try_cast("timestamp").alias("date"),
        header_values("WARC-Concurrent-To").alias("concurrent_to"),
        F.get(header_values("WARC-Refers-To"), 0).alias("refers_to"),
        "header",
        "http",
        "payload",
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``response``, ``requests`` and ``metadata``.

    Each response, revisit or resource record defines a capture. A request or metadata record is
    assigned to the nearest capture, following references in either direction, with ties broken by
    lowest id. Orphan records get a null ``response``; they are grouped if they reference the same
    missing record and otherwise get their own row. Other record types and records without an id
    are dropped, and duplicate ids are deduplicated.

    Nested records keep all their columns, so drop the payloads first if they are not needed.
    """
    is_capture_record = f"record_id IS NOT NULL AND ({_IS_RESPONSE_RECORD} OR record_type IN ('request', 'metadata'))"
    records = save(records.where(is_capture_record))
    assignments = _propagate_capture_ids(records)
    capture_id = F.coalesce(
        "capture_id", F.array_min("record.concurrent_to"), "record_id"
    )
    nested = records.select("record_id", F.struct("*").alias("record"))
    unique_records = nested.groupBy("record_id").agg(F.min("record").alias("record"))
    return (
        unique_records.join(assignments, "record_id", "left")
        .groupBy(capture_id.alias("capture_id"))
        .agg(F.sort_array(F.collect_list("record")).alias("parts"))
        .selectExpr(
            "capture_id",
            f"get(filter(parts, part -> part.{_IS_RESPONSE_RECORD}), 0) AS response",
            "filter(parts, part -> part.record_type = 'request') AS requests",
            "filter(parts, part -> part.record_type = 'metadata') AS metadata",
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, the capture that a revisit refers to, or null if there is none."""
    keyed_captures = captures.withColumn(
        "_stored",
        F.expr("if(response.record_type = 'revisit', response.refers_to, NULL)"),
    )
    originals = captures.select(
        F.col("capture_id").alias("_stored"), F.struct("*").alias("original")
    )
    resolved = salted_join(
        keyed_captures.where("_stored IS NOT NULL"), originals, "_stored"
    )
    non_revisits = keyed_captures.where("_stored IS NULL")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop("_stored")


def _propagate_capture_ids(records: DataFrame) -> DataFrame:
    """Propagate each response's id breadth-first along ``concurrent_to`` edges."""
    references = records.selectExpr("record_id", "explode(concurrent_to) AS other")
    edges = references.unionByName(
        references.selectExpr("other AS record_id", "record_id AS other")
    )
    unassigned = records.where(f"NOT {_IS_RESPONSE_RECORD}").select("record_id")
    edges = edges.join(unassigned, "record_id", "left_semi")
    responses = records.where(_IS_RESPONSE_RECORD).selectExpr(
        "record_id", "record_id AS capture_id"
    )
    frontier = assignments = responses.distinct()
    while True:
        candidates = salted_join(
            edges, frontier.toDF("other", "capture_id"), "other", "inner"
        )
        frontier = save(
            candidates.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
        )
        assignments = assignments.unionByName(frontier)
        edges = save(edges.join(frontier, "record_id", "left_anti"))
        if not get_row_bound(frontier) or not get_row_bound(edges):
            return assignments


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map the ``page_id`` of each duplicate payload to the ``stored`` page that holds it."""
    digests = save(
        pages.where(F.length("payload") >= min_bytes).selectExpr(
            "page_id", "uri", "unhex(sha2(payload, 256)) AS digest"
        )
    )
    canonical_pages = digests.groupBy("digest").agg(
        F.max(F.struct("page_id", "uri")).alias("stored"), F.count("*").alias("n_pages")
    )
    duplicates = salted_join(
        digests, canonical_pages.where("n_pages > 1"), "digest", "inner"
    )
    return duplicates.where("page_id != stored.page_id").select("page_id", "stored")


def _record_id(name: str, page_id: Column, captured_at: str) -> Column:
    """Build a name-based UUID, so that record ids are deterministic across task retries."""
    digest = F.md5(F.concat(F.lit(f"{name} {captured_at} "), page_id))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_header(first_line: Column, fields: dict[str, Column]) -> Column:
    """Serialise a header as its first line, its non-null fields and a trailing blank line."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat_ws("\r\n", first_line, *lines, F.lit("\r\n")).cast("binary")


def _write_staged_archives(
    batches: Iterator[pa.RecordBatch], drafts: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem = file_system(drafts)[0]
    staging_dir = open_drafts(drafts)
    records = (record.as_py() for batch in batches for record in batch["record"])
    members = (gzip.compress(record, compresslevel=4, mtime=0) for record in records)
    for first_member in members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{staging_dir}/{name}", None, 1 << 20
        ) as archive:
            for member in itertools.chain([first_member], members):
                archive.write(member)
                if archive.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"name": [name]})


def _publish_archives(
    batches: Iterator[pa.RecordBatch], drafts: str, folder: str
) -> Iterator[pa.RecordBatch]:
    (filesystem, target_dir), staging_dir = file_system(folder), open_drafts(drafts)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if (
                filesystem.get_file_info(f"{target_dir}/{name}").type
                == fs.FileType.NotFound
            ):
                filesystem.move(f"{staging_dir}/{name}", f"{target_dir}/{name}")
        yield batch


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    archives = (archive for batch in batches for archive in batch["path"].to_pylist())
    records = itertools.chain.from_iterable(map(_read_archive, archives))
    return iter_bounded_batches(records, _RAW_RECORD_SCHEMA)


def _read_archive(archive: str) -> Iterator[dict]:
    filesystem, path = file_system(archive)
    try:
        with io.BufferedReader(filesystem.open_input_stream(path), 1 << 20) as stream:
            for first_line in filter(bytes.strip, stream):
                yield {"archive": archive, **_read_record(first_line, stream)}
    except (OSError, ValueError) as error:
        raise OSError(f"{archive} cannot be read: {error}") from error


def _read_record(first_line: bytes, stream: io.BufferedReader) -> dict:
    header = first_line + b"".join(itertools.takewhile(bytes.strip, stream))
    length_match = _CONTENT_LENGTH.search(header)
    if not header.startswith(b"WARC/") or not length_match:
        raise ValueError("a record lacks its version or length")
    block = stream.read(int(length_match[1]))
    if len(block) < int(length_match[1]):
        raise ValueError("the last record is cut off")
    http_header = None
    if _HTTP_CONTENT_TYPE.search(header):
        head, *body = _BLANK_LINE.split(block, maxsplit=1)
        http_header = head.decode(errors="replace")
        block = b"".join(body)
    unfolded = header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    return {
        "header": unfolded.decode(errors="replace"),
        "http": http_header,
        "payload": block,
    }
