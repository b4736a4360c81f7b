"""Schema definitions for every table that the jobs read or write."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def make_struct_type(**columns: DataType) -> StructType:
    """Build a struct type from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and column types. Tables with a ``key`` are upserted; others are append-only.

    Compaction sorts by ``order``; tables that hold whole pages or files omit it to avoid shuffling
    them. ``optional`` columns may be missing from an input. Tables looked up by a string column set
    ``buckets`` to that column and a row weight (the size of one row relative to an ordinary row).
    """

    name: str
    types: dict[str, DataType]
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    buckets: tuple[str, int] | None = None

    @property
    def schema(self) -> StructType:
        return make_struct_type(**self.types)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def versioned(self) -> "Table":
        """Return the stored table definition. Keyed tables add the ``_batch`` that wrote each row."""
        return Table(self.name, dict(self.types, _batch=LONG)) if self.key else self


# The order in which a crawl discovers links. It determines which duplicate is kept and its index.
CRAWL_ORDER = ("source_id", "listing_offset", "link_pos")
SIGHTING_ORDER = (*CRAWL_ORDER, "sighting_id")
CAPTURE_ORDER = ("fetched_at", "capture_id")

# Crawl inputs and outputs.

LISTING_SOURCES = Table(
    "listing_sources", dict(source_id=LONG, url_template=STRING, last_offset=LONG)
)
CAPTURES = Table(
    "captures",
    dict(
        capture_id=LONG,
        url=STRING,
        host=STRING,
        fetched_at=TIMESTAMP,
        final_url=STRING,
        http_status=INT,
        content_length=LONG,
        html=STRING,
        body=BINARY,
        error=STRING,
    ),
    buckets=("url", 20),
)
CAPTURE_CHUNKS = Table(
    "capture_chunks",
    dict(capture_id=LONG, chunk_no=LONG, content=BINARY, n_bytes=LONG, sha256=STRING),
)
TRANSFERS = Table(
    "transfers", dict(capture_id=LONG, n_requests=LONG, bytes_received=LONG)
)
REDIRECTS = Table("redirects", dict(url=STRING, wanted_url=STRING, n_redirects=INT))
HOSTS_DOWN = Table("hosts_down", dict(host=STRING, url=STRING))
LISTING_PAGES = Table(
    "listing_pages", dict(source_id=LONG, listing_offset=LONG, **CAPTURES.types)
)
PAGE_STORE = Table("page_store", CAPTURES.types, key=("url",), buckets=CAPTURES.buckets)
PAGES = Table("pages", dict(page_id=LONG, url=STRING, html=STRING))
STAGED_ITEMS = Table(
    "staged_items",
    dict(
        sighting_id=LONG,
        source_id=LONG,
        listing_offset=LONG,
        link_pos=INT,
        listing_url=STRING,
        seen_at=TIMESTAMP,
        item_url=STRING,
        title=STRING,
        abstract=STRING,
        uri=STRING,
        record_url=STRING,
        authors=STRING_ARRAY,
        collections=STRING_ARRAY,
        primary_links=STRING_ARRAY,
        fallback_links=STRING_ARRAY,
    ),
)

# Tables persisted by a harvest.

ATTACHMENT = make_struct_type(
    ordinal=INT, path=STRING, ext=STRING, url=STRING, status=STRING
)
CATALOG = Table(
    "catalog_rows",
    dict(
        item_index=LONG,
        source_id=LONG,
        identifier=STRING,
        title=STRING,
        authors=STRING,
        abstract=STRING,
        collections=STRING,
        date_issued=STRING,
        listing_url=STRING,
        item_url=STRING,
        uri=STRING,
        metadata_path=STRING,
        attachments=ArrayType(ATTACHMENT),
    ),
    order=("item_index",),
)
DOCUMENTS = Table(
    "stored_assets",
    dict(
        path=STRING,
        item_url=STRING,
        stored_at=TIMESTAMP,
        content=BINARY,
        n_bytes=LONG,
        sha256=STRING,
    ),
    optional=("n_bytes", "sha256"),
)
DOCUMENT_CHUNKS = Table(
    "document_chunks", dict(path=STRING, chunk_no=LONG, content=BINARY)
)
RECORD_TEXTS = Table(
    "record_texts", dict(path=STRING, item_url=STRING, content=STRING), order=("path",)
)
DISPLACED_RECORDS = Table("displaced_records", dict(path=STRING, item_url=STRING))
FAILED_DOWNLOADS = Table(
    "failed_downloads",
    dict(item_url=STRING, ordinal=INT, path=STRING, url=STRING, http_status=INT),
)
REJECTS = Table(
    "rejects",
    dict(
        source_id=LONG,
        listing_offset=LONG,
        link_pos=INT,
        stage=STRING,
        url=STRING,
        reason=STRING,
    ),
    order=CRAWL_ORDER,
)
TAKEN_KEYS = Table(
    "taken_keys",
    dict(kind=STRING, key=STRING),
    order=("kind", "key"),
    buckets=("key", 1),
)
RESUME_POINTS = Table(
    "resume_points",
    dict(source_id=LONG, last_index=LONG, start_offset=LONG),
    key=("source_id",),
)
PLANNED_PAGES = Table(
    "planned_pages",
    dict(run=STRING, save=INT, source_id=LONG, listing_offset=LONG, listing_url=STRING),
)

# Full metadata records, as rows and as files written by earlier harvests.

METADATA_ROWS = Table(
    "metadata_rows",
    dict(
        item_url=STRING,
        row_no=INT,
        host=STRING,
        label=STRING,
        value=STRING,
        lang=STRING,
    ),
)
METADATA_STORE = Table(
    "metadata_store",
    dict(METADATA_ROWS.types, origin=STRING),
    key=("item_url",),
    order=("item_url", "row_no"),
)
METADATA_FILES = Table(
    "metadata_files", dict(path=STRING, modified_at=TIMESTAMP, content=STRING)
)
RECORD_CELLS = Table("record_cells", dict(path=STRING, row_no=INT, cells=STRING_ARRAY))
RECORD_LINES = Table(
    "record_lines",
    dict(
        stem=STRING,
        item_url=STRING,
        row_no=INT,
        label=STRING,
        value=STRING,
        lang=STRING,
    ),
)
MALFORMED_FILES = Table("malformed_files", dict(path=STRING, reason=STRING))

HARVEST_TABLES = (
    CATALOG,
    METADATA_STORE,
    RECORD_TEXTS,
    DISPLACED_RECORDS,
    DOCUMENTS,
    DOCUMENT_CHUNKS,
    FAILED_DOWNLOADS,
    REJECTS,
    TAKEN_KEYS,
    RESUME_POINTS,
)

# Catalogs stored as worksheets.

SHEET_ROWS = Table("sheet_rows", dict(source_id=LONG, row_no=INT, cells=STRING_ARRAY))
SHEET_CATALOG = Table("sheet_catalog", dict(CATALOG.types, row_no=INT))
SHEET_QUARANTINE = Table("sheet_quarantine", dict(SHEET_ROWS.types, reason=STRING))
SHEET_ORIGINS = Table("sheet_origins", dict(item_index=LONG, sheet_row_no=INT))
MIGRATED_ITEMS = Table(
    "migrated_items",
    dict(item_index=LONG, item_url=STRING, metadata_path=STRING, state=STRING),
)
MIGRATED_FILES = Table("migrated_files", dict(path=STRING))
SHEET_OVERFLOW = Table(
    "sheet_overflow",
    dict(
        item_index=LONG,
        position=INT,
        **{field.name: field.dataType for field in ATTACHMENT}
    ),
)
