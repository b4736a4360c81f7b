"""Harvest scholarly repositories into a catalog, records and documents."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery import tables, wording
from gleanery.operators.captures import Crawl
from gleanery.operators.frontier import build_listing_frontier
from gleanery.plans import (
    delivery,
    downloads,
    live,
    metadata_store,
    migration,
    page_store,
    worksheets,
)
from gleanery.plans.document_folder import load_document_folder
from gleanery.plans.harvest import run_harvest
from gleanery.plans.ledger import Ledger
from gleanery.plans.live_crawl import Patience
from gleanery.plans.restart import GaveUpError, Retry, harvest_in_batches
from gleanery.plans.staged import append_staged
from gleanery.profiles import REPOSITORY_PROFILE, Profile
from gleanery.queries.registry import QUERIES
from gleanery.reports.catalog import search_catalog
from gleanery.session import build_session
from gleanery.sources import compaction, folders
from gleanery.sources.fetch import Pace
from gleanery.sources.inputs import BadInputError, read_table
from gleanery.sources.store import Store
from gleanery.sources.transports import HttpTransport
from gleanery.streaming import fetches, sightings
from gleanery.streaming.harvest import start_harvest_stream
from gleanery.streaming.pages import load_incremental_crawl, track_pages
from gleanery.streaming.runner import read_file_stream

# Each command function's keyword parameters become CLI options, and its docstring the help text.
_COMMANDS: list[Callable[..., None]] = []


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS.append(function)
    return function


@_command
def harvest(
    spark: SparkSession,
    *,
    sources: str,
    captures: str,
    store: str,
    from_start: bool = False,
    profile: Profile = REPOSITORY_PROFILE,
) -> None:
    """Create or extend the store's catalog from captured pages in a single batch."""
    print(
        f"{run_harvest(spark, sources, captures, store, profile, from_start)} publications added"
    )


@_command
def harvest_saving(
    spark: SparkSession,
    *,
    sources: str,
    captures: str,
    store: str,
    run: str,
    saves: int = 10,
    from_start: bool = False,
    attempts: int = Retry.attempts,
    wait: float = Retry.wait,
    profile: Profile = REPOSITORY_PROFILE,
) -> None:
    """Harvest in separately committed batches, retrying on failure. Reuse a run name to resume."""

    def run_attempt() -> None:
        crawl = page_store.open_crawl(spark, captures, profile)
        listings_df = read_table(spark, sources, tables.LISTING_SOURCES)
        harvest_in_batches(
            listings_df, crawl, Store(spark, store), run, saves, from_start
        )

    Retry(attempts, wait).run(run_attempt)


@_command
def harvest_live(
    spark: SparkSession,
    *,
    sources: str,
    store: str,
    run: str,
    saves: int = live.DEFAULT_NUM_BATCHES,
    from_start: bool = False,
    pause: float = Pace.pause,
    timeout: float = Pace.timeout,
    url_attempts: int = Patience.url.attempts,
    url_wait: float = Patience.url.wait,
    host_attempts: int = Patience.host.attempts,
    host_wait: float = Patience.host.wait,
    dead_hosts: str = "",
    profile: Profile = REPOSITORY_PROFILE,
) -> None:
    """Fetch and harvest the sources, retrying during outages. Reuse a run name to resume."""
    retry_policy = Patience(
        Retry(url_attempts, url_wait),
        Retry(host_attempts, host_wait),
        tuple(dead_hosts.split(",")),
    )
    listings_df = read_table(spark, sources, tables.LISTING_SOURCES)
    fetch_config = Pace(pause, timeout)
    live.harvest_live(
        listings_df,
        Store(spark, store),
        run,
        HttpTransport(),
        saves=saves,
        from_start=from_start,
        pace=fetch_config,
        patience=retry_policy,
        profile=profile,
    )


@_command
def download(
    spark: SparkSession,
    *,
    urls: str,
    store: str,
    pause: float = Pace.pause,
    timeout: float = Pace.timeout,
    chunk_bytes: int = Pace.chunk_bytes,
    to: str = "",
) -> None:
    """Download the files listed in a Parquet table's url column and report the results."""
    target_store = Store(spark, store)
    fetch_config = Pace(pause, timeout, chunk_bytes=chunk_bytes)
    downloads.download_files(
        spark.read.parquet(urls), target_store, HttpTransport(), fetch_config
    )
    _write_or_show(downloads.get_download_results(target_store), to)


@_command
def repair(
    spark: SparkSession,
    *,
    store: str,
    pause: float = Pace.pause,
    timeout: float = Pace.timeout,
    to: str = "",
) -> None:
    """Re-download cataloged documents that are missing or empty and report the outcomes."""
    outcomes_df = downloads.repair_documents(
        Store(spark, store), HttpTransport(), Pace(pause, timeout)
    )
    _write_or_show(outcomes_df.filter("outcome != 'untouched'"), to)


@_command
def compact(spark: SparkSession, *, store: str) -> None:
    """Compact the catalog, records, documents and rejects from many commits into larger files."""
    compaction.compact(Store(spark, store), *tables.HARVEST_TABLES, tables.PAGE_STORE)


@_command
def append(
    spark: SparkSession, *, staged: str, metadata: str, captures: str, store: str
) -> None:
    """Commit staged items, with their saved records and captured files, to the catalog."""
    n_added = append_staged(
        read_table(spark, staged, tables.STAGED_ITEMS),
        read_table(spark, metadata, tables.METADATA_ROWS),
        page_store.open_crawl(spark, captures),
        Store(spark, store),
    )
    print(f"{n_added} publications added")


@_command
def adopt(
    spark: SparkSession,
    *,
    store: str,
    catalog: str = "",
    documents: str = "",
    record_files: str = "",
    sources: str = "",
    captures: str = "",
    staged: str = "",
) -> None:
    """Initialize store tables from existing Parquet tables without copying the data."""
    table_paths = {
        tables.CATALOG: catalog,
        tables.DOCUMENTS: documents,
        tables.METADATA_FILES: record_files,
        tables.LISTING_SOURCES: sources,
        tables.CAPTURES: captures,
        tables.STAGED_ITEMS: staged,
    }
    Store(spark, store).adopt(
        {table: path for table, path in table_paths.items() if path}
    )


@_command
def merge_sheet(spark: SparkSession, *, csv: str, source_id: int, store: str) -> None:
    """Merge one source's legacy CSV worksheet into the catalog."""
    sheet_df = worksheets.read_sheet(spark, csv).withColumn(
        "source_id", F.lit(source_id)
    )
    print(
        f"{worksheets.merge_sheets(sheet_df, Store(spark, store))} publications added"
    )


@_command
def migrate(
    spark: SparkSession,
    *,
    csv: str,
    source_id: int,
    folder: str,
    store: str,
    to: str = "",
) -> None:
    """Migrate a worksheet with FOLDER/doc and FOLDER/metadato, and list unmatched record files."""
    sheet_df = worksheets.read_sheet(spark, csv).withColumn(
        "source_id", F.lit(source_id)
    )
    files_df = folders.read_folder(spark, folder, wording.RECORD_FOLDER)
    target_store = Store(spark, store)
    load_document_folder(folder, target_store)
    print(f"{migration.migrate(sheet_df, files_df, target_store)} publications added")
    _write_or_show(migration.get_unattached_files(target_store), to)


@_command
def load_documents(spark: SparkSession, *, folder: str, store: str) -> None:
    """Load the files in FOLDER/doc into the store so they are not downloaded again."""
    load_document_folder(folder, Store(spark, store))


@_command
def load_records(spark: SparkSession, *, folder: str, store: str) -> None:
    """Load the pipe-delimited record files in FOLDER/metadato as a table of rows and cells."""
    files_df = folders.read_folder(spark, folder, wording.RECORD_FOLDER)
    metadata_store.load_record_files(files_df, Store(spark, store))


@_command
def refresh_records(
    spark: SparkSession,
    *,
    sources: str,
    captures: str,
    store: str,
    profile: Profile = REPOSITORY_PROFILE,
) -> None:
    """Refresh the stored record rows used by the author and subject queries."""
    frontier = build_listing_frontier(
        read_table(spark, sources, tables.LISTING_SOURCES)
    )
    crawl = page_store.open_crawl(spark, captures, profile)
    metadata_store.refresh_records(frontier, crawl, Store(spark, store))


@_command
def merge_captures(spark: SparkSession, *, captures: str, store: str) -> None:
    """Upsert captures by URL into a page store, which can then be passed as --captures."""
    page_store.merge_captures(
        read_table(spark, captures, tables.CAPTURES), Store(spark, store)
    )


@_command
def export(
    spark: SparkSession,
    *,
    store: str,
    to: str,
    parts: str = ",".join(delivery.PARTS),
    shorten_names: bool = False,
) -> None:
    """Export a harvest as a worksheet and individual files, or update an existing export."""
    delivery.deliver(Store(spark, store), to, parts.split(","), shorten_names)


@_command
def stream_harvest(
    spark: SparkSession,
    *,
    listings: str,
    captures: str,
    store: str,
    checkpoint: str,
    every: str = "",
    profile: Profile = REPOSITORY_PROFILE,
) -> None:
    """Harvest listing pages as they arrive in a folder. Without --every, stop when caught up."""

    def open_crawl() -> Crawl:
        return load_incremental_crawl(spark, captures, checkpoint, profile)

    pages_stream = read_file_stream(spark, listings, tables.LISTING_PAGES)
    start_harvest_stream(
        pages_stream, open_crawl, Store(spark, store), checkpoint, every
    ).awaitTermination()


@_command
def watch(
    spark: SparkSession,
    *,
    what: str,
    store: str,
    checkpoint: str,
    captures: str = "",
    staged: str = "",
    every: str = "",
) -> None:
    """Run a streaming job: pages, url-states, fetch-health, new-titles or download-progress."""
    target_store = Store(spark, store)
    input_loaders = {
        "captures": lambda: read_file_stream(spark, captures, tables.CAPTURES),
        "staged": lambda: read_file_stream(spark, staged, tables.STAGED_ITEMS),
        "catalog": lambda: Ledger(target_store).holdings,
    }
    jobs = {
        "pages": (track_pages, ["captures"]),
        "url-states": (fetches.track_url_states, ["captures"]),
        "fetch-health": (fetches.track_fetch_health, ["captures"]),
        "new-titles": (sightings.announce_new_titles, ["staged", "catalog"]),
        "download-progress": (
            sightings.track_download_progress,
            ["staged", "captures"],
        ),
    }
    start_job, required_inputs = _parse_choice(jobs, what)
    if missing := [
        name
        for name in required_inputs
        if dict(captures=captures, staged=staged).get(name) == ""
    ]:
        raise BadInputError(f"{what} needs --{' and --'.join(missing)}")
    start_job(
        *[input_loaders[name]() for name in required_inputs],
        target_store,
        checkpoint,
        every,
    ).awaitTermination()


@_command
def search(
    spark: SparkSession,
    *,
    store: str,
    words: str,
    first_year: int = 0,
    last_year: int = 9999,
    to: str = "",
) -> None:
    """Find cataloged publications matching all search words; show them or write them as Parquet."""
    catalog_df = Store(spark, store).read(tables.CATALOG)
    _write_or_show(search_catalog(catalog_df, words, first_year, last_year), to)


@_command
def query(spark: SparkSession, *, name: str, data: str, to: str = "") -> None:
    """Run a named query on a table folder or a store; show the result or write it as Parquet."""
    _write_or_show(_parse_choice(QUERIES, name)(spark, data), to)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (by default, the process arguments) and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gleanery").setLevel(logging.INFO)
    try:
        options.pop("command")(build_session(), **options)
    except (BadInputError, GaveUpError) as exc:
        raise SystemExit(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gleanery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=function)
        for param in list(inspect.signature(function).parameters.values())[1:]:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_get_argument_kwargs(param)
            )
    return parser


def _get_argument_kwargs(param: inspect.Parameter) -> dict:
    if param.annotation is bool:
        return dict(action="store_true")
    arg_type = _profile_file if param.annotation is Profile else param.annotation
    return dict(
        type=arg_type, required=param.default is param.empty, default=param.default
    )


def _profile_file(path: str) -> Profile:
    try:
        return Profile(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _parse_choice(choices: dict, name: str):
    if name not in choices:
        raise BadInputError(f"{name!r} is none of: {', '.join(choices)}")
    return choices[name]


def _write_or_show(df: DataFrame, path: str) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=60)
