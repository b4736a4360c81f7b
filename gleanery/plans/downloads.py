"""Download files outside a harvest, from a URL list or to restore a store's missing documents."""

from pyspark.sql import DataFrame

from gleanery.operators.attachments import build_document_tables
from gleanery.plans.live_crawl import load_crawl_from_log
from gleanery.reports.documents import explode_catalog_attachments, reconcile_store
from gleanery.scale.joins import salted_join, prefilter_by_keys, split_by_key_filter
from gleanery.scale.ordering import first_per_key
from gleanery.scale.scratch import new_folder_path, materialize, get_row_bound
from gleanery.sources.chunks import compute_stored_file_stats
from gleanery.sources.fetch import Pace, fetch_urls
from gleanery.sources.store import DataFolder, Store
from gleanery.sources.transports import Transport
from gleanery.tables import (
    CAPTURE_CHUNKS,
    CAPTURES,
    CATALOG,
    DOCUMENTS,
    TRANSFERS,
    Table,
)

_IS_STORED = "http_status <=> 200"


def download_files(
    urls_df: DataFrame, store: Store, transport: Transport, fetch_config: Pace = Pace()
) -> int:
    """Download each ``url`` whose file is not in ``store`` and return the number of requests.

    A status 200 response body of any size is stored in chunks of ``fetch_config.chunk_bytes``.
    Interrupted transfers are resumed, and their chunks are valid only if the transfer completes.
    """
    urls_df = materialize(urls_df.select("url").distinct())
    stored_df = store.read_buckets(CAPTURES).near(urls_df, "url").filter(_IS_STORED)
    return fetch_urls(
        urls_df.join(stored_df, "url", "left_anti"),
        store,
        transport,
        fetch_config,
        "file",
    )


def get_download_results(store: Store) -> DataFrame:
    """Return the latest download result for each ``url``, with stats read from the stored file.

    ``outcome`` is ``stored``, ``refused`` (an ``http_status`` other than 200), or, if there is an
    ``error``, ``broken`` or ``unreachable``. ``bytes_received`` is the total over ``n_requests``.
    ``n_chunks``, ``n_bytes`` and ``sha256`` are null for a file that is not stored.
    """
    captures_df = store.read(CAPTURES)
    latest_df = first_per_key(
        captures_df.select("url", "capture_id", "http_status", "error"),
        "url",
        ["-capture_id"],
    )
    files_df = captures_df.filter(_IS_STORED).selectExpr(
        "capture_id", "coalesce(body, X'') AS content"
    )
    file_stats_df = compute_stored_file_stats(
        files_df, store.read_if_any(CAPTURE_CHUNKS), "capture_id"
    )
    for details_df in (file_stats_df, store.read(TRANSFERS)):
        latest_df = latest_df.join(details_df, "capture_id", "left")
    return latest_df.selectExpr(
        "url",
        f"CASE WHEN {_IS_STORED} THEN 'stored' WHEN error IS NULL THEN 'refused'"
        " WHEN n_requests > 1 THEN 'broken' ELSE 'unreachable' END AS outcome",
        "http_status",
        "error",
        "coalesce(n_requests, 1) AS n_requests",
        "coalesce(bytes_received, n_bytes, 0) AS bytes_received",
        *file_stats_df.columns[1:],
    )


def repair_documents(
    store: Store, transport: Transport, fetch_config: Pace = Pace()
) -> DataFrame:
    """Re-download missing or empty cataloged documents from their first cataloged URL.

    Return each cataloged or stored ``path`` with that ``url`` and an ``outcome``: ``untouched``
    (no repair needed), ``no_url``, ``unreachable``, ``refused`` (a status other than 200) or
    ``restored``. The catalog and all other documents are left unchanged.
    """
    catalog_df = store.read(CATALOG)
    states_df = materialize(
        reconcile_store(catalog_df, store.read(DOCUMENTS)).select("path", "state")
    )
    damaged_df = materialize(states_df.filter("state IN ('missing', 'empty')"))
    links_df = prefilter_by_keys(
        explode_catalog_attachments(catalog_df, "item_url").filter("url != ''"),
        "path",
        damaged_df,
    )
    first_links_df = first_per_key(links_df, "path", ["item_index", "position"])
    requests_df = materialize(
        damaged_df.join(first_links_df.select("path", "url", "item_url"), "path")
    )

    crawl_log = Store(store.spark, new_folder_path(store.spark, "repair"))
    fetch_urls(requests_df, crawl_log, transport, fetch_config, "file")
    crawl = load_crawl_from_log(crawl_log)
    responses_df = materialize(
        salted_join(requests_df, crawl.files(requests_df, "url", measured=True), "url")
    )
    restored_df = materialize(
        responses_df.filter(f"{_IS_STORED} AND (state = 'missing' OR n_bytes > 0)")
    )
    if get_row_bound(restored_df):
        empty_paths_df = restored_df.filter("state = 'empty'").select("path")
        _replace_empty_documents(
            materialize(empty_paths_df),
            build_document_tables(restored_df, crawl),
            store,
        )

    return states_df.join(responses_df.drop("state"), "path", "left").selectExpr(
        "path",
        "url",
        "CASE WHEN state IN ('ok', 'orphan') THEN 'untouched' WHEN url IS NULL THEN 'no_url'"
        f" WHEN capture_id IS NULL THEN 'unreachable' WHEN {_IS_STORED} THEN 'restored'"
        " ELSE 'refused' END AS outcome",
    )


def _replace_empty_documents(
    empty_paths_df: DataFrame, tables: dict[Table, DataFrame], store: Store
) -> None:
    """Commit ``tables``, rewriting existing folders to drop the rows in ``empty_paths_df``."""

    def contains_empty_document(folder: DataFolder) -> bool:
        paths_df = store.read_parts(DOCUMENTS, folder.path).select("path")
        return (
            not prefilter_by_keys(paths_df, "path", empty_paths_df)
            .join(empty_paths_df, "path")
            .isEmpty()
        )

    stale_folders = (
        list(filter(contains_empty_document, store.parts(DOCUMENTS)))
        if get_row_bound(empty_paths_df)
        else []
    )
    if stale_folders:
        existing_df = store.read_parts(
            DOCUMENTS, *(folder.path for folder in stale_folders)
        )
        candidates_df, unmatched_df = split_by_key_filter(
            existing_df, "path", empty_paths_df
        )
        retained_df = unmatched_df.unionByName(
            candidates_df.join(empty_paths_df, "path", "left_anti")
        )
        tables = tables | {DOCUMENTS: tables[DOCUMENTS].unionByName(retained_df)}
    store.publish(store.write_all(tables), replaced=stale_folders)
