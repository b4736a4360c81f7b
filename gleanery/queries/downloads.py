"""Queries for attachment links, storage paths and download outcomes."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions import urls
from gleanery.operators import admission, attachments, captures
from gleanery.plans.staged import download_staged
from gleanery.queries.common import (
    CHOSEN_LINKS_SQL,
    IDENTIFIED_SIGHTINGS_SQL,
    KEPT_CAPTURES_SQL,
    load_identified_sightings,
    load,
    load_crawl,
    load_existing_keys,
    create_store_from_tables,
)
from gleanery.reports.documents import with_size_and_digest
from gleanery.scale.scratch import materialize
from gleanery.tables import CAPTURES, CATALOG, DOCUMENTS, SIGHTING_ORDER, STAGED_ITEMS

_LINKS = ("primary_links", "fallback_links")


def choose_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each sighting's primary file links, or its fallback links if it has none."""
    sightings = admission.sightings(load(spark, data_dir, STAGED_ITEMS), *_LINKS)
    return attachments.choose_attachments(sightings, "sighting_id")


CHOOSE_ATTACHMENTS_SQL = CHOSEN_LINKS_SQL


def filter_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected links whose URL ends with a video file extension."""
    links = attachments.choose_attachments(
        load(spark, data_dir, STAGED_ITEMS), "sighting_id"
    )
    return links.filter(urls.is_video("url")).drop("from_fallback").distinct()


FILTER_VIDEOS_SQL = f"""
SELECT sighting_id, ordinal, url FROM ({CHOSEN_LINKS_SQL})
WHERE right(url, 4) IN ('.mp4', '.avi', '.mov', '.wmv', '.flv')
"""


def url_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file extension of each distinct attachment URL."""
    link_arrays = load(spark, data_dir, STAGED_ITEMS).selectExpr(
        "explode(array(primary_links, fallback_links)) AS links"
    )
    distinct_urls = (
        link_arrays.selectExpr("explode(links) AS url")
        .filter("url IS NOT NULL")
        .distinct()
    )
    return distinct_urls.withColumn("ext", urls.extension("url"))


def download_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's received and declared sizes, and add the catalog status message."""
    return captures.get_download_sizes(load(spark, data_dir, CAPTURES))


DOWNLOAD_SIZES_SQL = f"""
SELECT url, body_bytes AS n_bytes, content_length,
       printf('%.2f MB descargados de ', body_bytes / 1048576)
           || coalesce(printf('%.2f MB', content_length / 1048576), 'tamaño desconocido') AS status,
       coalesce(body_bytes < content_length, false) AS is_short
FROM ({KEPT_CAPTURES_SQL}) WHERE http_status = 200 AND html IS NULL
"""


def storage_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage path for each selected link of a titled sighting."""
    links = attachments.choose_attachments(
        load_identified_sightings(spark, data_dir, *_LINKS), "sighting_id", "stem"
    )
    return attachments.with_storage_path(links)


STORAGE_PATHS_SQL = f"""
SELECT sighting_id, ordinal, url, from_fallback, 'doc/' || stem || '_doc_' || ordinal AS path
FROM ({CHOSEN_LINKS_SQL}) JOIN ({IDENTIFIED_SIGHTINGS_SQL}) USING (sighting_id)
"""


def plan_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selected link with its storage path and whether a document exists there."""
    sightings = load_identified_sightings(spark, data_dir, *_LINKS)
    existing_keys = load_existing_keys(spark, data_dir, DOCUMENTS)
    return attachments.plan_downloads(sightings, existing_keys, "sighting_id")


PLAN_DOWNLOADS_SQL = f"""
SELECT *, path IN (SELECT path FROM stored_assets) AS already_stored FROM ({STORAGE_PATHS_SQL})
"""


def download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each titled sighting's attachments in order, as downloaded, already stored or failed."""
    sightings = materialize(
        load_identified_sightings(spark, data_dir, *_LINKS, *SIGHTING_ORDER)
    )
    store = create_store_from_tables(spark, data_dir, DOCUMENTS)
    outcomes = download_staged(
        sightings, load_crawl(spark, data_dir), store, keep_documents=False
    )
    return attachments.with_attachments(
        sightings.select("sighting_id"), outcomes, "sighting_id"
    )


def write_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the attachments of all titled sightings and list the stored documents."""
    sightings = load_identified_sightings(spark, data_dir, *_LINKS, *SIGHTING_ORDER)
    store = create_store_from_tables(spark, data_dir, DOCUMENTS)
    download_staged(sightings, load_crawl(spark, data_dir), store)
    return with_size_and_digest(store.read(DOCUMENTS)).select(
        "path", "item_url", "n_bytes", "sha256"
    )


def collect_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attachment lists that the next append would record, as a dry run."""
    sightings = materialize(
        load_identified_sightings(spark, data_dir, *_LINKS, *SIGHTING_ORDER)
    )
    existing_keys = load_existing_keys(spark, data_dir, CATALOG, DOCUMENTS)
    new_items = admission.accept_new(sightings, existing_keys, SIGHTING_ORDER)
    planned_downloads = attachments.plan_downloads(
        new_items, existing_keys, "item_index"
    )
    outcomes = attachments.resolve_download_outcomes(
        planned_downloads, load_crawl(spark, data_dir), ["item_index"]
    )
    return attachments.with_attachments(
        new_items.select("item_index", "item_url"), outcomes, "item_index"
    )
