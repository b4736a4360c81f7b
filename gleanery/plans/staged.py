"""Load staged sightings into the catalog, for workers that did not store the raw pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import text
from gleanery.operators import attachments, metadata
from gleanery.operators.admission import accept_new, get_titled_sightings
from gleanery.operators.captures import Crawl
from gleanery.operators.holdings import ExistingKeys
from gleanery.plans.harvest import (
    catalog_rows,
    build_download_tables,
    resolve_attachment_outcomes,
)
from gleanery.plans.ledger import Ledger
from gleanery.scale.joins import prefilter_by_keys
from gleanery.scale.scratch import materialize, get_row_bound
from gleanery.sources.store import Store
from gleanery.tables import (
    CATALOG,
    DOCUMENTS,
    FAILED_DOWNLOADS,
    SIGHTING_ORDER,
    STAGED_ITEMS,
)


def append_staged(
    staged_items: DataFrame, metadata_rows: DataFrame, crawl: Crawl, store: Store
) -> int:
    """Append new staged publications and their documents, and return the number added."""
    sightings = get_titled_sightings(staged_items, *STAGED_ITEMS.columns)
    key_index = Ledger(store)
    new_items = accept_new(sightings, key_index.holdings, SIGHTING_ORDER)
    if not get_row_bound(new_items):
        return 0
    filtered_metadata = prefilter_by_keys(metadata_rows, "item_url", new_items)
    identified_items = metadata.with_identifiers(
        metadata.with_record_from_metadata(new_items, filtered_metadata)
    )
    blanks_as_null = {
        "abstract": text.null_if_blank("abstract"),
        "uri": F.expr("nullif(uri, '')"),
    }
    publications = materialize(identified_items.withColumns(blanks_as_null))
    outcomes = resolve_attachment_outcomes(publications, crawl, key_index.holdings)
    written_parts = store.write_all(build_download_tables(outcomes, crawl))
    new_rows = catalog_rows(
        publications,
        outcomes,
        store.read_parts(DOCUMENTS, written_parts[DOCUMENTS.name]),
    )
    key_index.commit(
        {CATALOG: new_rows}, publications, written_parts, get_row_bound(outcomes)
    )
    return get_row_bound(new_items)


def download_staged(
    sightings: DataFrame, crawl: Crawl, store: Store, keep_documents: bool = True
) -> DataFrame:
    """Return the download outcome of each link of the identified sightings, cataloged or not.

    Commits failures to ``store``, along with the downloads if ``keep_documents`` is set.
    """
    existing_keys = ExistingKeys.of({DOCUMENTS: store.read(DOCUMENTS)})
    planned_downloads = attachments.plan_downloads(
        sightings, existing_keys, "item_url", *SIGHTING_ORDER
    )
    outcomes = materialize(
        attachments.resolve_download_outcomes(planned_downloads, crawl, SIGHTING_ORDER)
    )
    failures = attachments.get_failed_downloads(outcomes)
    tables = {FAILED_DOWNLOADS: failures.subtract(store.read(FAILED_DOWNLOADS))}
    if keep_documents:
        tables = build_download_tables(outcomes, crawl) | tables
    store.commit(tables)
    return outcomes
