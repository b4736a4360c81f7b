"""Harvest listing pages into new catalog rows, records, documents and rejects."""

import copy
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession

from gleanery.operators import attachments, items, metadata, records, rejects
from gleanery.operators.admission import accept_new
from gleanery.operators.captures import Crawl
from gleanery.operators.frontier import build_listing_frontier, build_resumed_frontier
from gleanery.operators.holdings import ExistingKeys
from gleanery.plans.ledger import Ledger
from gleanery.plans.page_store import open_crawl
from gleanery.profiles import REPOSITORY_PROFILE, Profile
from gleanery.scale import limits
from gleanery.scale.joins import colocate_if_small, salted_join
from gleanery.scale.ordering import first_per_key
from gleanery.scale.scratch import (
    mark_materialized,
    materialize,
    materialize_wide,
    get_row_bound,
    subset,
)
from gleanery.sources.inputs import read_table
from gleanery.sources.store import Store
from gleanery.tables import (
    CATALOG,
    CRAWL_ORDER,
    DISPLACED_RECORDS,
    DOCUMENTS,
    FAILED_DOWNLOADS,
    LISTING_SOURCES,
    METADATA_STORE,
    RECORD_TEXTS,
    REJECTS,
    Table,
)


def run_harvest(
    spark: SparkSession,
    sources_path: str,
    captures_path: str,
    store_path: str,
    profile: Profile = REPOSITORY_PROFILE,
    from_start: bool = False,
) -> int:
    """Create or extend the catalog at ``store_path``; return the number of publications added."""
    sources_df = read_table(spark, sources_path, LISTING_SOURCES)
    crawl = open_crawl(spark, captures_path, profile)
    store = Store(spark, store_path)
    return Harvest.of_frontier(
        get_pages_to_read(sources_df, store, from_start), crawl, store
    ).commit()


def get_pages_to_read(
    sources_df: DataFrame, store: Store, from_start: bool
) -> DataFrame:
    """Return the frontier, resuming each listing at its last cataloged page unless ``from_start``.

    Reading from the start backfills items that earlier runs skipped because a page failed to load.
    """
    if from_start:
        return build_listing_frontier(sources_df)
    return build_resumed_frontier(sources_df, Ledger(store).resume_points())


class Harvest:
    """Pending additions to a store from a set of listing pages. Nothing is added until ``commit``.

    Items are deduplicated against the store's key index as soon as their title is known, so that
    records and files are looked up for new publications only.
    """

    def __init__(self, listings_df: DataFrame, crawl: Crawl, store: Store):
        self._crawl = crawl
        self._store = store
        self._ledger = Ledger(store)
        self._held = self._ledger.holdings
        with limits.small_python_batches(listings_df.sparkSession):
            self._read_pages(listings_df, crawl)

    def _read_pages(self, listings_df: DataFrame, crawl: Crawl) -> None:
        self._listings = materialize(listings_df)
        links_df = materialize(items.item_links(self._listings))
        self._linked = materialize_wide(
            items.join_item_pages(links_df, crawl), get_row_bound(links_df)
        )
        accepted_df = accept_new(
            items.filter_readable_items(self._linked), self._held, CRAWL_ORDER
        )
        self.n_added = get_row_bound(accepted_df)
        with_records_df = items.join_record_summaries(accepted_df, crawl)
        publications_df = metadata.with_identifiers(with_records_df)
        if self.n_added:
            self._publications = materialize_wide(publications_df, self.n_added)
        else:
            # limit(0) tells the optimizer the relation is empty, so it prunes all dependent steps.
            self._publications = mark_materialized(publications_df.limit(0), 0)

    @classmethod
    def of_frontier(cls, frontier_df: DataFrame, crawl: Crawl, store: Store) -> Self:
        """Build a harvest from the listing pages that ``crawl`` has for ``frontier_df``."""
        with limits.small_python_batches(frontier_df.sparkSession):
            return cls(items.join_listing_pages(frontier_df, crawl), crawl, store)

    def new_rejects(self) -> DataFrame:
        """Return the rejects that are not yet in the store."""
        rejects_df = (
            rejects.listing_rejects(self._listings)
            .union(rejects.item_rejects(self._linked))
            .union(rejects.record_rejects(self._publications))
            .union(rejects.stem_rejects(self._publications, self._held))
        )
        return rejects.unreported(rejects_df, self._held).hint("rebalance")

    def new_record_texts(self) -> DataFrame:
        """Return the new publications' records as pipe-delimited text, for unused paths only."""
        return records.new_record_texts(self._publications, self._held)

    def new_record_rows(self) -> DataFrame:
        """Return the new publications' metadata rows, which supersede their items' stored rows."""
        return metadata.to_metadata_rows(self._publications).selectExpr(
            "*", "'harvested' AS origin"
        )

    def displaced_records(self, written_texts_df: DataFrame) -> DataFrame:
        """Return the new publications whose record is not in ``written_texts_df``."""
        return records.displaced_records(self._publications, written_texts_df)

    def look_up_files(self) -> DataFrame:
        """Return the outcome of each file link. With a live crawl, this fetches the files."""
        return self._outcomes

    def barrier(self) -> Row | None:
        """Return the first position in crawl order blocked by a deferred ``url``, if any."""
        dependency_dfs = [
            self._listings.selectExpr(
                "source_id", "listing_offset", "0", "listing_url"
            ),
            self._linked.select(*CRAWL_ORDER, "link_url"),
            self._publications.select(*CRAWL_ORDER, "record_url"),
        ]
        if self.n_added:
            dependency_dfs.append(
                self._outcomes.filter("outcome = 'failed'").select(*CRAWL_ORDER, "url")
            )
        if (deferred_df := self._crawl.withheld()) is None:
            return None
        positions_df = reduce(DataFrame.union, dependency_dfs).toDF(*CRAWL_ORDER, "url")
        earliest_df = first_per_key(positions_df, "url", CRAWL_ORDER)
        return (
            earliest_df.join(deferred_df, "url", "left_semi")
            .orderBy(*CRAWL_ORDER, "url")
            .first()
        )

    def before(self, barrier: Row) -> Self:
        """Return the harvest truncated at ``barrier``. Its results never depend on later rows."""
        source_id, offset, link_pos = (barrier[name] for name in CRAWL_ORDER)
        is_before = (
            f"({', '.join(CRAWL_ORDER)}) < ({source_id}L, {offset}L, {link_pos})"
        )
        truncated = copy.copy(self)
        truncated._listings = self._listings.selectExpr("*", "0 AS link_pos").filter(
            is_before
        )
        truncated._linked = subset(self._linked, is_before)
        truncated._publications = materialize(self._publications.filter(is_before))
        truncated.n_added = get_row_bound(truncated._publications)
        if truncated.n_added:
            truncated._outcomes = subset(self._outcomes, is_before)
        return truncated

    @cached_property
    def _outcomes(self) -> DataFrame:
        publications_df = self._publications
        if (deferred_df := self._crawl.withheld()) is not None:
            # Skip items whose record is deferred: their files and paths are unknown without it.
            deferred_records_df = deferred_df.toDF("record_url")
            publications_df = salted_join(
                publications_df, deferred_records_df, "record_url", "left_anti"
            )
        return resolve_attachment_outcomes(publications_df, self._crawl, self._held)

    def commit(self, label: str | None = None) -> int:
        """Commit all tables as one batch and return the number of publications added."""
        store = self._store
        if not self.n_added:
            rejects_df = materialize(self.new_rejects())
            if get_row_bound(rejects_df) or label:
                tables = {REJECTS: rejects_df} if get_row_bound(rejects_df) else {}
                self._ledger.commit(
                    tables, None, n_keys=get_row_bound(rejects_df), label=label
                )
            return 0

        outcomes_df = self._outcomes
        base_tables = {
            METADATA_STORE: self.new_record_rows(),
            RECORD_TEXTS: self.new_record_texts(),
            REJECTS: self.new_rejects(),
        }
        written_paths = store.write_all(
            base_tables | build_download_tables(outcomes_df, self._crawl)
        )
        texts_df = store.read_parts(RECORD_TEXTS, written_paths[RECORD_TEXTS.name])
        documents_df = store.read_parts(DOCUMENTS, written_paths[DOCUMENTS.name])
        derived_tables = {
            DISPLACED_RECORDS: self.displaced_records(texts_df),
            CATALOG: catalog_rows(self._publications, outcomes_df, documents_df),
        }
        n_keys = get_row_bound(outcomes_df) + get_row_bound(self._linked)
        with limits.small_python_batches(self._publications.sparkSession):
            self._ledger.commit(
                derived_tables, self._publications, written_paths, n_keys, label
            )
        return self.n_added


def resolve_attachment_outcomes(
    publications_df: DataFrame, crawl: Crawl, existing_keys: ExistingKeys
) -> DataFrame:
    """Resolve the file links of items with an index and identifier, without reading any file."""
    planned_df = attachments.plan_downloads(
        publications_df, existing_keys, "item_index", "item_url", *CRAWL_ORDER
    )
    return materialize(
        attachments.resolve_download_outcomes(
            planned_df, crawl, ["item_index"], measured=False
        )
    )


def build_download_tables(
    outcomes_df: DataFrame, crawl: Crawl
) -> dict[Table, DataFrame]:
    """Build the document tables and the failed downloads table from ``outcomes_df``."""
    document_tables = attachments.build_document_tables(
        subset(outcomes_df, "outcome = 'downloaded'"), crawl
    )
    return document_tables | {
        FAILED_DOWNLOADS: attachments.get_failed_downloads(outcomes_df)
    }


def catalog_rows(
    publications_df: DataFrame, outcomes_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Build catalog rows. Sizes come from the written documents, so contents are read only once."""
    sizes_df = colocate_if_small(
        outcomes_df, documents_df.select("item_url", "path", "n_bytes")
    )
    with_sizes_df = outcomes_df.join(sizes_df, ["item_url", "path"], "left")
    return attachments.with_attachments(
        items.with_joined_names(publications_df), with_sizes_df, "item_index"
    )
