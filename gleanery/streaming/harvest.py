"""Add publications to the catalog as listing pages arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.captures import Crawl, get_successful_captures
from gleanery.operators.extraction import LISTING_FIELDS, extract
from gleanery.plans.harvest import Harvest
from gleanery.plans.ledger import Ledger
from gleanery.scale.ordering import first_per_key
from gleanery.sources.store import Store
from gleanery.streaming.runner import start_stream
from gleanery.tables import CAPTURE_ORDER


def start_harvest_stream(
    listing_pages: DataFrame,
    open_crawl: Callable[[], Crawl],
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Harvest each micro-batch of captured listing pages into ``store``.

    A page must arrive after its items, records and files were captured; ``open_crawl`` is called
    per batch to pick them up. The catalog is the stream's only state, so reprocessing a page is
    idempotent, even with a new checkpoint.
    """
    # Fail before the stream starts if the existing catalog cannot be appended to.
    Ledger(store)
    listing_key = ["source_id", "listing_offset"]

    def harvest_batch(batch: DataFrame, label: str) -> None:
        crawl = open_crawl()
        pages = extract(
            first_per_key(batch, listing_key, CAPTURE_ORDER),
            LISTING_FIELDS,
            crawl.profile,
        )
        listings = pages.selectExpr(
            *listing_key, "url AS listing_url", "true AS has_page", "item_links"
        )
        Harvest(listings, crawl, store).commit(label)

    successful_pages = get_successful_captures(
        listing_pages, *listing_key, "address", "html"
    )
    return start_stream(
        successful_pages, store, checkpoint, harvest_batch, every, keeps_state=False
    )
