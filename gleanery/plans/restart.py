"""Run a long harvest in batches, resuming from the last committed batch after an interruption."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from time import sleep
from typing import NamedTuple, TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.captures import Crawl
from gleanery.operators.frontier import PAGE_STEP
from gleanery.plans.harvest import Harvest, get_pages_to_read
from gleanery.plans.page_store import crawl_for_saves
from gleanery.scale.buckets import MAX_PUSHED_KEYS
from gleanery.scale.ordering import numbered
from gleanery.scale.scratch import get_row_bound, scratch_scope
from gleanery.sources.store import Store
from gleanery.tables import PLANNED_PAGES

_SHARED_CRAWL_BATCH_THRESHOLD = 5
_log = logging.getLogger(__name__)
Result = TypeVar("Result")


class GaveUpError(RuntimeError):
    """Raised when a step exhausts its own retries, so the enclosing job is not retried."""


@dataclass(frozen=True)
class Retry:
    """Maximum attempts and the delay between them in seconds. The defaults span four days."""

    attempts: int = 823
    wait: float = 420.0

    def run(self, job: Callable[[], Result]) -> Result:
        """Run ``job`` with retries, failing fast on invalid input or configuration."""
        for attempt in range(1, self.attempts):
            try:
                return job()
            except (ValueError, TypeError, AnalysisException, GaveUpError):
                raise
            except Exception as exc:
                _log.warning("Attempt %d of %d failed: %s", attempt, self.attempts, exc)
                sleep(self.wait)
        return job()


class HarvestBatch(NamedTuple):
    """A batch of consecutive listing ``pages`` and its commit ``label``."""

    label: str
    pages: DataFrame


def harvest_in_batches(
    sources: DataFrame,
    crawl: Crawl,
    store: Store,
    run_name: str,
    n_batches: int,
    from_start: bool = False,
) -> int:
    """Harvest in batches, skipping committed ones, and return the number of publications added."""
    pending_batches = get_pending_batches(
        sources, store, run_name, n_batches, from_start
    )
    n_added = 0
    with scratch_scope():
        share_crawl = _should_share_crawl(pending_batches)
        crawl = crawl_for_saves(crawl, len(pending_batches) if share_crawl else 1)
        for index, batch in enumerate(pending_batches):
            crawl.expect(len(pending_batches) - index if share_crawl else 1)
            with scratch_scope():
                n_added += Harvest.of_frontier(batch.pages, crawl, store).commit(
                    batch.label
                )
            _log.info(
                "Saved %s; %d publications added since this start.",
                batch.label,
                n_added,
            )
    return n_added


def get_pending_batches(
    sources: DataFrame,
    store: Store,
    run_name: str,
    n_batches: int,
    from_start: bool = False,
) -> list[HarvestBatch]:
    """Return the run's uncommitted batches in crawl order.

    The first call persists the pages and batch boundaries, because resume points move as the
    catalog grows. Later calls with the same ``run_name`` reuse that plan.
    """
    if n_batches < 1:
        raise ValueError("A harvest needs at least one save.")
    store.refresh()
    plan_label = f"{run_name}/plan"
    if not store.has(plan_label):
        with scratch_scope():
            pages, n_planned = _plan_batches(
                get_pages_to_read(sources, store, from_start), run_name, n_batches
            )
            store.publish(
                store.write_all({PLANNED_PAGES: pages}),
                plan_label,
                facts={plan_label: n_planned},
            )
    plan = store.read(PLANNED_PAGES).filter(F.col("run") == run_name)
    batch_labels = {
        batch_id: f"{run_name}/save-{batch_id}"
        for batch_id in range(1, store.fact(plan_label, 0) + 1)
    }
    return [
        HarvestBatch(label, plan.filter(f"save = {batch_id}").drop("run", "save"))
        for batch_id, label in batch_labels.items()
        if not store.has(label)
    ]


def _should_share_crawl(batches: Sequence[HarvestBatch]) -> bool:
    """Return whether to bucket the crawl and parse pages ahead for all ``batches``.

    That work is lost on interruption. A few large batches do not benefit: each has too many keys
    for bucket pruning, and their combined scans cost less than writing the bucketed copy.
    """
    if 0 < len(batches) <= _SHARED_CRAWL_BATCH_THRESHOLD:
        return batches[0].pages.count() * PAGE_STEP <= MAX_PUSHED_KEYS
    return True


def _plan_batches(
    frontier: DataFrame, run_name: str, max_batches: int
) -> tuple[DataFrame, int]:
    pages = numbered(frontier, ["source_id", "listing_offset"], "page", start=0)
    n_batches = min(max_batches, get_row_bound(pages))
    batch_id = F.expr(f"int(page * {n_batches} div {max(get_row_bound(pages), 1)}) + 1")
    return pages.withColumns({"run": F.lit(run_name), "save": batch_id}), n_batches
