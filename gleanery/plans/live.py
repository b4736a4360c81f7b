"""Harvest live repositories, fetching pages and files on demand.

Indexes follow the crawl order, so an item cannot be cataloged before an earlier one whose host is
down. The *barrier* is the first listing page or item blocked by such a host. Everything before it
is committed immediately. Everything after it is prefetched from the hosts that are up, and
committed once the blocking host recovers. The result is identical to a run with no outages.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from gleanery.plans.harvest import Harvest
from gleanery.plans.live_crawl import LiveCrawl, Patience
from gleanery.plans.restart import GaveUpError, Retry, HarvestBatch, get_pending_batches
from gleanery.profiles import REPOSITORY_PROFILE, Profile
from gleanery.scale.scratch import scratch_scope
from gleanery.sources.fetch import Pace
from gleanery.sources.store import Store
from gleanery.sources.transports import Transport
from gleanery.tables import HOSTS_DOWN

DEFAULT_NUM_BATCHES = 10
_MAX_HOSTS_IN_MESSAGE = 10
_log = logging.getLogger(__name__)


class HostsDownError(GaveUpError):
    """Raised when a run gives up at a barrier. ``hosts`` is the stored table of hosts still down."""

    def __init__(self, crawl_log: Store):
        self.hosts = crawl_log.read(HOSTS_DOWN)
        sample_hosts = [
            row.host for row in self.hosts.orderBy("host").take(_MAX_HOSTS_IN_MESSAGE)
        ]
        super().__init__(
            f"Gave up waiting for {', '.join(sample_hosts)}. All {self.hosts.count()} hosts that are down"
            f" are listed in {crawl_log.folders(HOSTS_DOWN)[0]}. Run the harvest again later, or list the"
            " hosts that are gone for good as dead."
        )


def harvest_live(
    sources: DataFrame,
    store: Store,
    run: str,
    transport: Transport,
    *,
    saves: int = DEFAULT_NUM_BATCHES,
    from_start: bool = False,
    pace: Pace = Pace(),
    patience: Patience = Patience(),
    run_retry: Retry = Retry(),
    profile: Profile = REPOSITORY_PROFILE,
) -> None:
    """Fetch and harvest ``sources`` into ``store``: listings, then items, records and files.

    Records are fetched only for new publications, and files only if their path is unused. Captures
    are written to a separate store at ``crawls/<run>``, so a restarted run does not refetch URLs
    that already loaded, while a run with a new name fetches the current listings.
    ``run_retry`` restarts the run after a cluster or storage failure.
    """

    def run_attempt() -> None:
        crawl_log = Store(store.spark, f"{store.root}/crawls/{run}")
        crawl = LiveCrawl(crawl_log, transport, pace, patience, profile)
        _LiveRun(
            crawl, store, get_pending_batches(sources, store, run, saves, from_start)
        ).finish()

    run_retry.run(run_attempt)


class _LiveRun:
    def __init__(self, crawl: LiveCrawl, store: Store, saves: Sequence[HarvestBatch]):
        self._crawl, self._store = crawl, store
        self._open = list(saves)
        self._fetched_ahead = set()

    def finish(self) -> None:
        barrier, n_waits = None, 0
        while self._open:
            previous_barrier = barrier
            barrier = self._commit_ready(self._open[0], barrier)
            if barrier is None:
                del self._open[0]
                continue
            if barrier != previous_barrier:
                n_waits = 0
            if not self._fetch_ahead():
                n_waits = self._wait_for_a_host(barrier, n_waits)
                # A different host may have recovered, in which case its pages can be prefetched.
                self._fetched_ahead.clear()
        self._crawl.forget_outages()

    def _commit_ready(
        self, batch: HarvestBatch, previous_barrier: Row | None
    ) -> Row | None:
        """Commit from the previous barrier's page up to the next barrier and return it, if any."""
        pages_df = batch.pages
        if previous_barrier:
            resume_key = (
                f"({previous_barrier.source_id}L, {previous_barrier.listing_offset}L)"
            )
            pages_df = pages_df.filter(f"(source_id, listing_offset) >= {resume_key}")
        with scratch_scope():
            harvest = Harvest.of_frontier(pages_df, self._crawl, self._store)
            if barrier := harvest.barrier():
                n_added = harvest.before(barrier).commit()
            else:
                n_added = harvest.commit(batch.label)
        _log.info("%d publications added in %s.", n_added, batch.label)
        return barrier

    def _fetch_ahead(self) -> bool:
        """Prefetch the later batches, returning True early as soon as any host recovers."""
        for batch in self._open[1:]:
            if batch.label not in self._fetched_ahead:
                self._fetched_ahead.add(batch.label)
                with scratch_scope():
                    Harvest.of_frontier(
                        batch.pages, self._crawl, self._store
                    ).look_up_files()
                if self._crawl.probe_hosts():
                    return True
        return False

    def _wait_for_a_host(self, barrier: Row, n_waits: int) -> int:
        """Poll until any host recovers and return the cumulative ``n_waits`` for this barrier."""
        while (n_waits := n_waits + 1) < self._crawl.patience.host.attempts:
            _log.info("Waiting for the host of %s, which is down.", barrier.url)
            self._crawl.wait_for_hosts()
            if self._crawl.probe_hosts():
                return n_waits
        raise HostsDownError(self._crawl.log)
