"""Streaming jobs that detect new titles and track download progress for incoming sightings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.urls import origin_sql
from gleanery.operators.admission import drop_existing_items
from gleanery.operators.attachments import choose_attachments
from gleanery.operators.captures import get_successful_captures
from gleanery.operators.holdings import ExistingKeys
from gleanery.scale.joins import salted_join
from gleanery.scale.ordering import first_per_key
from gleanery.scale.scratch import mark_materialized, materialize, get_row_bound, subset
from gleanery.sources.compaction import compact_if_due
from gleanery.sources.store import Store
from gleanery.streaming.runner import start_stream
from gleanery.tables import (
    BOOLEAN,
    INT,
    LONG,
    SIGHTING_ORDER,
    STRING,
    TIMESTAMP,
    Table,
    make_struct_type,
)

NEW_TITLES = Table(
    "new_titles",
    dict(title=STRING, sighting_id=LONG, item_url=STRING),
    buckets=("title", 1),
)
DOWNLOAD_PROGRESS = Table(
    "download_progress",
    dict(
        sighting_id=LONG,
        n_links=LONG,
        n_downloaded=LONG,
        n_refused=LONG,
        n_waiting=LONG,
        is_ready=BOOLEAN,
    ),
    key=("sighting_id",),
    buckets=("sighting_id", 1),
)
# Field order matters: the minimum of this struct is a URL's earliest successful capture.
_ANSWER = make_struct_type(fetched_at=TIMESTAMP, capture_id=LONG, http_status=INT)
LINKED_URLS = Table(
    "linked_urls",
    dict(url=STRING, answer=_ANSWER, n_sightings=LONG),
    key=("url",),
    buckets=("url", 1),
)
# The sightings that link to a URL are sharded into numbered lists, so a widely shared file does not
# skew one bucket. Lookups of stored lists depend on this size, so it is not configurable.
LINKS_PER_LIST = 10_000
LINK_LISTS = Table(
    "link_lists",
    dict(list_key=STRING, sighting_id=LONG, n_times=LONG),
    buckets=("list_key", 1),
)
_OUTCOMES = ("downloaded", "refused", "waiting")
_SIGHTED = ("sighting_id", "primary_links", "fallback_links")


def announce_new_titles(
    staged: DataFrame,
    held: ExistingKeys,
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append each title not in ``held`` to ``NEW_TITLES`` once, with its first sighting.

    Titles are deduplicated by crawl order within a batch and by arrival order across batches.
    """

    def append_new_titles(batch: DataFrame, label: str) -> None:
        first_sightings = materialize(first_per_key(batch, "title", SIGHTING_ORDER))
        existing_keys = held.including("title", store.read_buckets(NEW_TITLES))
        new_titles = mark_materialized(
            drop_existing_items(first_sightings, existing_keys, ["title"]),
            get_row_bound(first_sightings),
        )
        store.commit({NEW_TITLES: new_titles}, label)
        compact_if_due(store, NEW_TITLES)

    titled_sightings = staged.filter("title IS NOT NULL").select(
        "title", "item_url", *SIGHTING_ORDER
    )
    return start_stream(titled_sightings, store, checkpoint, append_new_titles, every)


def track_download_progress(
    staged: DataFrame,
    captures: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of downloaded, refused and waiting links for each sighting with a title.

    A file may arrive long before or after its sighting, and a late capture may change a URL's
    outcome, which a stream-stream join cannot retract. Links, responses and counts are therefore
    stored in bucketed tables, and each batch looks up only the URLs and sightings it affects.
    """
    sightings = staged.filter("title IS NOT NULL").select(*_SIGHTED)
    events = sightings.unionByName(
        get_successful_captures(captures, "http_status"), allowMissingColumns=True
    )

    def update_progress(batch: DataFrame, label: str) -> None:
        store.commit(_build_progress_tables(materialize(batch), store), label)
        compact_if_due(store, DOWNLOAD_PROGRESS, LINK_LISTS, LINKED_URLS)

    return start_stream(events, store, checkpoint, update_progress, every)


def _build_progress_tables(events: DataFrame, store: Store) -> dict[Table, DataFrame]:
    sightings = subset(events, "sighting_id IS NOT NULL")
    stored_progress = store.read_buckets(DOWNLOAD_PROGRESS).near(
        sightings, "sighting_id"
    )
    untracked = (
        sightings.select(*_SIGHTED)
        .distinct()
        .join(stored_progress, "sighting_id", "left_anti")
    )
    new_sightings = materialize(untracked)
    attachments = choose_attachments(new_sightings, "sighting_id")
    links = materialize(
        attachments.groupBy("sighting_id", "url").agg(F.count("*").alias("n_times"))
    )
    urls = _get_affected_urls(subset(events, "url IS NOT NULL"), links, store)

    new_links = salted_join(links, urls, "url", "inner")
    transitions = new_links.selectExpr(
        "sighting_id", "n_times", "string(NULL) AS was", "outcome"
    )
    transitions = transitions.unionByName(_get_links_with_changed_outcome(urls, store))
    transitions = transitions.unionByName(
        new_sightings.select("sighting_id"), allowMissingColumns=True
    )
    # Hash a URL's new links into the positions that follow its existing links.
    list_key = _list_key_expr(
        f"(n_before + pmod(xxhash64(sighting_id), n_new)) div {LINKS_PER_LIST}"
    )
    return {
        LINK_LISTS: mark_materialized(
            new_links.selectExpr("*", list_key), get_row_bound(links)
        ),
        LINKED_URLS: subset(urls, "is_changed"),
        DOWNLOAD_PROGRESS: _update_progress_counts(transitions, store),
    }


def _get_affected_urls(
    captures: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Return the state of each URL in a batch, with its new ``outcome`` and old one (``was``)."""
    responses = captures.selectExpr(
        "url", f"struct({', '.join(_ANSWER.names)}) AS answer"
    )
    grouped = responses.unionByName(links, allowMissingColumns=True).groupBy("url")
    updates = materialize(
        grouped.agg(F.expr("min(answer) first"), F.expr("count(n_times) n_new"))
    )
    stored = (
        store.read_buckets(LINKED_URLS)
        .near(updates, "url", origin_sql("url"))
        .groupBy("url")
    )
    previous_state = stored.agg(
        F.min("answer").alias("kept"), F.max("n_sightings").alias("n_before")
    )
    joined = updates.join(previous_state, "url", "left").fillna(0, "n_before")
    return materialize(
        joined.selectExpr(
            "url",
            "least(kept, first) AS answer",
            "n_before",
            "n_new",
            "n_before + n_new AS n_sightings",
            f"{_outcome_expr('kept')} AS was",
            f"{_outcome_expr('answer')} AS outcome",
            "n_new > 0 OR NOT answer <=> kept AS is_changed",
        )
    )


def _get_links_with_changed_outcome(urls: DataFrame, store: Store) -> DataFrame:
    """Return stored links whose URL changed outcome. A refetch with the same outcome reads none."""
    list_numbers = (
        f"explode(sequence(0, (n_before - 1) div {LINKS_PER_LIST})) AS number"
    )
    changed_urls = urls.filter("n_before > 0 AND was != outcome").selectExpr(
        "*", list_numbers
    )
    list_keys = materialize(
        changed_urls.selectExpr("url", _list_key_expr("number"), "was", "outcome")
    )
    links = store.read_buckets(LINK_LISTS).near(
        list_keys, "list_key", origin_sql("url")
    )
    return links.join(list_keys, "list_key").select(
        "sighting_id", "n_times", "was", "outcome"
    )


def _update_progress_counts(transitions: DataFrame, store: Store) -> DataFrame:
    """Return each affected sighting's counts after applying its links' outcome transitions."""
    delta_exprs = (
        F.expr(
            f"sum(n_times * (int(outcome = '{name}') - int(was <=> '{name}'))) AS {name}"
        )
        for name in _OUTCOMES
    )
    deltas = materialize(transitions.groupBy("sighting_id").agg(*delta_exprs))
    stored = store.read_buckets(DOWNLOAD_PROGRESS).near(deltas, "sighting_id")
    count_cols = [f"n_{name}" for name in _OUTCOMES]
    previous_counts = stored.groupBy("sighting_id").agg(
        F.max_by(F.struct(*count_cols), "_batch").alias("old")
    )
    count_exprs = (
        f"nvl(old.n_{name}, 0) + nvl({name}, 0) AS n_{name}" for name in _OUTCOMES
    )
    progress = deltas.join(previous_counts, "sighting_id", "left").selectExpr(
        "sighting_id", *count_exprs
    )
    summary_exprs = f"{' + '.join(count_cols)} AS n_links", "n_waiting = 0 AS is_ready"
    return mark_materialized(
        progress.selectExpr("*", *summary_exprs), get_row_bound(deltas)
    )


def _outcome_expr(answer: str) -> str:
    status_expr = f"if({answer}.http_status = 200, 'downloaded', 'refused')"
    return f"if({answer} IS NULL, 'waiting', {status_expr})"


def _list_key_expr(list_number: str) -> str:
    return f"url || ' ' || ({list_number}) AS list_key"
