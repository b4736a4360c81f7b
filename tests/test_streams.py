"""Tests for streaming queries with late data, duplicate rows, restarts and batch replays."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gleanery.operators.holdings import ExistingKeys
from gleanery.scale.scratch import materialize, get_shared_folder
from gleanery.sources.store import Store
from gleanery.streaming import fetches, runner, sightings
from gleanery.tables import CAPTURES, CATALOG, LONG, STAGED_ITEMS, Table
from tests.site import START_TIME, make_capture, make_catalog_row, make_sighting
from tests.support import make_df, collect_tuples

EARLY_CAPTURES = [
    make_capture(1, "http://h/a", 70, http_status=404),
    make_capture(2, "http://h/b", 59, error="timeout"),
] * 2
LATE_CAPTURES = [
    *EARLY_CAPTURES,
    make_capture(3, "http://h/a", -100_000, body=b"late"),
    make_capture(4, "http://h/b", 60, error="reset"),
]


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a table's input directory and streams that directory."""

    def append_and_read_stream(table, rows):
        input_dir = str(tmp_path / table.name)
        make_df(spark, table, rows).write.mode("append").parquet(input_dir)
        return runner.read_file_stream(spark, input_dir, table)

    return append_and_read_stream


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


class CrashAfterCommitStore(Store):
    """Store that fails after publishing but before Spark checkpoints the batch, forcing a replay."""

    def publish(self, *args, **kwargs):
        super().publish(*args, **kwargs)
        raise OSError("stopped")


def test_late_arriving_earlier_success_replaces_kept_capture_and_replay_is_idempotent(
    spark, store, arrive, checkpoint
):
    crashing_store = CrashAfterCommitStore(spark, store.root)
    with pytest.raises(StreamingQueryException):
        fetches.track_url_states(
            arrive(CAPTURES, EARLY_CAPTURES), crashing_store, checkpoint
        ).awaitTermination()
    assert collect_tuples(
        crashing_store.read(fetches.URL_STATES), "kept_capture_id"
    ) == [(1,), (None,)]

    fetches.track_url_states(
        arrive(CAPTURES, LATE_CAPTURES), store, checkpoint
    ).awaitTermination()
    assert collect_tuples(store.read(fetches.URL_STATES)) == [
        ("http://h/a", 2, 0, 3, 200, False, START_TIME + timedelta(minutes=70)),
        ("http://h/b", 2, 2, None, None, True, START_TIME + timedelta(minutes=60)),
    ]
    assert len(store.folders(fetches.URL_STATES)) == 2


def test_fetch_health_counts_each_capture_once_in_its_hourly_window(
    store, arrive, checkpoint, monkeypatch
):
    monkeypatch.setattr("gleanery.sources.compaction.MAX_FOLDERS", 1)
    for rows in (EARLY_CAPTURES, LATE_CAPTURES):
        fetches.track_fetch_health(
            arrive(CAPTURES, rows), store, checkpoint
        ).awaitTermination()
    assert sorted(collect_tuples(store.read(fetches.FETCH_HEALTH))) == [
        ("h", START_TIME - timedelta(hours=1667), 1, 0, 0, 4),
        ("h", START_TIME, 1, 1, 0, 0),
        ("h", START_TIME + timedelta(hours=1), 2, 1, 1, 0),
    ]
    assert len(store.folders(fetches.FETCH_HEALTH)) == 1


def test_announced_titles_are_never_overwritten(spark, store, arrive, checkpoint):
    catalog = ExistingKeys.of(
        {CATALOG: make_df(spark, CATALOG, [make_catalog_row(1, "known", "u0")])}
    )
    runs = [
        (
            checkpoint,
            [
                make_sighting(6, "a", "u6"),
                make_sighting(5, "a", "u5"),
                make_sighting(7, "known", "u7"),
                make_sighting(8, None, "u8"),
            ],
        ),
        (checkpoint, [make_sighting(1, "a", "u1"), make_sighting(2, "", "u5")]),
        (f"{checkpoint}-fresh", [make_sighting(3, "b", "u0")]),
    ]
    for checkpoint_dir, rows in runs:
        sightings.announce_new_titles(
            arrive(STAGED_ITEMS, rows), catalog, store, checkpoint_dir
        ).awaitTermination()
    assert collect_tuples(store.read(sightings.NEW_TITLES)) == [
        ("", 2, "u5"),
        ("a", 5, "u5"),
        ("b", 3, "u0"),
    ]


def test_running_query_processes_new_files(spark, store, arrive, checkpoint):
    staged_df = arrive(STAGED_ITEMS, [])
    catalog = ExistingKeys.of({CATALOG: make_df(spark, CATALOG, [])})
    query = sightings.announce_new_titles(
        staged_df, catalog, store, checkpoint, every="0 seconds"
    )
    try:
        arrive(STAGED_ITEMS, [make_sighting(1, "a", "u")])
        query.processAllAvailable()
        assert query.isActive and collect_tuples(store.read(sightings.NEW_TITLES)) == [
            ("a", 1, "u")
        ]
    finally:
        query.stop()


def test_scratch_usage_stays_constant_over_fifty_batches(
    spark, store, checkpoint, tmp_path
):
    for i in range(50):
        pq.write_table(pa.table({"id": [i]}), tmp_path / f"{i}.parquet")
    numbers_table = Table("numbers", dict(id=LONG))
    scratch_dir = Path(urlsplit(get_shared_folder(spark)).path)
    initial_entries = set(scratch_dir.iterdir())
    new_entry_counts = []

    def write_batch(batch_df, label):
        store.commit({numbers_table: materialize(batch_df)}, label)
        new_entry_counts.append(len(set(scratch_dir.iterdir()) - initial_entries))

    stream_df = runner.read_file_stream(
        spark, f"{tmp_path}/*.parquet", numbers_table, files_per_batch=1
    )
    runner.start_stream(stream_df, store, checkpoint, write_batch).awaitTermination()
    assert (
        new_entry_counts == [1] * 50
        and store.read(numbers_table).distinct().count() == 50
    )


def test_download_progress_counts_captures_arriving_before_or_after_sighting(
    store, arrive, checkpoint
):
    def run_and_collect_progress(sighting_rows, capture_rows):
        streams = arrive(STAGED_ITEMS, sighting_rows), arrive(CAPTURES, capture_rows)
        sightings.track_download_progress(
            *streams, store, checkpoint
        ).awaitTermination()
        return collect_tuples(store.read(sightings.DOWNLOAD_PROGRESS))

    links = ["http://h/a", None, "http://h/a", "http://h/b"]
    sighting_rows = [
        make_sighting(1, "a", "u", primary_links=links),
        make_sighting(2, "", "u"),
        make_sighting(3, None, "u"),
    ]
    assert run_and_collect_progress([], EARLY_CAPTURES) == []
    assert run_and_collect_progress(sighting_rows, []) == [
        (1, 3, 0, 2, 1, False),
        (2, 0, 0, 0, 0, True),
    ]
    capture_rows = [*LATE_CAPTURES, make_capture(5, "http://h/b", 61, http_status=None)]
    assert run_and_collect_progress(sighting_rows, capture_rows) == [
        (1, 3, 2, 1, 0, True),
        (2, 0, 0, 0, 0, True),
    ]


def test_download_progress_matches_full_recompute_when_shared_file_status_changes(
    store, arrive, checkpoint, monkeypatch
):
    monkeypatch.setattr(sightings, "LINKS_PER_LIST", 20)
    monkeypatch.setattr("gleanery.sources.compaction.MAX_FOLDERS", 2)
    rng = random.Random(5)
    shared_url = "http://h/licence"
    urls = [f"{shared_url} {i}" for i in range(60)]
    all_sightings, all_captures = [], []
    for response_fields in (
        dict(error="reset"),
        dict(http_status=404),
        {},
        dict(http_status=None),
    ):
        new_sightings = [
            make_sighting(
                n, "a", "u", primary_links=[shared_url, *rng.choices(urls, k=n % 4)]
            )
            for n in range(len(all_sightings), len(all_sightings) + 90)
        ]
        new_captures = [
            make_capture(
                len(all_captures), shared_url, -len(all_captures), **response_fields
            )
        ] + [
            make_capture(
                n,
                rng.choice(urls),
                rng.randrange(3),
                http_status=rng.choice([200, 500]),
            )
            for n in range(len(all_captures) + 1, len(all_captures) + 30)
        ]
        streams = (
            arrive(STAGED_ITEMS, new_sightings + all_sightings[::7]),
            arrive(CAPTURES, new_captures + all_captures[::7]),
        )
        sightings.track_download_progress(
            *streams, store, checkpoint
        ).awaitTermination()

        all_sightings, all_captures = (
            all_sightings + new_sightings,
            all_captures + new_captures,
        )
        sorted_captures = sorted(
            all_captures, key=lambda row: (row["fetched_at"], row["capture_id"])
        )
        is_ok_by_url = {
            c["url"]: c["http_status"] == 200
            for c in sorted_captures[::-1]
            if "error" not in c
        }
        status_counts = [
            Counter(map(is_ok_by_url.get, row["primary_links"]))
            for row in all_sightings
        ]
        assert sorted(collect_tuples(store.read(sightings.DOWNLOAD_PROGRESS))) == [
            (
                sighting_id,
                counts.total(),
                counts[True],
                counts[False],
                counts[None],
                not counts[None],
            )
            for sighting_id, counts in enumerate(status_counts)
        ]
    assert (
        max(
            Counter(
                collect_tuples(store.read(sightings.LINK_LISTS), "list_key")
            ).values()
        )
        <= 40
    )
