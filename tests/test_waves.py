"""Tests that a host with many URLs is fetched in successive batches (waves)."""

from gleanery.sources import fetch
from gleanery.sources.transports import ReplayTransport
from gleanery.tables import CAPTURES
from tests.site import make_captures
from tests.support import make_df, collect_tuples


def test_only_large_host_pages_are_written_to_scratch(spark, store, monkeypatch):
    pages = {f"http://large/{n}": f"page {n}" for n in range(12)}
    pages |= {f"http://small{n}/": f"home {n}" for n in range(5)}
    scratch_hosts = []
    original_write_scratch = fetch.write_scratch

    def spy_write_scratch(df, *partition_by):
        scratch_df = original_write_scratch(df, *partition_by)
        scratch_hosts.extend(
            collect_tuples(scratch_df, "host") if "html" in scratch_df.columns else []
        )
        return scratch_df

    monkeypatch.setattr(fetch, "write_scratch", spy_write_scratch)
    captures_df = make_df(spark, CAPTURES, make_captures(pages))
    fetch.fetch_urls(
        captures_df,
        store,
        ReplayTransport(captures_df),
        fetch.Pace(pause=0, urls_per_wave=5),
    )
    assert set(scratch_hosts) == {("large",)}
    assert collect_tuples(store.read(CAPTURES), "url", "html") == sorted(
        pages.items(), key=repr
    )
