"""End-to-end CLI tests, from captured pages through export and re-import."""

import json

import pytest

from gleanery import cli
from gleanery.sources.store import Store
from gleanery.streaming.sightings import NEW_TITLES
from gleanery.tables import (
    CAPTURES,
    CATALOG,
    DOCUMENTS,
    LISTING_SOURCES,
    METADATA_ROWS,
    PAGE_STORE,
    STAGED_ITEMS,
)
from tests import site
from tests.odd_tables import write_table
from tests.support import make_df, collect_tuples


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command_line):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


def test_harvest_round_trips_through_export_and_import(spark, run, tmp_path):
    pages = {
        url: page.replace("h2", "h1") if isinstance(page, str) else page
        for url, page in site.SMALL_SITE.items()
    }
    write_table(tmp_path, LISTING_SOURCES, site.SMALL_SOURCES)
    write_table(tmp_path, CAPTURES, site.make_captures(pages))
    (tmp_path / "profile.json").write_text(json.dumps({"title": "h1.page-header"}))

    input_args = "--sources @listing_sources.parquet --captures @captures.parquet --profile @profile.json"
    assert run(f"harvest {input_args} --store @first") == "2 publications added\n"
    assert "Ríos del sur" in run("search --store @first --words RIOS")
    assert "filled_share" in run("query --name field_completeness --data @first")
    assert "dc.date.issued" in run("query --name metadata_label_profile --data @first")
    for report in ("author_index", "frequent_subjects", "predict_subject_area"):
        assert run(f"query --name {report} --data @first")
    run(f"refresh-records {input_args} --store @first")
    assert "dc.date.issued" in run("query --name metadata_label_profile --data @first")

    run("export --store @first --to @out --parts sheet")
    run("compact --store @first")
    run("export --store @first --to @out")
    assert (
        (tmp_path / "out/metadato/10123.csv")
        .read_bytes()
        .startswith(b"dc.date.issued|")
    )
    import_args = "--csv @out/sheet --source-id 1 --store @second"
    assert "metadato/10123.csv" in run(f"migrate {import_args} --folder @out")
    assert run(f"merge-sheet {import_args}") == "0 publications added\n"
    run("load-documents --folder @out --store @second")
    first, second = (Store(spark, str(tmp_path / name)) for name in ("first", "second"))
    assert collect_tuples(second.read(CATALOG)) == collect_tuples(first.read(CATALOG))
    assert collect_tuples(second.read(DOCUMENTS), "path", "content") == collect_tuples(
        first.read(DOCUMENTS), "path", "content"
    )


def test_watch_and_append_on_adopted_catalog(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    sightings = [
        site.make_sighting(1, "Lagos", "u1"),
        site.make_sighting(2, "Ríos", "u2"),
    ]
    write_table(tmp_path / "inbox", STAGED_ITEMS, sightings)
    write_table(tmp_path, CATALOG, [site.make_catalog_row(41, "Lagos", "u0")])
    write_table(tmp_path, METADATA_ROWS, [])
    write_table(tmp_path, CAPTURES, [])

    run("adopt --store @store --catalog @catalog_rows.parquet")
    run(
        "watch --what new-titles --staged @inbox --store @store --checkpoint @checkpoint"
    )
    input_args = (
        "--staged @inbox --metadata @metadata_rows.parquet --captures @captures.parquet"
    )
    assert run(f"append {input_args} --store @store") == "1 publications added\n"
    store = Store(spark, str(tmp_path / "store"))
    assert collect_tuples(store.read(NEW_TITLES), "title") == [("Ríos",)]
    assert collect_tuples(store.read(CATALOG), "item_index", "title") == [
        (41, "Lagos"),
        (42, "Ríos"),
    ]


def test_watch_streams_captures_into_page_store(spark, run, tmp_path):
    batches = (
        [
            site.make_capture(1, "http://h/a", error="reset"),
            site.make_capture(2, "http://h/b"),
        ]
        * 2,
        [site.make_capture(3, "http://h/a", 5), site.make_capture(4, "http://h/b", 5)],
    )
    for rows in batches:
        make_df(spark, CAPTURES, rows).write.mode("append").parquet(f"{tmp_path}/inbox")
        run(
            "watch --what pages --captures @inbox --store @pages --checkpoint @checkpoint"
        )
    assert collect_tuples(
        Store(spark, f"{tmp_path}/pages").read(PAGE_STORE), "capture_id"
    ) == [(2,), (3,)]


def test_unknown_query_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="none of: .*validate_catalog"):
        run("query --name nothing --data @")
