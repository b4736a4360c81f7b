"""Test that the memory usage of greedy deduplication does not depend on key length."""

import tracemalloc

from gleanery.scale import limits
from gleanery.scale.claims import greedy_deduplicate


def get_winning_ids(df):
    return sorted(
        row.id for row in greedy_deduplicate(df, ("title", "url"), ["id"]).collect()
    )


def test_deduplicates_long_titles_with_bounded_memory(spark, monkeypatch, tmp_path):
    def trace_peak_memory(batches):
        from gleanery.scale.claims import _certain_winners

        tracemalloc.start()
        try:
            yield from _certain_winners(batches)
            (tmp_path / "peak").write_text(str(tracemalloc.get_traced_memory()[1]))
        finally:
            tracemalloc.stop()

    monkeypatch.setattr("gleanery.scale.claims._certain_winners", trace_peak_memory)
    title_expr = "repeat('x', 40000) || id % 2900 AS title"
    with limits.small_python_batches(spark):
        assert get_winning_ids(
            spark.range(3000).selectExpr("id", title_expr, "id AS url")
        ) == list(range(2900))
    assert int((tmp_path / "peak").read_text()) < 50_000_000


def test_keys_are_scoped_by_column_and_empty_differs_from_null(spark):
    key_pairs = [
        ("a", "b"),
        ("b", "a"),
        ("", None),
        (None, ""),
        (None, "c"),
        ("c", ""),
        ("c", "c"),
    ]
    rows = [(n, *pair) for n, pair in enumerate(key_pairs)]
    claims_df = spark.createDataFrame(rows, "id long, title string, url string")
    assert get_winning_ids(claims_df) == [0, 1, 2, 3, 6]
