"""Compare query results with their SQL or sequential Python reference implementations.

Each query runs on the sample tables, and on edge-case tables with the large-scale configuration.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gleanery.queries.registry import QUERIES
from tests.expected import REFERENCE_FUNCTIONS, REFERENCE_SQL, compute_expected_rows
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    format_schema,
    load_expected_schemas,
)

# Approximate queries, models and exports are covered by dedicated tests.
TESTED_ELSEWHERE = {
    "approx_crawl_progress",
    "approx_download_quantiles",
    "catalog_wide",
    "disambiguate_authors",
    "export_catalog_sheet",
    "predict_subject_area",
    "related_publications",
}
QUERIES_WITH_REFERENCE = sorted({*REFERENCE_SQL, *REFERENCE_FUNCTIONS})
EXPECTED_SCHEMAS = load_expected_schemas(Path(__file__).with_name("columns.txt"))


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir):
    return {"sample": data_dir, "odd": odd_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since small jobs spend most of their time waiting."""
    sessions = {"sample": spark, "odd": spark.newSession()}
    for key, value in LARGE_SCALE_CONF.items():
        sessions["odd"].conf.set(key, value)

    def run_query(name, tables):
        result_df = QUERIES[name](sessions[tables], folders[tables])
        return format_schema(result_df), result_df.toArrow()

    tests = (test_query, test_columns_and_types)
    test_params = [
        item.callspec.params for item in request.session.items if item.function in tests
    ]
    cases = dict.fromkeys(
        (case["name"], case.get("tables", "sample")) for case in test_params
    )
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE)
def test_query(results, folders, name, tables):
    expected_rows = list(compute_expected_rows(name, folders[tables]))
    assert expected_rows or tables == "odd"
    assert_rows_equal(results[name, tables].result()[1], expected_rows)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_columns_and_types(results, name):
    assert results[name, "sample"].result()[0] == EXPECTED_SCHEMAS.get(name)
