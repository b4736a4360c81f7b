"""Expected rows for each query, computed by its reference SQL or pure Python implementation."""

import inspect
from functools import cache

from gleanery.queries.registry import QUERIES
from tests.plain import files, harvest, reports
from tests.plain.data import InputTables
from tests.support import run_sql

REFERENCE_SQL = {
    name: sql
    for name, function in QUERIES.items()
    if (sql := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
REFERENCE_FUNCTIONS = {
    **{
        name: getattr(module, name)
        for name in QUERIES
        for module in (files, harvest, reports)
        if hasattr(module, name)
    },
    "join_item_pages": harvest.extract_item_fields,
    **{
        f"extract_{field}": harvest.resolve_issued_date
        for field in (
            "title",
            "abstract",
            "uri",
            "collections",
            "authors",
            "record_link",
        )
    },
    "split_rejects": lambda data: [
        r for r in harvest.harvest_rejects(data) if r["stage"] in ("listing", "item")
    ],
}

load_data = cache(InputTables)


def compute_expected_rows(name, folder):
    return (
        run_sql(REFERENCE_SQL[name], folder)
        if name in REFERENCE_SQL
        else REFERENCE_FUNCTIONS[name](load_data(folder))
    )
