"""Registry that maps query names to functions for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gleanery.queries import (
    catalog,
    crawl,
    documents,
    downloads,
    extraction,
    records,
    sightings,
    stores,
)

_MODULES = (
    extraction,
    sightings,
    downloads,
    stores,
    crawl,
    catalog,
    documents,
    records,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
