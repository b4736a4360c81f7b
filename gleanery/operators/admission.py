"""Deduplicate incoming items against the catalog by exact title and URL match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.holdings import ExistingKeys
from gleanery.scale.claims import greedy_deduplicate
from gleanery.scale.joins import find_hot_keys, salted_join
from gleanery.scale.ordering import numbered
from gleanery.scale.scratch import mark_materialized, materialize, get_row_bound

CATALOG_KEYS = ("title", "item_url")


def sightings(staged: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct ``sighting_id`` and ``columns`` of the staged sightings."""
    return staged.selectExpr(*dict.fromkeys(["sighting_id", *columns])).distinct()


def get_titled_sightings(staged: DataFrame, *columns: str) -> DataFrame:
    """Like ``sightings``, but include ``title`` and drop null titles. Empty titles are kept."""
    return sightings(staged.filter("title IS NOT NULL"), "title", *columns)


def drop_existing_items(
    items: DataFrame, existing_keys: ExistingKeys, keys: Sequence[str] = CATALOG_KEYS
) -> DataFrame:
    """Drop items that match an existing key on any of the ``keys`` columns."""
    new_items = items = materialize(items)
    hot_keys = find_hot_keys(items, *keys)
    for key in keys:
        new_items = salted_join(
            new_items, existing_keys.taken(key, items), key, "left_anti", hot_keys
        )
    return new_items.selectExpr(*items.columns)


def get_accepted_order_keys(
    items: DataFrame, existing_keys: ExistingKeys, order_by: Sequence[str]
) -> DataFrame:
    """Return the ``order_by`` columns of the items accepted into the catalog.

    Items are considered in order. Each is accepted unless its title or URL is already in the
    catalog or belongs to an item accepted earlier.
    """
    return greedy_deduplicate(
        drop_existing_items(items, existing_keys), CATALOG_KEYS, order_by
    )


def accept_new(
    items: DataFrame, existing_keys: ExistingKeys, order_by: Sequence[str]
) -> DataFrame:
    """Return the accepted items, with an ``item_index`` that continues the catalog's sequence."""
    items = materialize(items)
    indexed_keys = assign_index(
        get_accepted_order_keys(items, existing_keys, order_by), existing_keys, order_by
    )
    # Sort and number only the narrow order keys, then join the wide columns back once.
    accepted = salted_join(items, indexed_keys, order_by, "inner", {}).select(
        *items.columns, "item_index"
    )
    return (
        materialize(accepted)
        if get_row_bound(indexed_keys)
        else mark_materialized(accepted.limit(0), 0)
    )


def assign_index(
    items: DataFrame, existing_keys: ExistingKeys, order_by: Sequence[str]
) -> DataFrame:
    """Number ``items`` consecutively by ``order_by``, starting at the catalog's next index."""
    return numbered(items, order_by, "item_index", start=existing_keys.next_index)


def deduplicate_by_title(items: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first item per title, adding the title's ``n_sightings`` and ``title_index``."""
    value_columns = [name for name in items.columns if name != "title"]
    first_items = items.groupBy("title").agg(
        F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("first"),
        F.count("*").alias("n_sightings"),
    )
    return numbered(
        first_items.select("title", "first.*", "n_sightings"), order_by, "title_index"
    )
