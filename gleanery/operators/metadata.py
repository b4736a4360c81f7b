"""Extract fields from an item's full metadata record and derive the item's identifier.

A record is a list of label/value rows. Labels can repeat, so the *first value* of a label is its
first non-null value in row order. An empty string counts as a value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery import wording
from gleanery.functions import text
from gleanery.scale.joins import salted_join

# Maps each record field used by the catalog to its metadata label.
CATALOG_LABELS = {
    "identifier": "dc.identifier",
    "isbn": "dc.identifier.isbn",
    "uri": "dc.identifier.uri",
    "date_issued": "dc.date.issued",
}


def explode_records(pages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``record_rows`` into one row per entry, with its fields and a 1-based ``row_no``."""
    exploded_df = pages_df.selectExpr(
        *passthrough_cols, "posexplode(record_rows) AS (position, entry)"
    )
    return exploded_df.selectExpr(
        *passthrough_cols, "position + 1 AS row_no", "entry.*"
    )


def with_normalized_record_rows(pages_df: DataFrame) -> DataFrame:
    """Project ``record_rows`` to the persisted fields, taking ``lang`` from the third cell."""
    entry_expr = (
        "struct(entry.label, entry.value, nullif(get(entry.cells, 2), '') AS lang)"
    )
    return pages_df.withColumn(
        "record_rows", F.expr(f"transform(record_rows, entry -> {entry_expr})")
    )


def to_metadata_rows(items_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode normalized ``record_rows``, adding the ``host`` as it appears in ``item_url``."""
    with_host_df = items_df.withColumn(
        "host", F.regexp_extract("item_url", "//([^/?#]*)", 1)
    )
    return explode_records(with_host_df, "item_url", "host", *passthrough_cols)


def pivot_metadata(
    metadata_df: DataFrame, labels: Mapping[str, str] = CATALOG_LABELS
) -> DataFrame:
    """Pivot to one row per ``item_url``, with each label's first value in its mapped column."""
    is_selected = F.col("label").isin(*labels.values())
    values_df = metadata_df.select(
        "item_url",
        "row_no",
        "label",
        F.when(is_selected, F.col("value")).alias("value"),
    )

    def get_first_value(label: str) -> Column:
        is_candidate = (F.col("label") == label) & F.col("value").isNotNull()
        return F.min_by("value", F.when(is_candidate, F.col("row_no")))

    return values_df.groupBy("item_url").agg(
        *[get_first_value(label).alias(name) for name, label in labels.items()]
    )


def with_record_from_metadata(items_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Add a ``record`` struct of catalog fields from stored metadata, null if ``record_url`` is."""
    filtered_df = metadata_df.filter(F.col("label").isin(*CATALOG_LABELS.values()))
    records_df = pivot_metadata(filtered_df).select(
        "item_url", F.struct(*CATALOG_LABELS).alias("record")
    )
    joined_df = salted_join(items_df, records_df, "item_url")
    return joined_df.withColumn(
        "record", F.expr("if(record_url IS NULL, NULL, record)")
    )


def with_record_from_page(items_df: DataFrame) -> DataFrame:
    """Add a ``record`` struct of catalog fields from each item's ``record_rows``.

    The date uses the cell's ``own_text``, since sites put notes such as "circa" in child elements.
    """
    field_exprs = [
        f"get(filter(record_rows, entry -> entry.label = '{label}' AND entry.value IS NOT NULL), 0)"
        f".{'own_text' if name == 'date_issued' else 'value'} AS {name}"
        for name, label in CATALOG_LABELS.items()
    ]
    return items_df.selectExpr("*", f"struct({', '.join(field_exprs)}) AS record")


def with_identifiers(items_df: DataFrame) -> DataFrame:
    """Replace ``record`` with ``identifier``, ``stem``, ``metadata_path`` and ``date_issued``.

    The identifier is the first non-null of the record's identifier, ISBN and URI. If that is empty
    or null, it falls back to the title. An empty identifier does not fall back to the ISBN.
    """
    identifier_expr = (
        "translate(coalesce(record.identifier, record.isbn, record.uri), '/', '|')"
    )
    path_expr = f"concat('{wording.RECORD_FOLDER}/', stem, '.csv')"
    return (
        items_df.selectExpr(
            "*",
            f"coalesce(nullif({identifier_expr}, ''), title) AS identifier",
            "record.date_issued",
        )
        .withColumn("stem", text.stem("identifier"))
        .selectExpr(
            "* EXCEPT (record)",
            f"if(record_url IS NULL, NULL, {path_expr}) AS metadata_path",
        )
    )


def get_catalog_identifiers(catalog_df: DataFrame) -> DataFrame:
    """Return each row's ``item_url``, ``identifier`` (or the title, if null) and ``stem``."""
    identifiers_df = catalog_df.selectExpr(
        "item_url", "coalesce(identifier, title) AS identifier"
    )
    return identifiers_df.withColumn("stem", text.stem("identifier"))
