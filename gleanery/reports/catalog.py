"""Validate, summarize and search the catalog."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery import wording
from gleanery.functions import text, urls
from gleanery.reports.documents import is_document_path

OPTIONAL_FIELDS = (
    "identifier",
    "authors",
    "abstract",
    "collections",
    "date_issued",
    "uri",
    "metadata_path",
)


def catalog_faults(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog row and violated ``rule``; empty if the catalog is valid."""
    rows = catalog.select("item_index", "source_id")

    def find_violations(valid_indexes: DataFrame, rule: str) -> DataFrame:
        return rows.join(valid_indexes, "item_index", "left_anti").withColumn(
            "rule", F.lit(rule)
        )

    def min_index_by(*key_cols: str) -> DataFrame:
        return catalog.groupBy(*key_cols).agg(F.min("item_index").alias("item_index"))

    row_checks = F.array(
        F.when(~text.is_filled("identifier"), "no_identifier"),
        F.when(~F.col("listing_url").rlike(urls.OFFSET_PATTERN), "no_offset"),
        F.when(
            F.size(F.array_compact("attachments")) > wording.MAX_SHEET_ATTACHMENTS,
            "too_many_attachments",
        ),
    )
    violations = [
        find_violations(
            rows.selectExpr("item_index + 1 AS item_index").union(min_index_by()),
            "index_gap",
        ),
        find_violations(min_index_by("title"), "repeated_title"),
        find_violations(min_index_by("item_url"), "repeated_url"),
        catalog.select(
            *rows.columns, F.explode(F.array_compact(row_checks)).alias("rule")
        ),
    ]
    return reduce(DataFrame.unionByName, violations).select(
        "item_index", "rule", "source_id"
    )


def field_completeness(catalog: DataFrame) -> DataFrame:
    """Count null, blank and populated values per source and optional field."""
    counts = [
        F.struct(
            F.lit(field).alias("field"),
            F.count(field).alias("n_present"),
            F.count_if(text.is_filled(field)).alias("n_filled"),
        )
        for field in OPTIONAL_FIELDS
    ]
    source_counts = catalog.groupBy("source_id").agg(
        F.count("*").alias("n_rows"), F.array(*counts).alias("counts")
    )
    return source_counts.selectExpr("*", "inline(counts)").selectExpr(
        "source_id",
        "field",
        "n_rows - n_present AS n_absent",
        "n_present - n_filled AS n_blank",
        "n_filled",
        "n_filled / n_rows AS filled_share",
    )


def publications_by_collection_year(catalog: DataFrame) -> DataFrame:
    """Count publications and those with a document per collection and year, with a running total.

    Years have four digits, which bounds the size of each collection's window partition.
    """
    collection_names = F.array_distinct(
        F.array_remove(F.split("collections", wording.COLLECTION_SEPARATOR), "")
    )
    rows = catalog.select(
        F.explode_outer(collection_names).alias("collection"),
        text.year("date_issued").alias("issue_year"),
        F.exists("attachments.path", is_document_path).alias("has_document"),
    )
    yearly_counts = (
        rows.fillna(wording.NOT_AVAILABLE, "collection")
        .groupBy("collection", "issue_year")
        .agg(
            F.count("*").alias("n_publications"),
            F.count_if("has_document").alias("n_with_document"),
        )
    )
    dated_count = F.when(F.col("issue_year").isNotNull(), F.col("n_publications"))
    cumulative_window = Window.partitionBy("collection").orderBy(
        F.asc_nulls_first("issue_year")
    )
    return yearly_counts.withColumn(
        "running_total", F.sum(dated_count).over(cumulative_window)
    )


def search_catalog(
    catalog: DataFrame, search_text: str, first_year: int, last_year: int
) -> DataFrame:
    """Return publications in the year range with every search term in their title or abstract.

    Matching is whole-word, case-insensitive and accent-insensitive. The catalog is scanned once.
    """
    in_year_range = catalog.withColumn("issue_year", text.year("date_issued")).filter(
        F.col("issue_year").between(first_year, last_year)
    )
    search_terms = catalog.sparkSession.range(1, numPartitions=1).select(
        text.words(F.lit(search_text))
    )
    tokenized = in_year_range.withColumns(
        {
            "wanted": search_terms.scalar(),
            "title_words": text.words("title"),
            "abstract_words": text.words("abstract"),
        }
    )
    hit_counts_sql = ", ".join(
        f"size(filter({field}_words, word -> array_contains(wanted, word))) AS {field}_hits"
        for field in ("title", "abstract")
    )
    is_match = (
        "forall(wanted, word -> array_contains(title_words || abstract_words, word))"
    )
    # Select matches with inline; a filter would be pushed down and tokenize each text again.
    return tokenized.selectExpr(
        "item_index",
        "title",
        "authors",
        "item_url",
        "issue_year",
        f"inline(if({is_match}, array(struct({hit_counts_sql})), NULL))",
    )
