"""Data profiling for the harvested records, which have no fixed schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import text
from gleanery.scale.scratch import materialize

SUBJECT_LABEL = "dc.subject"
AREA_LABEL = "dc.subject.classification"


def profile_labels(metadata_rows: DataFrame) -> DataFrame:
    """Return usage counts, maximum repeats per record and value statistics per host and label."""
    group_cols = ["host", "label"]
    # Abstracts make up most of the table, so hash long values to reduce the shuffle size.
    digest = F.expr("if(octet_length(value) < 64, value, sha2(value, 256))")
    rows = (
        metadata_rows.filter("label IS NOT NULL")
        .select(
            *group_cols,
            "item_url",
            "row_no",
            F.length("value").alias("length"),
            F.when(text.is_filled("value"), digest).alias("digest"),
        )
        .distinct()
    )
    usage_stats = (
        rows.groupBy(*group_cols, "item_url")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_items"),
            F.max("count").alias("max_per_item"),
        )
    )
    value_stats = rows.groupBy(*group_cols).agg(
        F.expr("count_if(digest IS NULL) AS n_blank"),
        F.count_distinct("digest").alias("n_values"),
        F.max("length").alias("max_length"),
    )
    return usage_stats.join(value_stats, group_cols)


def get_item_subjects(metadata_rows: DataFrame, *labels: str) -> DataFrame:
    """Return distinct pairs of ``item_url`` and trimmed, lower-cased ``subject`` for ``labels``."""
    subject_rows = metadata_rows.filter(
        F.col("label").isin(*labels) & text.is_filled("value")
    )
    return subject_rows.select(
        "item_url", F.lower(text.trimmed("value")).alias("subject")
    ).distinct()


def frequent_subjects(metadata_rows: DataFrame, one_in: int = 500) -> DataFrame:
    """Return item counts for subjects that make up at least ``1 / one_in`` of all occurrences.

    Deduplication already requires the only large shuffle, so exact counts add little cost.
    """
    subjects = get_item_subjects(metadata_rows, SUBJECT_LABEL)
    counts = materialize(subjects.groupBy("subject").agg(F.count("*").alias("n_items")))
    return counts.filter(
        F.col("n_items") * one_in >= counts.agg(F.sum("n_items")).scalar()
    )
