"""Detect catalog key collisions (one key, several works) and duplicates (one work, several keys)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions import text
from gleanery.operators.metadata import get_catalog_identifiers
from gleanery.scale.components import find_components_by_shared_key
from gleanery.scale.joins import salted_join
from gleanery.scale.scratch import materialize

# Shorter titles, such as "Editorial", are too generic to identify a work.
MIN_DISTINCTIVE_WORDS = 5


def title_collisions(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return titles shared by several item URLs, of which a harvest keeps only one.

    Multiple abstracts for a title suggest that deduplication is dropping distinct works.
    """
    columns = (
        "title",
        "item_url",
        "source_id",
        F.sha2(text.null_if_blank("abstract"), 256).alias("abstract"),
    )
    combined = staged.filter("title IS NOT NULL").select(
        *columns, F.lit(False).alias("in_catalog")
    )
    combined = materialize(
        combined.union(catalog.select(*columns, F.lit(True))).distinct()
    )
    known_urls = catalog.selectExpr("item_url", "true AS is_known_url").distinct()
    title_stats = (
        salted_join(combined, known_urls, "item_url")
        .groupBy("title")
        .agg(
            F.count_distinct("item_url").alias("n_urls"),
            F.count_distinct("source_id").alias("n_sources"),
            F.expr(
                "count(DISTINCT item_url) FILTER (WHERE is_known_url IS NULL) AS n_uncataloged"
            ),
            F.count_distinct("abstract").alias("n_abstracts"),
            F.bool_or("in_catalog").alias("in_catalog"),
        )
    )
    return title_stats.filter("n_urls > 1")


def stem_collisions(identified: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return file stems shared by several items across ``identified`` and the catalog."""
    combined = identified.selectExpr(
        "item_url", "identifier", "stem", "false AS is_cataloged"
    ).union(get_catalog_identifiers(catalog).withColumn("is_cataloged", F.lit(True)))
    stem_stats = combined.groupBy("stem").agg(
        F.count_distinct("item_url").alias("n_items"),
        F.count_distinct("identifier").alias("n_identifiers"),
        F.expr("count(DISTINCT item_url) FILTER (WHERE is_cataloged) AS n_cataloged"),
        F.min("item_url").alias("first_item_url"),
    )
    return stem_stats.filter("n_items > 1")


def same_work_groups(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Group item URLs into connected components by shared permanent URI or distinctive title."""
    columns = ("item_url", "uri", "title")
    combined = (
        staged.select(*columns)
        .union(catalog.select(*columns))
        .withColumn("words", text.words("title"))
    )
    uri_key = F.concat(F.lit("uri "), text.null_if_blank("uri"))
    title_key = F.when(
        F.size("words") >= MIN_DISTINCTIVE_WORDS,
        F.concat_ws(" ", F.lit("title"), "words"),
    )
    match_keys = combined.select(
        "item_url", F.explode(F.array(uri_key, title_key)).alias("link")
    )
    return find_components_by_shared_key(
        match_keys, "item_url", "link"
    ).withColumnRenamed("group", "group_url")
