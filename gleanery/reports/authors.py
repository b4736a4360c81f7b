"""Author and co-authorship reports. ``author_key`` is the normalized, lowercased name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions import text
from gleanery.scale.components import find_components_by_shared_key
from gleanery.scale.joins import salted_join, generate_pairs_by_key
from gleanery.scale.scratch import materialize

AUTHOR_LABEL = "dc.contributor.author"


def get_author_rows(metadata_rows: DataFrame) -> DataFrame:
    """Return the author metadata rows with a non-empty ``author_key`` column added."""
    author_rows = metadata_rows.filter(
        f"label = '{AUTHOR_LABEL}' AND value IS NOT NULL"
    )
    # Drop empty keys with explode; a filter would normalize every name a second time.
    key_array = F.array_remove(F.array(F.lower(text.plain_form("value"))), "")
    return author_rows.withColumn("author_key", F.explode(key_array))


def get_authorships(metadata_rows: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``item_url`` and ``author_key``."""
    return get_author_rows(metadata_rows).select("item_url", "author_key").distinct()


def author_index(metadata_rows: DataFrame) -> DataFrame:
    """Return each author key's spellings, most frequent spelling, and item and host counts."""
    rows = get_author_rows(metadata_rows).select(
        "item_url", "row_no", "host", "value", "author_key"
    )
    return (
        rows.distinct()
        .groupBy("author_key")
        .agg(
            F.mode("value", deterministic=True).alias("display_name"),
            F.sort_array(F.collect_set("value")).alias("spellings"),
            F.count_distinct("item_url").alias("n_items"),
            F.count_distinct("host").alias("n_hosts"),
        )
    )


def top_authors_per_host(metadata_rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each host's ``top_n`` authors by item count.

    Spark applies the limit within each task before the window shuffle.
    """
    item_counts = (
        get_author_rows(metadata_rows)
        .groupBy("host", "author_key")
        .agg(F.count_distinct("item_url").alias("n_items"))
    )
    rank = F.row_number().over(
        Window.partitionBy("host").orderBy(F.desc("n_items"), "author_key")
    )
    ranked = item_counts.select(
        "host", rank.alias("author_rank"), "author_key", "n_items"
    )
    return ranked.filter(F.col("author_rank") <= top_n)


def coauthor_pairs(metadata_rows: DataFrame) -> DataFrame:
    """Return each co-author pair with its shared item count and collaboration strength.

    An item with k authors adds 1/(k-1) to the strength. Every pair is part of the output, so none
    can be pruned. Pairs for items with very many authors are generated in blocks.
    """
    authorships = materialize(get_authorships(metadata_rows))
    author_counts = authorships.groupBy("item_url").count().filter("count > 1")
    weighted = materialize(salted_join(authorships, author_counts, "item_url", "inner"))
    pairs = generate_pairs_by_key(
        weighted, "item_url", "author_key", ("author_a", "author_b")
    )
    return pairs.groupBy("author_a", "author_b").agg(
        F.count("*").alias("n_items"), F.expr("sum(1 / (count - 1)) AS strength")
    )


def coauthor_groups(metadata_rows: DataFrame) -> DataFrame:
    """Return each author's connected component with its minimum key and author and item counts."""
    authorships = materialize(get_authorships(metadata_rows))
    # An item belongs to exactly one component, so count it under only one of its authors.
    item_counts = (
        authorships.groupBy("item_url")
        .agg(F.min("author_key").alias("author_key"))
        .groupBy("author_key")
        .count()
    )
    authors = materialize(
        find_components_by_shared_key(authorships, "author_key", "item_url").join(
            item_counts, "author_key", "left"
        )
    )
    totals = authors.groupBy("group").agg(F.sum("count").alias("group_items"))
    return salted_join(authors, totals, "group").selectExpr(
        "author_key", "group AS group_key", "group_size", "group_items"
    )
