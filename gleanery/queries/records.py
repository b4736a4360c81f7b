"""Queries over stored metadata records: labels, subjects and authors."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.queries.common import WHITE_SPACE_SQL, load
from gleanery.reports import authors, people, records
from gleanery.tables import METADATA_ROWS


def metadata_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the usage and cardinality of each metadata label per repository."""
    return records.profile_labels(load(spark, data_dir, METADATA_ROWS))


METADATA_LABEL_PROFILE_SQL = f"""
SELECT host, label, count(*) AS n_rows, count(DISTINCT item_url) AS n_items,
       max(in_item) AS max_per_item, count(*) FILTER (filled IS NOT TRUE) AS n_blank,
       count(DISTINCT value) FILTER (filled) AS n_values,
       max(length(value))::INT AS max_length
FROM (SELECT *, count(*) OVER (PARTITION BY host, label, item_url) AS in_item,
             regexp_matches(value, '[^{WHITE_SPACE_SQL}]') AS filled
      FROM (SELECT DISTINCT * FROM metadata_rows WHERE label IS NOT NULL))
GROUP BY host, label
"""


def frequent_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject keywords that account for at least 0.2% of all occurrences."""
    return records.frequent_subjects(load(spark, data_dir, METADATA_ROWS))


FREQUENT_SUBJECTS_SQL = f"""
SELECT subject, count(DISTINCT item_url) AS n_items
FROM (SELECT item_url, lower(regexp_replace(
                 value, '^[{WHITE_SPACE_SQL}]+|[{WHITE_SPACE_SQL}]+$', '', 'g')) AS subject
      FROM metadata_rows WHERE label = 'dc.subject')
WHERE subject != '' GROUP BY subject QUALIFY 500 * n_items >= sum(n_items) OVER ()
"""


def author_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author with the spelling variants that normalize to their name."""
    return authors.author_index(load(spark, data_dir, METADATA_ROWS))


def top_authors_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors of each repository by publication count."""
    return authors.top_authors_per_host(load(spark, data_dir, METADATA_ROWS))


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each co-author pair with its shared item count and collaboration strength."""
    return authors.coauthor_pairs(load(spark, data_dir, METADATA_ROWS))


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each author to a connected component of the co-authorship graph."""
    return authors.coauthor_groups(load(spark, data_dir, METADATA_ROWS))


def disambiguate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author name in each metadata record to a person."""
    return people.disambiguate_authors(load(spark, data_dir, METADATA_ROWS))
