"""Quality checks on captured pages: selector coverage, redirects and content changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.captures import (
    keep_first_successful,
    deduplicate_captures,
    get_successful_captures,
)
from gleanery.operators.extraction import extract, match_selectors
from gleanery.operators.items import with_joined_names
from gleanery.profiles import REPOSITORY_PROFILE, Profile
from gleanery.scale import limits
from gleanery.scale.joins import prefilter_by_keys, split_by_key_filter
from gleanery.scale.scratch import materialize
from gleanery.tables import CAPTURE_ORDER

_COVERAGE_COLUMNS = {
    "item_links": "n_item_links",
    "title": "n_title",
    "abstract": "n_abstract",
    "authors": "n_authors",
    "uri": "n_uri",
    "record_url": "n_record_link",
    "collections": "n_collections",
    "fallback_links": "n_fallback",
    "primary_links": "n_primary",
    "record_rows": "n_table",
}
_COMPARED_FIELDS = ("title", "abstract", "uri", "authors", "collections")


def selector_coverage(
    captures: DataFrame, profile: Profile = REPOSITORY_PROFILE
) -> DataFrame:
    """Count, per host, the pages that match each selector and the pages that match none."""
    is_page = "http_status = 200 AND html IS NOT NULL"
    candidates = get_successful_captures(
        captures,
        "host",
        "address",
        F.expr(f"{is_page} AS is_page"),
        F.expr(f"if({is_page}, html, NULL) AS html"),
    )
    pages = keep_first_successful(
        match_selectors(limits.repartition_small_scan(candidates), profile).drop(
            "address"
        )
    )
    return (
        pages.filter("is_page")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_pages"),
            *[F.count(field).alias(name) for field, name in _COVERAGE_COLUMNS.items()],
            F.count_if(F.coalesce(*_COVERAGE_COLUMNS).isNull()).alias("n_unmatched"),
        )
    )


def redirect_targets(captures: DataFrame) -> DataFrame:
    """Return addresses that several URLs resolve to, indicating item aliases or a login page."""
    deduped = deduplicate_captures(
        captures, "address", "host", F.expr("html IS NULL AS is_file")
    )
    targets = deduped.groupBy("address").agg(
        F.count("*").alias("n_urls"),
        F.expr("count_if(url != address) AS n_redirected"),
        F.count_if("is_file").alias("n_files"),
        F.count_distinct("host").alias("n_hosts"),
        F.min("url").alias("first_url"),
    )
    return targets.filter("n_urls > 1")


def changed_items(
    captures: DataFrame, profile: Profile = REPOSITORY_PROFILE
) -> DataFrame:
    """Return the fields that differ between an item page's harvested and latest captures.

    If the latest capture has no title, only the title change is reported. Only pages whose HTML
    or address changed are parsed.
    """
    pages = get_successful_captures(captures, "address", "html")
    order_key = F.struct(*CAPTURE_ORDER)
    recapture_flags = pages.groupBy("url").agg(
        F.expr("min(capture_id) != max(capture_id) AS is_recaptured")
    )
    version = F.expr("struct(capture_id, struct(address, sha2(html, 256)) AS page)")
    first_and_last = (
        prefilter_by_keys(
            pages, "url", materialize(recapture_flags.filter("is_recaptured"))
        )
        .groupBy("url")
        .agg(
            F.min_by(version, order_key).alias("old"),
            F.max_by(version, order_key).alias("new"),
            F.max("fetched_at").alias("seen_at"),
        )
    )
    versions = materialize(
        first_and_last.filter("old.page != new.page").selectExpr(
            "seen_at",
            "posexplode(array(old.capture_id, new.capture_id)) AS (version, capture_id)",
        )
    )
    changed_pages, _ = split_by_key_filter(pages, "capture_id", versions)
    extracted = extract(changed_pages, _COMPARED_FIELDS, profile)
    versioned_fields = with_joined_names(
        extracted.dropDuplicates(["capture_id"]).join(versions, "capture_id")
    )
    values = F.struct(*_COMPARED_FIELDS)
    compared = versioned_fields.groupBy("url", "seen_at").agg(
        F.min_by(values, "version").alias("old"),
        F.max_by(values, "version").alias("new"),
    )
    stack_args = ", ".join(
        f"'{field}', old.{field}, new.{field}" for field in _COMPARED_FIELDS
    )
    return (
        compared.filter("old.title IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(_COMPARED_FIELDS)}, {stack_args}) AS (field, old_value, new_value)",
        )
        .filter(
            "NOT old_value <=> new_value AND (field = 'title' OR new.title IS NOT NULL)"
        )
        .select("url", "field", "old_value", "new_value", "seen_at")
    )


def preview_profile(
    pages: DataFrame, profile: Profile = REPOSITORY_PROFILE
) -> DataFrame:
    """Extract fields from each page with ``profile`` and flag the first occurrence of each title.

    ``pages`` has ``page_id``, ``url`` and ``html``. Use this to tune a profile before harvesting.
    """
    repartitioned = limits.repartition_small_scan(
        pages.selectExpr("page_id", "url AS address", "html")
    )
    extracted = materialize(
        extract(
            repartitioned, ["title", "abstract", "item_links", "collections"], profile
        )
    )
    first_pages = (
        extracted.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(F.min("page_id").alias("page_id"))
    )
    return extracted.join(
        first_pages.selectExpr("page_id", "true AS is_first"), "page_id", "left"
    ).selectExpr(
        "page_id",
        "title",
        "abstract",
        "coalesce(item_links, array()) AS links",
        "collections",
        "is_first IS TRUE AS is_first",
    )
