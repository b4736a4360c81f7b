"""Build the frontier of listing pages for a new or resumed harvest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.scale import limits

PAGE_STEP = 20
DEFAULT_LAST_OFFSET = 3000
OFFSET_PLACEHOLDER = "{offset}"


def build_listing_frontier(sources: DataFrame) -> DataFrame:
    """Return ``source_id``, ``listing_offset`` and ``listing_url`` for all pages of each source."""
    return _explode_listing_pages(
        sources.withColumn("start_offset", F.lit(0).cast("long"))
    )


def build_resumed_frontier(sources: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Return the listing pages of each source, starting at its resume point."""
    return _explode_listing_pages(with_resume_points(sources, resume_points))


def with_resume_points(sources: DataFrame, resume_points: DataFrame) -> DataFrame:
    """Add each source's ``last_index`` in the catalog and the ``start_offset`` of that row's page.

    That page is reprocessed, because the previous run may have stopped partway through it.
    """
    if limits.is_light(sources) and limits.is_light(resume_points):
        sources = sources.coalesce(1)
        resume_points = resume_points.coalesce(1).hint("merge")
    return sources.join(resume_points, "source_id", "left").fillna(0, "start_offset")


def _explode_listing_pages(sources: DataFrame) -> DataFrame:
    """Explode listings into pages, splitting into offset ranges first to parallelize long ones."""
    spark = sources.sparkSession
    range_size = PAGE_STEP * limits.rows_per_task(spark)
    offset_ranges = (
        sources.fillna(DEFAULT_LAST_OFFSET, "last_offset")
        .selectExpr(
            "source_id",
            "url_template",
            "last_offset",
            f"explode(if(start_offset <= last_offset, sequence(start_offset, last_offset, {range_size}L),"
            " NULL)) AS stretch",
        )
        .repartition(limits.task_count(spark), "source_id", "stretch")
    )
    range_end = f"stretch + least(last_offset - stretch, {range_size - 1}L)"
    return offset_ranges.selectExpr(
        "*", f"explode(sequence(stretch, {range_end}, {PAGE_STEP}L)) AS listing_offset"
    ).selectExpr(
        "source_id",
        "listing_offset",
        f"replace(url_template, '{OFFSET_PLACEHOLDER}', string(listing_offset)) AS listing_url",
    )
