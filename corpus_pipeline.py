"""Five-stage pipeline that turns a documents table into a training mix.

Each stage takes a session, the previous stage's output, and the input table directory. All but
the last preserve the input columns, even those whose names collide with an operator's output.
No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.blocks import BLOCK_BYTES
from gleanery.llm.decontamination import build_index, find_matches
from gleanery.llm.frames import deduplicate_by_key, save, exclude_docs
from gleanery.llm.jaccard_join import find_near_duplicates
from gleanery.llm.mixing import mix_sources, explode_copies
from gleanery.llm.quality_rules import evaluate_quality
from gleanery.llm.queries import read, round_robin_weights
from gleanery.llm.sanitization import sanitize

# The same executor runs every stage, and its Python workers retain the memory allocated for their
# largest batch. Spark's default batch sizes assume rows much smaller than a document.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BLOCK_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules. Thresholds are inclusive.

    Null and empty texts count as too short. Duplicate rows are all kept or all dropped.
    """
    _set_small_batch_defaults(spark)
    evaluated_df = evaluate_quality(_select_with_row_struct(docs, "text", "lang"))
    return evaluated_df.filter("kept").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Rows with a null ID are dropped. Texts with no words are kept.
    """
    _set_small_batch_defaults(spark)
    clusters_df = find_near_duplicates(docs).documents
    value_cols = [f"`{name}`" for name in docs.columns if name != "doc_id"]
    deduplicated_df = exclude_docs(
        deduplicate_by_key(docs, *value_cols),
        clusters_df.filter("doc_id != component_id"),
    )
    return deduplicated_df.select(*(f"`{name}`" for name in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop IDs whose text contains a benchmark passage. Null texts and null IDs are kept."""
    _set_small_batch_defaults(spark)
    return exclude_docs(
        docs, find_matches(build_index(docs), read(spark, sf_dir, "benchmark"))
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, preserving all rows and nulls."""
    _set_small_batch_defaults(spark)
    row = F.col("row").withField("text", F.col("sanitized"))
    if "n_chars" in docs.columns:
        sanitized_length = F.when(F.size("spans") > 0, F.length("sanitized"))
        row = row.withField("n_chars", F.coalesce(sanitized_length, "row.n_chars"))
    return (
        sanitize(_select_with_row_struct(docs, "doc_id", "text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered in the ``copy`` column.

    Documents with no words are excluded. If the input already has a ``copy`` column, underscores
    are appended to the new column's name until it is unique.
    """
    _set_small_batch_defaults(spark)
    copy_col = "copy"
    while copy_col in map(str.lower, docs.columns):
        copy_col += "_"
    sources_df = _select_with_row_struct(docs, "doc_id", "source", "text")
    copies_df = explode_copies(mix_sources(sources_df, round_robin_weights(docs)))
    return copies_df.select("row.*", F.col("copy").alias(copy_col))


STAGES = [
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


def _set_small_batch_defaults(spark: SparkSession) -> None:
    """Apply the small-batch settings that are not already set on the session.

    They are not restored afterwards, because the caller evaluates the stage's result lazily.
    """
    for key, value in _SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full input as a ``row`` struct, safe from name collisions."""
    return docs.select(*columns, F.struct("*").alias("row"))
