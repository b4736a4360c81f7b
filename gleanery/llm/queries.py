"""Queries that run each operator with its default settings on a directory of tables.

The results are summary reports, with counts and digests in place of the full texts and spans.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm import decontamination, line_quality, toxicity, warc
from gleanery.llm.clustering import cluster_vectors
from gleanery.llm.frames import broadcast_or_skew_join, save
from gleanery.llm.identifiers import IDENTIFIER_KINDS
from gleanery.llm.jaccard_join import find_near_duplicates
from gleanery.llm.learning import is_held_out
from gleanery.llm.mixing import mix_sources
from gleanery.llm.packing import tokenize_and_chunk, pack_pieces
from gleanery.llm.prefix_trie import PrefixTrie
from gleanery.llm.quality_rules import evaluate_quality
from gleanery.llm.repeats import remove_repeats, find_repeated_words
from gleanery.llm.sanitization import sanitize
from gleanery.scale.ordering import numbered
from gleanery.scale.scratch import new_folder_path
from gleanery.sources.batches import iter_bounded_batches
from gleanery.sources.chunks import group_chunks_by_file


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's identifier counts and all spans replaced by sanitization."""
    sanitized = sanitize(read(spark, data_dir, "documents"))
    spans = F.col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return sanitized.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_terms"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read(spark, data_dir, "documents")).documents


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its share of good lines, predicting good quality at 0.3 or above."""
    docs = read(spark, data_dir, "documents")
    model = line_quality.fit_line_model(
        docs, _load_training_labels(spark, data_dir, "quality")
    )
    return line_quality.score_quality(docs, model).select(
        *_prediction_columns(0.3),
        F.size("lines").alias("n_lines"),
        F.expr("size(filter(lines, line -> NOT line.is_good)) AS n_bad_lines"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and the offsets of its offending sentences."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, _load_training_labels(spark, data_dir, "toxic")
    )
    return toxicity.score_toxicity(docs, model).select(
        *_prediction_columns(0.5),
        F.expr(
            "array_join(transform(offending, s -> s.start || ':' || s.end), ',') AS sentences"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the size of the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, round_robin_weights(docs)).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = docs.selectExpr("source IS NULL AS is_null", "source").distinct()
    ranked = numbered(sources, ["is_null", "source"], "rank", start=0)
    return ranked.selectExpr("source", "rank % 3 + 1 AS weight")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by a 10-gram shared with a benchmark item."""
    index = decontamination.build_index(read(spark, data_dir, "documents"))
    matches = decontamination.find_matches(
        index, read(spark, data_dir, "benchmark"), slop=1
    )
    item_ids_expr = "array_join(sort_array(cast(item_ids AS array<string>)), ',')"
    return decontamination.contamination_report(index, matches).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read the captures back and report how each was stored."""
    archive_dir = new_folder_path(spark, "archives")
    warc.write_archives(
        warc.build_page_records(read(spark, data_dir, "pages")), archive_dir
    )
    page_id_expr = r"bigint(regexp_extract(string(payload), 'page-id: (-?\\d+)'))"
    records = warc.read_records(spark, archive_dir).selectExpr(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "if(record_type = 'response', bigint(length(payload)), NULL) AS n_bytes",
        "if(record_type = 'response', sha1(payload), NULL) AS digest",
        f"if(record_type = 'metadata', {page_id_expr}, NULL) AS page_id",
    )
    return warc.resolve_revisits(save(warc.assemble_captures(records))).selectExpr(
        "metadata[0].page_id AS page_id",
        "coalesce(response.n_bytes, original.response.n_bytes) AS payload_bytes",
        "coalesce(response.digest, original.response.digest) AS payload_digest",
        "response.record_type AS record_type",
        "original.metadata[0].page_id AS refers_to",
        "1 + size(requests) + size(metadata) AS n_records",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word counts, distances from its language and filter decision."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "char_distance",
        "word_distance",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing repeated substrings of 400+ bytes.

    ``n_passage_words`` counts words in repeated passages of over 50 words, of any byte length.
    """
    docs = read(spark, data_dir, "documents")
    passages = save(
        find_repeated_words(docs).selectExpr("doc_id", "n_words AS n_passage_words")
    )
    return broadcast_or_skew_join(
        remove_repeats(docs), passages, "doc_id", "left", hot={}
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "coalesce(n_passage_words, 0) AS n_passage_words",
        "spans",
        "kept",
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each trie node with a digest of the ids of the conversations that end at it."""
    node_key = ["conv_id", "depth"]
    schema = pa.schema(
        {"conv_id": pa.int64(), "depth": pa.int64(), "ends_sha256": pa.string()}
    )

    def hash_node(key_values: tuple[int, int], chunks: Iterator[pa.Buffer]) -> dict:
        hasher = hashlib.sha256(next(chunks))
        for chunk in chunks:
            hasher.update(b",")
            hasher.update(chunk)
        return dict(zip(node_key, key_values), ends_sha256=hasher.hexdigest())

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_bounded_batches(
            (hash_node(*group) for group in group_chunks_by_file(batches, *node_key)),
            schema,
        )

    # SHA-256 is sequential, so serialize a node's id lists in parallel, then stream them in order.
    id_chunks = trie.ends.selectExpr(
        *node_key,
        "ended[0] AS first",
        "array_join(cast(ended AS array<string>), ',') AS content",
    )
    sorted_chunks = id_chunks.repartition(*node_key).sortWithinPartitions(
        *node_key, "first"
    )
    digests = sorted_chunks.mapInArrow(
        hash_partition, "conv_id long, depth long, ends_sha256 string"
    )
    report = trie.nodes.join(digests, node_key, "left")
    return report.fillna(hashlib.sha256().hexdigest(), "ends_sha256").selectExpr(
        "* EXCEPT (n_words)", "n_words"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of eight clusters, and report inertia and a centroid digest."""
    assignments, centroids = cluster_vectors(read(spark, data_dir, "embeddings"))
    distance_sum = F.expr("if(count(distance) = count(*), try_sum(distance), NULL)")
    inertia = dict(assignments.rollup("cluster").agg(distance_sum).collect())
    centroid_strings = [",".join(map(str, centroid)) for centroid in centroids]
    cluster_inertias = F.lit(
        [inertia.get(cluster_id) for cluster_id in range(len(centroids))]
    )
    return assignments.withColumns(
        {
            "cluster_inertia": cluster_inertias.cast("array<long>")[F.col("cluster")],
            "inertia": F.lit(inertia.get(None)).cast("long"),
            "centroid_sha256": F.sha2(
                F.lit(centroid_strings).cast("array<string>")[F.col("cluster")], 256
            ),
        }
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 1,024 tokens and report each chunk's position."""
    chunks = tokenize_and_chunk(read(spark, data_dir, "documents"))
    return pack_pieces(chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def _load_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    return labels.select("doc_id", F.col(column).alias("label"))


def _prediction_columns(threshold: float) -> list[Column]:
    return [
        F.col("doc_id"),
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("score"),
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(page_id = stored OR payload_bytes < 1000, 'response', 'revisit') AS record_type,
       if(record_type = 'revisit', stored, NULL) AS refers_to, 3 AS n_records
FROM (SELECT page_id, coalesce(html, '') AS payload,
             max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored
      FROM pages)
"""
