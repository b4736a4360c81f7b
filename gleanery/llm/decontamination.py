"""Find benchmark passages in a corpus using a positional inverted index.

The index has one posting per word in the corpus and can be reused across benchmarks. It is sharded
by document, so postings are never shuffled and frequent terms do not cause skew. Within a shard,
postings are sorted by term hash, so scans can skip the posting lists they do not need.

A search reads the posting lists of each phrase's two rarest terms, shifts one by the gap between
the terms and intersects them. The other terms are checked only at the remaining candidate
positions.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.frames import (
    compact_partitions,
    broadcast_or_skew_join,
    deduplicate_by_key,
    save,
)
from gleanery.scale import limits
from gleanery.scale.joins import prefilter_by_keys
from gleanery.scale.scratch import new_folder_path

# Matches runs of ASCII alphanumerics and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_PAIR_COLUMNS = ["rarest", "second", "gap"]
_POSTINGS_SCHEMA = "doc_id long, position int, term string, shelf int"
_LEXICON_SCHEMA = "term string, count long"
_ROW_GROUP_BYTES = 4 << 20
# Sorting needs about 25 bytes of heap per byte of Parquet, and several tasks share an executor.
_HEAP_PER_STORED_BYTE = 400


class InvertedIndex(NamedTuple):
    """The ``postings`` of a corpus, and a ``lexicon`` with the ``count`` of each ``term``.

    A posting has a ``doc_id``, a ``position`` and a ``term``. Terms are hashed into 4,096 buckets
    (the ``shelf`` column). Every document ends with a sentinel posting for the empty term.
    """

    postings: DataFrame
    lexicon: DataFrame

    def shelves_of(self, terms: DataFrame) -> DataFrame:
        """Return all postings that share a hash bucket with any ``term`` in ``terms``."""
        buckets = [
            str(row[0])
            for row in terms.select(_term_bucket("term")).distinct().collect()
        ]
        bucket_filter = f"shelf IN ({', '.join(buckets)})" if buckets else "false"
        return self.postings.filter(bucket_filter).drop("shelf")

    def lengths(self) -> DataFrame:
        """Return the word count (``n_words``) of each ``doc_id``."""
        sentinels = self.postings.filter(
            (F.col("shelf") == _term_bucket(F.lit(""))) & (F.col("term") == "")
        )
        return sentinels.selectExpr("doc_id", "bigint(position) AS n_words")


def build_index(docs: DataFrame, path: str | None = None) -> InvertedIndex:
    """Index ``docs`` into a new directory, by default in shared scratch storage, and open it.

    ASCII letters are lowercased, and non-alphanumeric ASCII characters delimit words. Null or empty
    texts have no words. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    spark = docs.sparkSession
    path = path or new_folder_path(spark, "index")
    tokens = F.array_append(_extract_words(F.coalesce("text", F.lit(""))), "")
    words = _repartition_docs(docs).select(
        "doc_id", F.posexplode(tokens).alias("position", "word")
    )
    postings = words.select(
        "doc_id", "position", _ascii_lower(F.col("word")).alias("term")
    )
    # Sorting by the numeric hash enables radix sort and still groups each term's postings.
    bucketed = postings.sortWithinPartitions(F.hash("term")).withColumn(
        "shelf", _term_bucket("term")
    )
    writer = bucketed.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(f"{path}/postings", compression="zstd")
    lexicon = (
        spark.read.schema(_POSTINGS_SCHEMA)
        .parquet(f"{path}/postings")
        .groupBy("term")
        .count()
    )
    compact_partitions(lexicon).write.parquet(f"{path}/lexicon", compression="zstd")
    return open_index(spark, path)


def open_index(spark: SparkSession, path: str) -> InvertedIndex:
    """Open the index that ``build_index`` wrote to ``path``."""
    postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings")
    return InvertedIndex(
        postings, spark.read.schema(_LEXICON_SCHEMA).parquet(f"{path}/lexicon")
    )


def find_matches(
    index: InvertedIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words from a benchmark item's ``text``.

    Returns ``doc_id``, ``item_id``, the match's ``start`` and ``n_words`` (both in words), and
    ``is_exact``. In a proximity match, the phrase is anchored on its rarest word and every word is
    within ``slop`` positions of its expected position. Ties for the rarest word are broken by code
    point order. An item shorter than ``window`` is treated as a single phrase. Items with no words
    or a null ``item_id`` never match.
    """
    if window < 1 or slop < 0:
        raise ValueError("A phrase needs a word, and the slop cannot be negative.")
    item_phrases = save(_extract_benchmark_phrases(benchmark, window))
    phrases = save(_with_rarest_pair(item_phrases.select("terms").distinct(), index))
    anchors = _intersect_rarest(
        index, save(phrases.select(_PAIR_COLUMNS).distinct()), slop
    )
    candidates = broadcast_or_skew_join(
        anchors, phrases, _PAIR_COLUMNS, repeats=True
    ).selectExpr("doc_id", "anchor - offset AS start", "phrase", "terms")
    phrase_matches = save(_intersect_all_terms(index, save(candidates), slop))
    items_by_phrase = save(
        item_phrases.join(phrases, "terms").select("phrase", "item_id")
    )
    return (
        broadcast_or_skew_join(phrase_matches, items_by_phrase, "phrase", repeats=True)
        .groupBy("doc_id", "item_id", "start", "n_words")
        .agg(F.max("is_exact").alias("is_exact"))
    )


def contamination_report(index: InvertedIndex, matches: DataFrame) -> DataFrame:
    """Summarize benchmark contamination with one row per ``doc_id``.

    ``n_hit`` is how many of the document's ``n_words`` are covered by exact matches. ``item_ids``
    lists items that match exactly, and ``near_item_ids`` those with only proximity matches.
    Documents with no words get zero counts and empty lists.
    """
    hit_counts = (
        matches.filter("is_exact")
        .selectExpr(
            "doc_id", "explode(sequence(start, start + n_words - 1)) AS position"
        )
        .groupBy("doc_id")
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    matched_items = (
        matches.groupBy("doc_id", "item_id")
        .agg(F.max("is_exact").alias("is_exact"))
        .groupBy("doc_id")
        .agg(
            F.expr(
                "sort_array(collect_list(item_id) FILTER (WHERE is_exact)) AS exact"
            ),
            F.expr(
                "sort_array(collect_list(item_id) FILTER (WHERE NOT is_exact)) AS near"
            ),
        )
    )
    report = (
        index.lengths()
        .join(hit_counts, "doc_id", "left")
        .join(matched_items, "doc_id", "left")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(exact, array()) AS item_ids",
        "coalesce(near, array()) AS near_item_ids",
    )


def _repartition_docs(docs: DataFrame) -> DataFrame:
    """Deduplicate and repartition ``docs`` so each task's postings sort well within its memory.

    Shuffling the texts once is cheaper than spilling their much larger postings.
    """
    texts = deduplicate_by_key(docs, "text")
    sc = docs.sparkSession.sparkContext
    shard_bytes = (sc._jsc.sc().executorMemory() << 20) // _HEAP_PER_STORED_BYTE
    n_shards = limits.scanned_bytes(docs) // shard_bytes + 1
    return texts.repartition(n_shards, "doc_id") if n_shards > 1 else texts


def _term_bucket(term: str | Column) -> Column:
    return F.shiftright(F.hash(term), 20)


def _extract_words(column: str | Column) -> Column:
    return F.regexp_extract_all(column, F.lit(_WORD_PATTERN), 0)


def _ascii_lower(word: Column) -> Column:
    """Lowercase only A-Z. ``lower`` is much cheaper, but also changes non-ASCII letters."""
    is_ascii = F.octet_length(word) == F.length(word)
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(word)).otherwise(translated)


def _extract_benchmark_phrases(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        "item_id", F.transform(_extract_words("text"), _ascii_lower).alias("words")
    )
    start_expr = (
        f"explode(sequence(1, greatest(size(words) - {window - 1}, 1))) AS start"
    )
    return (
        items.filter("item_id IS NOT NULL AND size(words) > 0")
        .selectExpr("*", start_expr)
        .selectExpr("item_id", f"slice(words, start, {window}) AS terms")
        .distinct()
    )


def _with_rarest_pair(phrases: DataFrame, index: InvertedIndex) -> DataFrame:
    """Add a phrase id, the two rarest terms, the rarest one's ``offset`` and their ``gap``.

    Phrases with an out-of-vocabulary term are dropped. A single term is paired with itself.
    """
    phrase_terms = save(
        phrases.selectExpr("terms", "posexplode(terms) AS (offset, term)")
    )
    term_counts = save(prefilter_by_keys(index.lexicon, "term", phrase_terms))
    ranked = (
        broadcast_or_skew_join(phrase_terms, term_counts, "term")
        .groupBy("terms")
        .agg(F.expr("sort_array(collect_list(struct(count, term, offset))) AS ranked"))
        .filter("size(ranked) = size(terms)")
        .selectExpr(
            "terms", "ranked[0] AS one", "coalesce(get(ranked, 1), ranked[0]) AS other"
        )
    )
    return ranked.selectExpr(
        "monotonically_increasing_id() AS phrase",
        "terms",
        "one.term AS rarest",
        "other.term AS second",
        "other.offset - one.offset AS gap",
        "one.offset AS offset",
    )


def _intersect_rarest(index: InvertedIndex, pairs: DataFrame, slop: int) -> DataFrame:
    """Find each rarest term's positions (``anchor``) with the second term at gap +/- ``slop``."""
    terms = save(pairs.selectExpr("explode(array(rarest, second)) AS term").distinct())
    postings = save(prefilter_by_keys(index.shelves_of(terms), "term", terms))
    rarest_postings = prefilter_by_keys(postings, "term", pairs, "rarest").selectExpr(
        "term AS rarest", "doc_id", "position AS anchor"
    )
    second_postings = prefilter_by_keys(
        postings, "term", pairs, "second"
    ).withColumnRenamed("term", "second")
    shifted = broadcast_or_skew_join(
        rarest_postings, pairs, "rarest", repeats=True
    ).selectExpr(
        "*",
        f"explode(sequence(anchor + gap - {slop}, anchor + gap + {slop})) AS position",
    )
    matched = shifted.join(
        second_postings.hint("merge"), ["doc_id", "position", "second"], "left_semi"
    )
    return save(matched.drop("position").distinct())


def _intersect_all_terms(
    index: InvertedIndex, candidates: DataFrame, slop: int
) -> DataFrame:
    """Keep the candidates where every term occurs within ``slop`` of its expected position."""
    expected_postings = candidates.selectExpr(
        "doc_id",
        "start",
        "phrase",
        "size(terms) AS n_words",
        "posexplode(terms) AS (offset, term)",
    ).selectExpr(
        "*",
        f"explode(sequence(start + offset - {slop}, start + offset + {slop})) AS position",
    )
    bin_expr = "struct(doc_id, position div 32 AS stretch)"
    position_bins = save(
        expected_postings.selectExpr(f"{bin_expr} AS stretch").distinct()
    )
    nearby_postings = prefilter_by_keys(
        index.shelves_of(expected_postings), bin_expr, position_bins, "stretch"
    )
    return (
        expected_postings.join(
            nearby_postings.hint("merge"), ["doc_id", "position", "term"]
        )
        .groupBy("doc_id", "start", "phrase", "n_words")
        .agg(
            F.expr("size(collect_set(offset)) AS n_near"),
            F.expr("count_if(position = start + offset) AS n_in_place"),
        )
        .filter("n_near = n_words")
        .selectExpr(
            "doc_id", "start", "phrase", "n_words", "n_in_place = n_words AS is_exact"
        )
    )
