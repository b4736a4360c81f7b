"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.3 times its size, every document gets two guaranteed copies and the
remaining 0.3 is sampled. Each document has an inclusion probability and a uniform value hashed from
its id, and is ranked by the odds of that value divided by the odds of the probability. The sample
takes the lowest ranks. Sample size is measured in words, the same unit as the targets.

The sampling plan holds one rank cutoff per source, so applying it needs no sort of the documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import (
    WORD_PATTERN,
    broadcast_or_skew_join,
    deduplicate_by_key,
    save,
)
from gleanery.scale.ordering import with_running_total

# Non-null join key that sorts in source order, with the null source last.
_SOURCE_KEY = "coalesce(concat('+', source), '-')"


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    ``share`` is the output size relative to the corpus, and ``max_copies`` caps upsampling.

    ``importance`` is a SQL expression over a document's columns and its ``size`` in words. Within a
    source, inclusion probabilities are proportional to it. The default favors longer documents.
    """

    share: float = 1.0
    max_copies: int = 3
    importance: str = "log1p(size)"
    seed: int = 0


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` columns to each document.

    ``weights`` has a ``weight`` per ``source``. Null is a valid source, duplicate entries are
    summed, and a source without a positive weight gets no copies. Targets are capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by
    weight. Each source ends up within half a document of its target.

    Null texts and texts without words get no copies, a null importance is treated as 0, and ties
    go to the lower id. Rows with a null id are dropped and the rest are deduplicated by id. Other
    columns are preserved unless their names collide with the new ones.
    """
    non_key_cols = [f"`{name}`" for name in docs.columns if name != "doc_id"]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    docs = deduplicate_by_key(docs, *non_key_cols).withColumn("size", size)
    doc_stats = F.expr(
        f"struct({_SOURCE_KEY} AS key, doc_id, size,"
        f" greatest(double({config.importance}), 0d) AS importance)"
    )
    plan = _build_sampling_plan(
        save(docs.select(doc_stats.alias("facts")).select("facts.*")), weights, config
    )

    nested_docs = docs.select(F.struct("*").alias("document"), doc_stats.alias("facts"))
    docs_with_plan = broadcast_or_skew_join(
        nested_docs.select("document", "facts.*"), plan, "key"
    )
    is_sampled = F.coalesce(_pareto_rank(config) <= F.col("cut_off"), F.lit(False))
    copies = F.when(
        F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("long")
    ).otherwise(0)
    passthrough_cols = [
        f"document.`{name}`"
        for name in docs.drop("source_size", "target", "copies").columns
    ]
    return docs_with_plan.select(
        *passthrough_cols, "source_size", "target", copies.alias("copies")
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode each document into ``copies`` rows, numbered from 1 in the ``copy`` column."""
    copy_number = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed_docs.filter("copies > 0").withColumn("copy", copy_number)


def _build_sampling_plan(
    doc_stats: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target, guaranteed copies, words left to sample and rank cutoff."""
    weights = weights.groupBy(F.expr(f"{_SOURCE_KEY} AS key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = doc_stats.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        # Sum as decimal so the result is deterministic regardless of row order.
        F.expr("double(sum(cast(size * importance AS decimal(38, 9)))) AS mass"),
    )
    sources = sources.join(weights, "key", "left")
    sources = sources.withColumn("weight", F.expr("greatest(double(weight), 0d)"))
    sources = save(with_running_total(sources, ["key"], "source_size", "source_start"))

    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, config),
        _max_target_size(config),
    )
    sources = save(
        sources.withColumn("target", target)
        .withColumn(
            "whole_copies",
            F.expr("coalesce(floor(try_divide(target, source_size)), 0)"),
        )
        .withColumn("to_draw", F.expr("target - whole_copies * source_size"))
    )
    ranked = broadcast_or_skew_join(
        doc_stats.filter("size > 0"), sources, "key"
    ).select(
        "key",
        _pareto_rank(config).alias("rank"),
        "size",
        F.expr("source_start + to_draw AS sample_end"),
    )
    cutoffs = (
        with_running_total(ranked, ["key", "rank"], "size", "start")
        .filter("start + size / 2 < sample_end")
        .groupBy("key")
        .agg(F.max("rank").alias("cut_off"))
    )
    return save(sources.join(cutoffs, "key", "left"))


def _max_target_size(config: MixConfig) -> Column:
    return (F.col("source_size") * config.max_copies).cast("double")


def _solve_words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Find the words per unit of weight at which the capped targets sum to the requested size.

    Uses water-filling: each iteration caps the sources that have reached their maximum target and
    redistributes the remainder over the others.
    """
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight >= _max_target_size(config)
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, _max_target_size(config)).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
            F.count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight,
            (config.share * total_words - capped_words) / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def _pareto_rank(config: MixConfig) -> Column:
    """Return a document's Pareto rank. Inclusion probability 1 sorts first, and 0 sorts last."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(config.seed)), 12) + 0.5
    ) / 2.0**52
    inclusion_prob = F.least(
        F.expr("coalesce(try_divide(to_draw * importance, mass), 0d)"), F.lit(1.0)
    )
    odds_ratio = F.try_divide(
        uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
    )
    return F.struct(F.coalesce(odds_ratio, F.lit(float("inf"))).alias("odds"), "doc_id")
