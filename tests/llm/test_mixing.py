"""Tests for source mixing: targets, upsampling caps and inclusion probabilities."""

from statistics import mean

import pytest
from xxhash import xxh64_intdigest

from gleanery.llm.mixing import MixConfig, mix_sources, explode_copies
from tests.llm.corpus import table, add_duplicates_and_null_ids
from tests.plain.data import group_by_key
from tests.support import collect_rows, collect_tuples

WEIGHT_SCHEMA = "source string, weight long"


def test_sources_meet_their_capped_targets_under_any_partitioning(spark, as_if_large):
    sizes = {
        "hot": [1 + n % 40 for n in range(600)],
        "tiny": [5, 5],
        None: [10] * 300,
        "off": [9],
    }
    texts = [
        (source, "w " * size)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    texts += [("hot", None), ("hot", ""), ("blank", " ")]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    docs = table(spark, "doc_id long, source string, text string", rows)
    docs = add_duplicates_and_null_ids(
        docs.selectExpr("*", "'mine' AS key", "'clash' AS size", "'clash' AS target")
    )
    weights = [
        ("hot", 1),
        ("tiny", 5),
        (None, 1),
        (None, 1),
        ("blank", 4),
        ("absent", 7),
    ]
    weights = table(spark, WEIGHT_SCHEMA, weights)

    mixed = mix_sources(docs, weights)
    by_source = group_by_key(collect_rows(mixed), "source")
    remaining_budget = sum(map(sum, sizes.values())) - 3 * 10 - 3 * 3000
    targets = {"hot": remaining_budget, "tiny": 30, None: 9000, "off": 0, "blank": 0}
    assert sum(map(len, by_source.values())) == len(rows)
    for source, source_rows in by_source.items():
        assert {(row["target"], row["key"]) for row in source_rows} == {
            (targets[source], "mine")
        }
        assert (
            abs(
                sum(row["size"] * row["copies"] for row in source_rows)
                - targets[source]
            )
            <= 20
        )
        assert all(row["copies"] <= 3 * (row["size"] > 0) for row in source_rows)
    repartitioned = mix_sources(docs.repartition(5), weights)
    assert collect_tuples(repartitioned, "doc_id", "copies") == collect_tuples(
        mixed, "doc_id", "copies"
    )
    assert collect_tuples(explode_copies(mixed.filter("doc_id = 600")), "copy") == [
        (1,),
        (2,),
        (3,),
    ]


def test_documents_are_sampled_in_proportion_to_importance(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "'s' AS source",
        "'a b' AS text",
        "array(NULL, 1, 3)[id % 3] AS worth",
    )
    mixed = mix_sources(
        docs,
        table(spark, WEIGHT_SCHEMA, [("s", 1)]),
        MixConfig(1.3, importance="worth"),
    )
    mean_copies = {
        importance: mean(row["copies"] for row in group)
        for importance, group in group_by_key(collect_rows(mixed), "worth").items()
    }
    assert mean_copies == pytest.approx({None: 1, 1: 1.225, 3: 1.675}, abs=0.02)
    assert mean(mean_copies.values()) == pytest.approx(1.3)


def test_sample_matches_reference_pareto_sampling(spark):
    sizes = [1 + n * n % 50 for n in range(300)] + [700_000]
    importance = [n % 4 for n in range(300)] + [1]
    rows = [
        (n, "s" if n < 300 else "long", "word " * sizes[n], importance[n])
        for n in range(301)
    ]
    docs = table(spark, "doc_id long, source string, text string, worth long", rows)
    source_size = sum(sizes[:300])
    weighted_size = sum(map(int.__mul__, sizes[:300], importance))

    def compute_pareto_rank(doc_id, sample_size):
        hashed = xxh64_intdigest(
            bytes(4), xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        )
        uniform = ((hashed >> 12) + 0.5) / 2**52
        prob = min(sample_size * importance[doc_id] / weighted_size, 1)
        return uniform / (1 - uniform) * (1 - prob) / prob if prob else float("inf")

    # The larger sample also needs some zero-probability documents. Their ties are broken by ID.
    for epochs in (1.3, 2.9):
        config = MixConfig(epochs * source_size / sum(sizes), importance="worth")
        mixed = mix_sources(docs, table(spark, WEIGHT_SCHEMA, [("s", 1)]), config)
        sample_size, cumulative_size, expected = (
            epochs % 1 * source_size,
            0,
            {300: (700_000, 0)},
        )
        for n in sorted(range(300), key=lambda n: compute_pareto_rank(n, sample_size)):
            expected[n] = sizes[n], int(epochs) + (
                cumulative_size + sizes[n] / 2 < sample_size
            )
            cumulative_size += sizes[n]
        assert {
            row[0]: row[1:] for row in collect_tuples(mixed, "doc_id", "size", "copies")
        } == expected
