"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import segment_index as index
from gleanery.llm.jaccard_join import find_near_duplicates
from gleanery.llm.segment_index import SimilarityRule
from gleanery.scale import limits
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    add_duplicates_and_null_ids,
    words,
)
from tests.support import assert_rows_equal, collect_tuples


def generate_near_duplicates(seed, sizes, n_variants):
    """Generate edited and truncated variants of a few texts, with many pairs near the threshold."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        variants = [words(f"{seed}/{size}", size)]
        for _ in range(n_variants):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, size // 25 + 1)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randint(0, 1)] = words(rng.random(), 1)
            variants.append(variant[: max(len(variant) - rng.randint(0, size // 5), 1)])
        texts += map(" ".join, variants)
    return texts


@pytest.mark.parametrize("with_deletions", [False, True])
@pytest.mark.parametrize(
    "rule", [SimilarityRule(), SimilarityRule(1, 30), SimilarityRule(2, 100)], ids=str
)
def test_allocated_probes_find_every_similar_set_of_smaller_or_equal_size(
    rule, with_deletions
):
    texts = generate_near_duplicates(
        1, [*range(1, 22), 31, 32, 33, 47, 64, 100], 12
    ) + [""]
    sets = index.build_shingle_sets(pa.array(texts), rule)
    labels = np.arange(len(texts))
    posting_keys, posting_set_ids = index.build_segments(sets, rule).postings(
        with_deletions
    )
    entries = index.ENTRY_LAYOUT.unpack(
        index.partition_entries(posting_keys, labels[posting_set_ids], 0, 3)
    )
    probe_results = index.ProbeResults(index.answer_entries(**entries))
    probe_keys, probe_set_ids = index.allocate_probes(
        sets, labels, probe_results, rule, with_deletions
    )

    shingles = [set(sets.shingles[sets.owner == n].tolist()) for n in labels]
    similar_pairs = [
        (m, n)
        for m, n in permutations(labels[:-1], 2)
        if len(shingles[m]) >= len(shingles[n])
        and 100 * len(shingles[m] & shingles[n])
        >= rule.percent * len(shingles[m] | shingles[n])
    ]
    assert len(similar_pairs) > 100
    assert all(
        np.isin(
            probe_keys[probe_set_ids == m], posting_keys[posting_set_ids == n]
        ).any()
        for m, n in similar_pairs
    )


def test_components_match_all_pairs_reference(spark, configure):
    configure({limits.ROWS_PER_TASK: 2000, limits.BROADCAST_ROWS: 50})
    passage = words("passage", 120)
    shared_prefix_texts = [" ".join(passage + words(n, n)) for n in range(10, 70, 3)]
    threshold_texts = [" ".join("abcdefgh"), " ".join("ABCDEFG"), " ".join("abcdef")]
    texts = [
        *EDGE_CASE_TEXTS,
        *threshold_texts,
        *shared_prefix_texts,
        *generate_near_duplicates(2, [3, 9, 16, 40, 66, 130], 30),
    ]
    docs = add_duplicates_and_null_ids(
        documents(spark, texts, "place", "group", "n_shingles")
    )

    expected = plain.near_duplicate_groups(dict(enumerate(texts)))
    first_component_ids = [row["component_id"] for row in expected[:13]]
    assert first_component_ids == [0, 1, 2, 3, 4, 4, 6, 7, 8, 9, 10, 10, 12]
    assert_rows_equal(find_near_duplicates(docs).documents, expected)


def test_large_component_is_connected_without_emitting_all_pairs(spark):
    base = words("base", 300)
    texts = [
        " ".join([*base[: n % 300], f"edit{n}", *base[n % 300 :]]) for n in range(600)
    ]
    result = find_near_duplicates(documents(spark, texts + texts[:1] * 300))
    assert set(collect_tuples(result.documents, "component_id")) == {(0,)}
    assert (
        599
        <= result.links.filter("similarity >= 0.75").count()
        == result.links.count()
        <= 1200
    )
