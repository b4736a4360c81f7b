"""The scaling primitives return exact results and distribute hot keys across partitions."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from gleanery.scale import claims, limits
from gleanery.scale.claims import greedy_deduplicate
from gleanery.scale.components import find_components_by_shared_key
from gleanery.scale.joins import (
    find_hot_keys,
    salted_join,
    prefilter_by_keys,
    generate_pairs_by_key,
    split_by_key_filter,
    tiled_join,
)
from gleanery.scale.ordering import numbered, with_running_total, with_run_ids
from gleanery.scale.scratch import (
    new_folder_path,
    materialize,
    get_row_bound,
    scratch_scope,
    get_shared_folder,
    write_scratch,
)
from gleanery.tables import LONG, STRING, Table
from tests.plain.harvest import deduplicate_and_index
from tests.plain.reports import find_connected_components
from tests.support import make_df, collect_tuples

CLAIMS = Table("claims", dict(place=LONG, title=STRING, item_url=STRING))
MEMBERSHIPS = Table("memberships", dict(name=STRING, club=LONG))


@pytest.fixture
def many_tasks(as_if_large, configure):
    configure({limits.ROWS_PER_TASK: 100, "spark.sql.shuffle.partitions": 8})


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, many_tasks, how):
    df = make_skewed_df(spark, 3000)
    lookup_df = spark.range(0, 2000, 2).selectExpr("id AS key", "-id AS value")
    assert collect_tuples(salted_join(df, lookup_df, "key", how)) == collect_tuples(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_and_null_keys(spark, many_tasks):
    df = make_skewed_df(spark, 30_000)
    lookup_df = spark.range(10).toDF("key")
    assert len(find_hot_keys(df, "key")) == 2
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(salted_join(df, lookup_df, "key")) < 1 / 5


def test_tiled_join_distributes_hot_key_pairs(spark, many_tasks):
    left = make_skewed_df(spark, 600)
    right = make_skewed_df(spark, 300).toDF("other", "key")
    joined = tiled_join(left, right, "key")
    assert collect_tuples(joined) == collect_tuples(left.join(right, "key"))
    assert largest_partition_share(joined) < 1 / 4


def test_tiled_join_handles_any_number_of_hot_keys(spark, many_tasks):
    df = spark.range(1100 * 30).selectExpr("id % 1100 AS key", "id")
    pairs = tiled_join(df, df.toDF("key", "other"), "key")
    partition_counts = pairs.groupBy("key", F.spark_partition_id()).count()
    total, max_count = partition_counts.agg(F.sum("count"), F.max("count")).first()
    assert total == 1100 * 900 and max_count < 700


def test_generate_pairs_by_key_emits_each_pair_once(spark, many_tasks):
    df = spark.range(90).selectExpr("if(id < 80, 0, id % 3 + 1) AS key", "id")
    expected = df.join(df.toDF("key", "other"), "key").filter("id < other")
    assert collect_tuples(
        generate_pairs_by_key(df, "key", "id", ("a", "b"))
    ) == collect_tuples(expected)


def test_running_total_accumulates_across_partitions(spark, many_tasks):
    totals = with_running_total(spark.range(500).repartition(3), ["id"], "id", "before")
    assert sorted(collect_tuples(totals)) == [(n, sum(range(n))) for n in range(500)]


@pytest.mark.parametrize(
    ("n_wanted", "most_kept"), [(20, 20), (100, 1200), (2000, 10_000)]
)
def test_prefilter_has_no_false_negatives_at_any_size(
    spark, as_if_large, n_wanted, most_kept
):
    candidate_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(10_000), "id", spark.range(n_wanted)
        ).collect()
    }
    assert candidate_ids >= set(range(n_wanted)) and len(candidate_ids) <= most_kept
    _, unmatched_df = split_by_key_filter(
        spark.range(10_000), "id", spark.range(n_wanted)
    )
    assert {row.id for row in unmatched_df.collect()} == set(
        range(10_000)
    ) - candidate_ids


def test_prefilter_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        prefilter_by_keys(
            spark.range(3), "id", spark.range(3).selectExpr("int(id) AS id")
        )


def test_row_numbers_are_contiguous_across_partitions(spark, many_tasks):
    df = numbered(
        make_skewed_df(spark, 3000).fillna(0), ["key", "id"], "number", start=2**40
    )
    assert [row.number for row in df.orderBy("key", "id").collect()] == list(
        range(2**40, 2**40 + 3000)
    )
    assert largest_partition_share(df) < 1 / 4
    assert get_row_bound(numbered(spark.range(0), ["id"], "number")) == 0


def test_runs_break_at_gaps_and_between_keys(spark, as_if_large):
    df = spark.range(30).filter("id % 10 != 4").selectExpr("id div 15 AS key", "id")
    runs = (
        with_run_ids(df, "key", "id")
        .groupBy("key", "run")
        .agg(F.min("id"), F.max("id"))
    )
    assert sorted(row[2:] for row in runs.collect()) == [
        (0, 3),
        (5, 13),
        (15, 23),
        (25, 29),
    ]


def make_chain_pairs(length):
    return [(f"t{step // 2}", f"u{(step + 1) // 2}") for step in range(length)]


def make_random_pairs(size):
    rng = random.Random(size)
    return [
        (
            f"t{rng.choice([0, rng.randrange(size // 3)])}",
            f"t{rng.randrange(size // 3)}",
        )
        for _ in range(size)
    ]


@pytest.mark.parametrize(
    "pairs",
    [
        make_chain_pairs(4),
        make_chain_pairs(450),
        make_chain_pairs(450)[::-1],
        make_random_pairs(1500),
        [],
    ],
    ids=len,
)
def test_greedy_deduplicate_matches_sequential_reference(spark, many_tasks, pairs):
    actual, expected = resolve_claims_with_reference(spark, pairs)
    assert actual == expected


def resolve_claims_with_reference(spark, pairs):
    rows = [
        dict(place=n, title=title, item_url=url) for n, (title, url) in enumerate(pairs)
    ]
    deduplicated_df = greedy_deduplicate(
        make_df(spark, CLAIMS, rows), ("title", "item_url"), ["place"]
    )
    return sorted(row.place for row in deduplicated_df.collect()), [
        r["place"] for r in deduplicate_and_index(rows, [])
    ]


def make_overlapping_chain_pairs(prefix, length):
    """Pair each URL with up to three consecutive titles, so rows have multiple earlier conflicts."""
    index_pairs = ((n, n - lag) for n in range(length) for lag in (2, 1, 0) if lag <= n)
    return [(f"{prefix}{title}", f"{prefix}{url}") for title, url in index_pairs]


@pytest.mark.parametrize(
    "pairs",
    [
        [pair for pair in make_chain_pairs(4000) for _ in range(2)],
        [
            pair
            for step in zip(
                *(make_overlapping_chain_pairs(f"{n}/", 20) for n in range(70))
            )
            for pair in step
        ],
    ],
    ids=["one chain", "many braids"],
)
def test_long_dependency_chains_are_sorted_once_not_per_block(
    spark, configure, monkeypatch, pairs
):
    configure({limits.ROWS_PER_TASK: 100})
    sort_calls = []
    original_numbered = claims.numbered
    monkeypatch.setattr(
        claims,
        "numbered",
        lambda *args, **kwargs: sort_calls.append(1)
        or original_numbered(*args, **kwargs),
    )
    actual, expected = resolve_claims_with_reference(spark, pairs)
    assert actual == expected and len(sort_calls) == 1


def test_connected_components_handle_long_chains_and_hot_keys(spark, many_tasks):
    names = [f"n{number}" for number in random.Random(1).sample(range(10_000), 2000)]
    pairs = [(names[step // 2], (step + 1) // 2) for step in range(1600)]
    pairs += [(name, -1) for name in names[800:1500]] + [
        (name, None) for name in names[1400:]
    ]
    df = make_df(spark, MEMBERSHIPS, [dict(name=name, club=key) for name, key in pairs])
    expected = [
        (name, min(component), len(component))
        for name, component in find_connected_components(pairs).items()
    ]
    assert collect_tuples(find_components_by_shared_key(df, "name", "club")) == sorted(
        expected, key=repr
    )


def test_intermediate_results_use_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_folder_path(spark, "test")
    materialized_df = materialize(spark.range(7))
    assert (
        get_row_bound(materialized_df) == 7
        and materialize(materialized_df) is materialized_df
    )


def test_scratch_scope_deletes_only_its_own_data(spark):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    outer_df = materialize(spark.range(3))
    paths_before = set(scratch_dir.iterdir())
    with pytest.raises(ZeroDivisionError), scratch_scope():
        write_scratch(materialize(materialize(outer_df).union(outer_df)))
        with scratch_scope(keep=True):
            retained_df = write_scratch(outer_df)
        raise ZeroDivisionError
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1 and collect_tuples(
        retained_df
    ) == collect_tuples(outer_df)


def test_materialize_does_not_coalesce_large_rows_into_one_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(limits, "SPREAD_BYTES", 5000)
    df = spark.range(0, 100, numPartitions=4).selectExpr("id", "sha2(string(id), 512)")
    assert (
        largest_partition_share(materialize(df.select("id")))
        == 1
        > largest_partition_share(materialize(df))
    )


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
