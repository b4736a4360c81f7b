"""Connected groups by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into the neighbour with the lowest hash, which shrinks any graph by a
constant factor. A chain of n links therefore takes about log n passes, each cheaper than the last.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.scale import limits
from gleanery.scale.joins import find_hot_keys, salted_join
from gleanery.scale.scratch import materialize, get_row_bound, write_scratch


def find_components_by_shared_key(
    memberships: DataFrame, node: str, link: str
) -> DataFrame:
    """Group the values of ``node`` that share a ``link``, directly or through others.

    Gives one row per node with ``group``, the smallest node of its group, and ``group_size``.
    A null link joins nothing. The nodes of a link are tied to one of them, never to each other.
    """
    members = materialize(
        memberships.selectExpr(f"{node} AS node", f"{link} AS link").distinct()
    )
    linked = members.filter("link IS NOT NULL")
    hubs = linked.groupBy("link").agg(F.min("node").alias("hub"))
    spokes = salted_join(linked, hubs, "link", hot=find_hot_keys(members, "link"))
    edges = materialize(_distinct_edges(spokes, "node", "hub"))

    labelled = materialize(
        members.select("node")
        .distinct()
        .join(_label_components(edges), "node", "left")
        .selectExpr("node", "coalesce(label, node) AS label")
    )
    groups = labelled.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("group_size")
    )
    return salted_join(labelled, groups, "label").selectExpr(
        f"node AS {node}", "group", "group_size"
    )


def find_connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Each ``node`` that a link joins to another, with ``group``, the smallest node it reaches."""
    labelled = materialize(
        _label_components(materialize(_distinct_edges(links, one, other)))
    )
    groups = labelled.groupBy("label").agg(F.min("node").alias("group"))
    return salted_join(labelled, groups, "label").drop("label")


def _distinct_edges(rows: DataFrame, one: str, other: str) -> DataFrame:
    ends = (f"least({one}, {other}) AS a", f"greatest({one}, {other}) AS b")
    return rows.filter(f"{one} != {other}").selectExpr(*ends).distinct()


def _label_components(edges: DataFrame) -> DataFrame:
    """A label for each end of ``edges`` that is equal exactly within a connected group."""
    merges: list[DataFrame] = []
    while get_row_bound(edges) > limits.rows_per_task(edges.sparkSession):
        merges.append(_select_leaders(edges, seed=len(merges)))
        edges = _contract_edges(edges, merges[-1])

    labels = edges.repartition(1).mapInArrow(
        _label_with_union_find, edges.toDF("node", "label").schema
    )
    for leaders in reversed(merges):
        merged = salted_join(
            leaders, labels.withColumnRenamed("node", "leader"), "leader"
        )
        labels = merged.selectExpr("node", "coalesce(label, leader) AS label")
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, whichever of itself and its neighbours has the lowest hash."""
    lower = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS leader"
    offers = edges.selectExpr("explode(array(a, b)) AS node", lower)
    leader = F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    return materialize(offers.groupBy("node").agg(leader))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """The edges between leaders, as a table: a checkpoint would compound size estimates."""
    hot = find_hot_keys(edges, "a", "b")
    for end in ("a", "b"):
        edges = salted_join(edges, leaders.toDF(end, f"leader_{end}"), end, hot=hot)
    return write_scratch(_distinct_edges(edges, "leader_a", "leader_b"))


def _label_with_union_find(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Union-find over the contracted edges, once they are known to fit one task."""
    parent: dict = {}

    def root(node):
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = parent[node]
        return node

    for batch in batches:
        kind = batch.schema.field("a").type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[root(a)] = root(b)
    if parent:
        nodes = list(parent)
        labels = [root(node) for node in nodes]
        yield pa.record_batch(
            {"node": pa.array(nodes, kind), "label": pa.array(labels, kind)}
        )
