"""Connected components of an edge list, computed by iterative graph contraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lentigo.llm.joins import join_salted
from lentigo.workspace import Materializer

# Duplicate clusters are star graphs centred on their minimum id, so these initial steps contract them fully.
_ID_ORDERED_STEPS = 4


def connected_components(raw_edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Return (node, component) for each non-isolated node in ``raw_edges`` (a, b), using the minimum reachable id.

    In each step, every node merges into the lowest-ranked of itself and its neighbours. Nodes are ranked
    by id in the initial steps and by a new pseudo-random order in each later step. Random ranking shrinks
    even a long chain by a constant factor, so the number of steps is logarithmic.
    """
    edges = materializer(_distinct_edges(raw_edges))
    leaders_by_step = []
    while not edges.isEmpty():
        leaders = materializer(_select_leaders(edges, len(leaders_by_step)))
        edges = materializer(
            _distinct_edges(
                _contract_edges(
                    _contract_edges(edges, leaders, "a", "b"), leaders, "b", "a"
                )
            )
        )
        leaders_by_step.append(leaders)
    if not leaders_by_step:
        return edges.toDF("node", "component")
    labels = leaders_by_step[-1].select("node", col("leader").alias("component"))
    for step_leaders in reversed(leaders_by_step[:-1]):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined = join_salted(
            step_leaders,
            leader_labels,
            "leader",
            step_leaders.select("node", "degree"),
            "node",
            "left",
        )
        labels = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    labels = materializer(labels)
    return (
        labels
        if len(leaders_by_step) <= _ID_ORDERED_STEPS
        else materializer(_relabel_by_min_id(labels))
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.where(col("a") != col("b")).distinct()


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Return each node's ``degree`` and the ``leader`` that it merges into."""

    def rank(node_col: str) -> Column:
        return (
            col(node_col) if step < _ID_ORDERED_STEPS else xxhash64(node_col, lit(step))
        )

    directed_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    min_neighbours = directed_edges.groupBy("node").agg(
        min_by("other", rank("other")).alias("other"), count("*").alias("degree")
    )
    leader = when(rank("other") < rank("node"), col("other")).otherwise(col("node"))
    return min_neighbours.select("node", leader.alias("leader"), "degree")


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, endpoint_col: str, other_col: str
) -> DataFrame:
    endpoint_leaders = leaders.withColumnRenamed("node", endpoint_col)
    joined = join_salted(
        edges,
        endpoint_leaders.drop("degree"),
        endpoint_col,
        endpoint_leaders.drop("leader"),
        other_col,
    )
    return joined.select(col("leader").alias(endpoint_col), other_col)


def _relabel_by_min_id(labels: DataFrame) -> DataFrame:
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    joined = join_salted(
        labels,
        component_stats.drop("size"),
        "component",
        component_stats.drop("smallest"),
        "node",
    )
    return joined.select("node", col("smallest").alias("component"))
