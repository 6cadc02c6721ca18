"""Iterative graph algorithms built on joins. Periodic checkpoints limit recomputation after an executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.operators.joins import lookup
from pitchledger.runtime import (
    checkpoint,
    checkpoint_and_aggregate,
    keeping_only_result,
)

STEPS_PER_CHECKPOINT = 5


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Resolve each node's root by pointer jumping, which takes log2(n) iterations for a path of n nodes."""
    state = parents.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "bigint(parent IS NOT NULL) AS hops",
        "parent IS NULL AS arrived",
    )
    while True:
        state, n_unresolved = checkpoint_and_aggregate(state, "count_if(NOT arrived)")
        if not n_unresolved:
            return state.drop("arrived")
        ancestors = state.toDF("root", "further", "more_hops", "arrives")
        updated = lookup(
            state.filter("NOT arrived"), ancestors, "root", "inner"
        ).selectExpr(
            "node", "further AS root", "hops + more_hops AS hops", "arrives AS arrived"
        )
        state = state.filter("arrived").unionByName(updated)


@keeping_only_result
def find_roots(parents: DataFrame, /) -> DataFrame:
    """Return the `root` of each `node` in a forest and its distance in `hops`. Roots have a null `parent`."""
    return _compress_paths(parents)


def _assign_local_min_components(edges: DataFrame) -> DataFrame:
    """Set the `component` of each `node` to the local minimum reached by following smallest neighbours."""
    parents = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(F.expr("min(neighbour) FILTER (WHERE neighbour < node) AS parent"))
    )
    return _compress_paths(parents).selectExpr("node", "root AS component")


@keeping_only_result
def connected_components(edges: DataFrame, /) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the smallest node in its `component`.

    Nodes are contracted into their smallest neighbours until no edges remain. The node count at least halves
    every two iterations.
    """
    edges = checkpoint(edges)
    labels = contraction = _assign_local_min_components(edges)
    while True:
        endpoints = lookup(
            lookup(edges, contraction.toDF("a", "new_a"), "a"),
            contraction.toDF("b", "new_b"),
            "b",
        )
        cross_edges = endpoints.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges, n_edges = checkpoint_and_aggregate(cross_edges.distinct(), "count(*)")
        if not n_edges:
            return labels
        contraction = _assign_local_min_components(edges)
        relabelled = lookup(
            labels, contraction.toDF("component", "smaller"), "component"
        )
        labels = checkpoint(
            relabelled.selectExpr("node", "coalesce(smaller, component) AS component")
        )


def _add_teleport_node(
    link_transitions: DataFrame, nodes: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Add a virtual teleport node (null id) whose score is what every node receives in the next iteration.

    That score is 1/N of the rank not propagated along links: the (1 - damping) share of each node's score, or
    the whole score of a dangling node. Those scores derive from incoming links, so each source can contribute
    to the teleport node one iteration ahead. This avoids a separate global aggregation per iteration.
    """
    to_nodes = link_transitions.unionByName(
        nodes.selectExpr("NULL AS source", "node AS target", "1D AS share")
    )
    teleport_shares = nodes.selectExpr(
        "node AS target",
        f"if(weight_out = 0, 1, 1 - {damping!r}D) / {n_nodes} AS released",
    )
    to_teleport = (
        lookup(to_nodes, teleport_shares, "target")
        .groupBy("source")
        .agg(F.expr("sum(share * released) AS share"))
    )
    return to_nodes.unionByName(to_teleport, allowMissingColumns=True)


@keeping_only_result
def page_rank(links: DataFrame, /, steps: int, damping: float) -> DataFrame:
    """Run weighted PageRank over distinct links (`source`, `target`, `weight`) for exactly `steps` iterations.

    Returns each `node` with `weight_in`, `weight_out` and `score`. The iterations between two checkpoints form
    one query plan and reuse a single shuffle of the links.
    """
    links = checkpoint(links)
    nodes, n_nodes = checkpoint_and_aggregate(
        links.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
        )
        .groupBy("node")
        .agg(
            F.expr("sum(weight_in) AS weight_in"),
            F.expr("sum(weight_out) AS weight_out"),
        ),
        "greatest(count(*), 1)",
    )
    link_transitions = lookup(
        links, nodes.selectExpr("node AS source", "weight_out"), "source"
    ).selectExpr("source", "target", f"{damping!r}D * weight / weight_out AS share")
    transitions = checkpoint(
        _add_teleport_node(link_transitions, nodes, n_nodes, damping)
    )

    # Initialize every node's score to 1/N using the teleport node's outgoing links.
    scores = transitions.filter("source IS NULL").selectExpr(
        "target AS source", f"share / {n_nodes} AS score"
    )
    for step in range(1, steps + 1):
        scores = (
            lookup(transitions, scores.hint("shuffle_hash"), "source", "inner")
            .groupBy("target")
            .agg(F.expr("sum(share * score)"))
            .toDF("source", "score")
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores.toDF("node", "score"), "node")
