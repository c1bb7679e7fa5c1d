"""Traverse parent-child hierarchies of any depth, including those with cycles.

Pointer jumping doubles the distance covered on each iteration, so a chain of depth ``d`` takes
about ``log2(d)`` joins, and no step holds more than a few rows per node.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame

from tallywire.frames import aggregate, extend, project
from tallywire.functions.sql import literal
from tallywire.session import materialize

_DOUBLINGS_PER_SEGMENT = 4


def resolve_ancestry(
    elements: DataFrame, is_hub: str, stop_at_hub: bool = False
) -> DataFrame:
    """Resolve the root, depth and nearest hub of every ``element_id`` by following ``parent_id``.

    ``hub_id`` is the nearest ancestor, other than the element itself, that satisfies ``is_hub``. ``in_loop``
    is true if the chain enters a cycle; otherwise it ends at ``root_id`` after ``depth`` steps. With
    ``stop_at_hub``, a chain also ends at its first hub, which takes fewer iterations.
    """
    parents = project(
        elements, parent_id="element_id", parent_is_hub=f"({is_hub}) IS TRUE"
    )
    should_continue = (
        "NOT parent_is_hub" if stop_at_hub else "parent_is_hub IS NOT NULL"
    )
    chains = project(
        elements.join(parents, "parent_id", "left"),
        "element_id",
        top="IF(parent_is_hub IS NULL, element_id, parent_id)",
        steps="IF(parent_is_hub IS NULL, 0L, 1L)",
        hub_id="IF(parent_is_hub, parent_id, NULL)",
        climbing=f"({should_continue}) IS TRUE",
    )
    # Distances to roots and hubs are contiguous, so if a jump reaches neither, all remaining chains are cyclic.
    while True:
        chains = materialize(_pointer_jump(_pointer_jump(chains)))
        if not chains.selectExpr("bool_or(reached) AND bool_or(climbing)").first()[0]:
            break
    return project(
        chains,
        "element_id",
        root_id="IF(climbing, NULL, top)",
        depth="CAST(IF(climbing, NULL, steps) AS INT)",
        in_loop="climbing",
        hub_id="nullif(hub_id, element_id)",
    )


def _pointer_jump(chains: DataFrame) -> DataFrame:
    """Run one pointer-jumping step. Finished chains join to themselves so the few roots do not become hot keys."""
    ancestors = project(
        chains, next="element_id", above="struct(top, steps, hub_id, climbing)"
    )
    return project(
        extend(chains, next="IF(climbing, top, element_id)").join(ancestors, "next"),
        "element_id",
        top="IF(climbing, above.top, top)",
        steps="IF(climbing, steps + above.steps, steps)",
        hub_id="IF(climbing, coalesce(hub_id, above.hub_id), hub_id)",
        reached="climbing AND (NOT above.climbing OR hub_id IS NULL AND above.hub_id IS NOT NULL)",
        climbing="climbing AND above.climbing",
    )


class SubtreeAggregator:
    """Aggregates metrics over each node and all its descendants, given ``node`` and ``parent`` pairs.

    Pairing each node with all its ancestors would be quadratic in the depth. Instead, a node first
    propagates its metrics to its 16 nearest ancestors, itself included. The next round propagates its
    partial aggregate to every 16th ancestor, then to every 256th, for as many rounds as the depth requires.
    The nodes of a cycle are all descendants of each other, so they share one total.
    """

    def __init__(self, nodes: DataFrame) -> None:
        ancestry = _collect_ancestors(nodes)
        # Every chain has now either ended or entered a cycle, and every cycle member is some chain's ``top``.
        cycle_nodes = ancestry.join(project(ancestry, node="top").distinct(), "node")
        cycles = project(cycle_nodes, top="node", loop="lowest")
        labeled = ancestry.join(cycles, "top", "left").join(
            project(cycle_nodes, "node", on_loop="TRUE"), "node", "left"
        )
        self._routes = materialize(
            project(labeled, "node", "legs", "loop", on_loop="on_loop IS TRUE")
        )
        first_hops = project(
            self._routes.selectExpr("posexplode(legs) AS (leg, stops)"),
            "leg",
            node="get(stops, 1)",
        )
        acyclic_hops = first_hops.distinct().join(
            self._routes.where("NOT on_loop"), "node"
        )
        self._legs = acyclic_hops.selectExpr("coalesce(max(leg), 0) + 1").first()[0]

    def merge(
        self, metrics: DataFrame, keys: Sequence[str], merge_exprs: Mapping[str, str]
    ) -> DataFrame:
        """Roll up metrics per ``node`` and key into aggregates over each node's subtree."""
        # A cycle's total is accumulated separately under its minimum node id, then joined back to all its members.
        cycle_routes = project(
            self._routes.where("loop IS NOT NULL"),
            "node",
            to_node="loop",
            to_pool="TRUE",
        )
        metrics = extend(metrics, pooled="FALSE")
        for segment in range(self._legs):
            routes = project(
                self._routes,
                "node",
                pooled="FALSE",
                to_node=f"explode(legs[{segment}])",
                to_pool="FALSE",
            )
            routed = metrics.join(
                routes.unionByName(extend(cycle_routes, pooled=literal(segment > 0))),
                ["node", "pooled"],
            )
            metrics = aggregate(
                extend(routed, node="to_node", pooled="to_pool"),
                ["node", "pooled", *keys],
                **merge_exprs,
            )
        receivers = project(
            self._routes,
            receiver="node",
            node="IF(on_loop, loop, node)",
            pooled="on_loop",
        )
        return project(
            metrics.join(receivers, ["node", "pooled"]),
            *keys,
            *merge_exprs,
            node="receiver",
        )


def _collect_ancestors(nodes: DataFrame) -> DataFrame:
    """Collect each node's ancestor segments (``legs``), next ancestor (``top``) and minimum id visited (``lowest``)."""
    ancestry = project(
        nodes,
        "node",
        top="parent",
        lowest="parent",
        legs="CAST(array() AS ARRAY<ARRAY<BIGINT>>)",
    )
    frontier_size = None
    for iteration in count():
        if iteration % _DOUBLINGS_PER_SEGMENT == 0:
            ancestry = extend(
                ancestry,
                legs="array_append(legs, stops)" if iteration else "legs",
                stops="array(node)",
            )
        lookup = project(
            ancestry, next="node", ended="FALSE", above="struct(top, lowest, stops)"
        )
        doubled = project(
            extend(ancestry, next="coalesce(top, node)", ended="top IS NULL").join(
                lookup, ["next", "ended"], "left"
            ),
            *("node", "legs", "above.top"),
            stops="concat(stops, coalesce(above.stops, array()))",
            lowered="above.lowest < lowest",
            lowest="least(lowest, above.lowest)",
        )
        ancestry = materialize(doubled)
        prev_frontier_size = frontier_size
        frontier_size, min_id_changed = ancestry.selectExpr(
            "count(DISTINCT top)", "bool_or(lowered)"
        ).first()
        if frontier_size == 0 or (
            frontier_size == prev_frontier_size and not min_id_changed
        ):
            break
    return extend(ancestry, legs="array_append(legs, stops)")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every ``source`` and ``target`` connected by a path, with the longest path length as ``steps``.

    ``steps`` is undefined for a source that reaches a cycle.
    """
    paths = project(edges, "source", "target", steps="1L")
    max_steps, pair_count = 1, None
    while True:
        for _ in range(2):
            suffixes = project(paths, "source AS target", beyond="target", more="steps")
            extended = project(
                paths.join(suffixes, "target"),
                "source",
                target="beyond",
                steps="steps + more",
            )
            paths = aggregate(
                paths.unionByName(extended), ["source", "target"], steps="max(steps)"
            )
        paths = materialize(paths)
        max_steps = max_steps * 4
        prev_pair_count = pair_count
        # An acyclic path visits each target once, so its length is bounded by its source's number of targets.
        source_stats = aggregate(
            paths, ["source"], targets="count(*)", longest="max(steps)"
        )
        pair_count, can_grow = source_stats.selectExpr(
            "sum(targets)", f"bool_or(longest = {max_steps} AND longest < targets)"
        ).first()
        if pair_count == prev_pair_count and not can_grow:
            return paths
