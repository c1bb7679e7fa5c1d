"""Local and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.llm.frames import look_up
from tallywire.session import materialize


def local_connected_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node in its component. ``left`` and ``right`` hold the edge endpoints."""
    labels = np.arange(n_nodes, dtype=left.dtype)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
    return labels


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the component's smallest id) for each linked id except that smallest one.

    ``input_edges`` has ``left_id`` and ``right_id`` columns. Large-star and small-star steps alternate until
    every component is a star, which takes a polylogarithmic number of iterations even for long chains.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("best")
    edges = _explode_edges(
        input_edges, (F.greatest("left_id", "right_id"), F.least("left_id", "right_id"))
    )
    while True:
        edges = materialize(edges.where(node != parent).distinct())
        endpoints = _explode_edges(edges, (node, parent), (parent, F.lit(None)))
        internal_nodes = materialize(
            _min_parents(endpoints).withColumnRenamed("node", "parent")
        )
        if not internal_nodes.count():
            return edges.toDF("doc_id", "component_id")
        large_star = look_up(
            edges, internal_nodes, ["parent"], weight="degree", spread=node
        )
        large_star = _explode_edges(large_star, (node, F.coalesce(min_parent, parent)))
        joined = look_up(
            large_star,
            materialize(_min_parents(large_star)),
            ["node"],
            weight="degree",
            spread=parent,
        )
        edges = _explode_edges(
            joined, (node, F.coalesce(min_parent, parent)), (parent, min_parent)
        )


def _explode_edges(df: DataFrame, *pairs: tuple[Column, Column]) -> DataFrame:
    edges = (
        F.struct(node.alias("node"), parent.alias("parent")) for node, parent in pairs
    )
    return df.select(F.inline(F.array(*edges)))


def _min_parents(edges: DataFrame) -> DataFrame:
    """Return the minimum parent and the degree of each node that has a parent and more than one row."""
    nodes = edges.groupBy("node").agg(
        F.min("parent").alias("best"), F.count("*").alias("degree")
    )
    return nodes.where(F.col("best").isNotNull() & (F.col("degree") > 1))
