"""Connected components for graphs of any size, using only DataFrame operations."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from starloom.operators.skew import join_on_hot_key
from starloom.sources.folders import staged, staging


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by an ``a``-``b`` edge.

    A component is identified by one of its nodes. Self-loops and edges with a null endpoint are
    ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into its lowest-hash neighbour, so even a long chain shrinks by a constant factor. Neighbours
    are aggregated rather than collected into lists, so nodes of any degree are supported. Each
    iteration is materialized in shared staging storage to survive executor loss.
    """
    with ExitStack() as stack:
        mappings = []
        edges = stack.enter_context(staging(_normalize_edges(edges)))
        while not edges.isEmpty():
            mapping_df = stack.enter_context(
                staging(_find_min_rank_neighbours(edges, seed=len(mappings)))
            )
            contracted_df = _relabel_nodes(
                _relabel_nodes(edges, "a", mapping_df), "b", mapping_df
            )
            edges = stack.enter_context(staging(_normalize_edges(contracted_df)))
            mappings.append(mapping_df)
        components_df = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping_df in reversed(mappings):
            components_df = _relabel_nodes(mapping_df, "component", components_df)
        return staged(components_df.select("node", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("to")
    )
    return candidates_df.groupBy("node").agg(
        min_by("to.node", "to.rank").alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    labels_df = mapping_df.select(
        col("node").alias("old_name"), col("component").alias("new_name")
    )
    joined_df = join_on_hot_key(df, labels_df, {column: "old_name"}, "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).drop("new_name")
