"""Distributed connected components for graphs of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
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

from tickloom.operators.skew import lookup_join
from tickloom.session import hot_key_rows
from tickloom.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the (`id`, `other`) edges with the minimum id in its component.

    The graph is contracted by merging each node into its lowest-hash neighbour (Łącki et al.,
    "Connected Components at Scale via Local Contractions", 2018) until the edge count is within
    the single-task limit `spark.tickloom.hotKeyRows`. This takes O(log n) steps, each materialised
    to shared storage.
    """
    edges = _deduplicate_edges(edges)
    if edges.count() <= hot_key_rows(edges.sparkSession):
        return materialize(_label_in_single_task(edges))
    labels = materialize(_label_by_contraction(edges, step=0))
    min_ids = labels.groupBy("component").agg(F.min("id").alias("smallest"))
    with_min_ids = lookup_join(labels, min_ids, ["component"], "inner")
    return materialize(with_min_ids.select("id", col("smallest").alias("component")))


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into the union-find forest `roots` in place.

    Paths are fully compressed, so every entry points directly to the minimum index in its set.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("id", "other").alias("id"), least("id", "other").alias("other")
    return materialize(edges.filter("id != other").select(*endpoints).distinct())


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    def label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if endpoints := [
            np.array([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]:
            nodes, node_indexes = np.unique(np.hstack(endpoints), return_inverse=True)
            roots = np.arange(len(nodes))
            union_edges(roots, *node_indexes.reshape(2, -1))
            yield pa.record_batch({"id": nodes, "component": nodes[roots]})

    return edges.coalesce(1).mapInArrow(label_nodes, "id long, component long")


def _label_by_contraction(edges: DataFrame, step: int) -> DataFrame:
    """Label all nodes in each component with the same arbitrary representative node."""

    def rank_node(node_col: str) -> Column:
        # Each hash ordering is used for two steps, so the second collapses the remainder of any
        # star subgraph.
        return struct(
            xxhash64(node_col, lit(step // 2)).alias("rank"),
            col(node_col).alias("node"),
        )

    min_endpoint = least(rank_node("id"), rank_node("other"))
    leaders = materialize(
        edges.select(
            explode(array("id", "other")).alias("id"), min_endpoint.alias("end")
        )
        .groupBy("id")
        .agg(min_by("end.node", "end.rank").alias("leader"))
    )
    for endpoint_col in ("id", "other"):
        with_leaders = lookup_join(
            edges, leaders.toDF(endpoint_col, "leader"), [endpoint_col], "inner"
        )
        edges = with_leaders.drop(endpoint_col).withColumnRenamed(
            "leader", endpoint_col
        )
    edges = _deduplicate_edges(edges)
    fits_single_task = edges.count() <= hot_key_rows(edges.sparkSession)
    leader_labels = (
        _label_in_single_task(edges)
        if fits_single_task
        else _label_by_contraction(edges, step + 1)
    )
    labelled = lookup_join(
        leaders, materialize(leader_labels).toDF("leader", "component"), ["leader"]
    )
    return labelled.select("id", coalesce("component", "leader").alias("component"))
