"""Distributed union-find: each task builds forests from its local edges, and Spark merges them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewright.llm.arrays import coalesce_chunks
from ratewright.llm.workspace import Workspace
from ratewright.operators.components import connected_components

EDGE_SCHEMA = "node long, root long"


class UnionFind:
    """Disjoint sets over 0 to ``size`` - 1. ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each ``(left[i], right[i])`` pair in a vectorised union."""
        while True:
            left, right = self.roots[left], self.roots[right]
            unmerged = left != right
            if not unmerged.any():
                return
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def union_components(edges: DataFrame, links_per_task: int = 1 << 20) -> DataFrame:
    """Map each node to the minimum node of its component. Input and output use ``EDGE_SCHEMA``.

    Roots and isolated nodes are omitted. Edges are partitioned by count rather than by node, so
    high-degree nodes cause no skew. Components that span tasks are merged by star contraction.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            {col: batch[col].to_numpy() for col in ("node", "root")}
            for batch in batches
        )
        for chunk in coalesce_chunks(chunks, links_per_task):
            nodes, indices = np.unique(
                np.concatenate([*chunk.values()]), return_inverse=True
            )
            union_find = UnionFind(len(nodes))
            union_find.unite(*np.split(indices, 2))
            roots = nodes[union_find.roots]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

    with Workspace() as workspace:
        edges = workspace.store(edges.select("node", "root"), "links")
        coalesced_df = edges.coalesce(edges.count() // links_per_task + 1)
        forests_df = workspace.store(
            coalesced_df.mapInArrow(build_forests, EDGE_SCHEMA), "forests"
        )
        return connected_components(forests_df, "node", "root")
