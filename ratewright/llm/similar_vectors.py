"""Near-duplicate detection for embeddings by cosine similarity search over small-world graphs.

Identical vectors are deduplicated into one node. Each label's nodes are hash-partitioned into
shards of bounded size, and each shard gets a graph index. Every shard's vectors then query every
shard of their label, one shard pair per task. A task first measures its recall against brute force
on a sample, and doubles the beam width until it meets the target. It verifies candidates in double
precision and emits only a match count per vector and a spanning forest, so the pairs of a large
cluster are never materialized as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from ratewright.llm.arrays import mix64
from ratewright.llm.hnsw import SmallWorldGraph
from ratewright.llm.union_find import UnionFind, union_components
from ratewright.llm.workspace import Workspace, checkpoint_to_table
from ratewright.operators.frames import join_aggregate

_QUERY_BATCH_SIZE = 256
# Graph search uses single precision, so lower its threshold slightly to allow for rounding error.
_ROUNDING_MARGIN = 1e-4
_GRAPH_SCHEMA = "nodes binary, copies binary, vectors binary, links binary"
_MATCH_SUMMARY_SCHEMA = "node long, root long, n_links long, audited_recall double"


@dataclass(frozen=True)
class VectorSearchConfig:
    """Cosine similarity threshold, graph index parameters and recall audit settings.

    Each task holds two shards in memory, plus one byte for each pair of their vectors.
    """

    threshold: float = 0.98
    shard_size: int = 8192
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    audit_queries: int = 256
    min_recall: float = 0.998

    def __post_init__(self) -> None:
        if not 2 <= self.degree <= self.build_beam:
            raise ValueError("degree must be at least 2 and at most build_beam")


def near_duplicate_vectors(
    vectors: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Assign each row of ``vec_id``, ``label`` and ``embedding`` to a near-duplicate cluster.

    Vectors with the same label and dimension match if their cosine similarity is at least
    ``config.threshold``. The result has ``vec_id``, ``n_links`` (the number of direct matches),
    ``component_id`` (the minimum ``vec_id`` in the connected component), ``kept`` (whether the row
    has that minimum id) and ``audited_recall`` (the lowest recall measured across its searches).

    A row has no matches and a null recall if its id, label or vector is null, or if the vector is
    empty, all zeros or has a null or non-finite element. Duplicate rows count as separate vectors.
    Other columns are ignored.
    """
    embedding = col("embedding").cast("array<double>")
    input_df = vectors.select(
        col("vec_id").cast("long"), "label", embedding.alias("embedding")
    )
    is_valid = _is_valid_embedding(col("embedding"))
    dedup_keys = ["label", "embedding"]
    with Workspace() as workspace:
        nodes = input_df.filter(is_valid).groupBy(*dedup_keys)
        nodes = nodes.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        nodes = workspace.store(
            nodes.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        graphs = workspace.store(_build_shard_graphs(nodes, config), "graphs")
        matches = workspace.store(_search_all_shards(graphs, config), "tallies")
        node_results = _build_vector_results(
            nodes, matches, union_components(matches.filter("node != root"))
        )

        valid_df = (
            input_df.filter(is_valid).join(node_results, dedup_keys).drop(*dedup_keys)
        )
        invalid_df = input_df.filter(~is_valid).select(
            "vec_id", lit(0).alias("n_links"), col("vec_id").alias("component_id")
        )
        is_representative = col("vec_id").eqNullSafe(col("component_id")).alias("kept")
        result = valid_df.unionByName(invalid_df, allowMissingColumns=True)
        result = result.select(
            "vec_id", "n_links", "component_id", is_representative, "audited_recall"
        )
        return checkpoint_to_table(result, "similar-vectors")


def _is_valid_embedding(embedding: Column) -> Column:
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    is_normalizable = is_finite & exists(embedding, lambda x: x != 0)
    return (
        is_normalizable.eqNullSafe(True)
        & col("vec_id").isNotNull()
        & col("label").isNotNull()
    )


def _build_shard_graphs(nodes: DataFrame, config: VectorSearchConfig) -> DataFrame:
    """Build one graph index row per ``shard`` of each ``space`` (a label and dimension pair)."""

    def build_graph(shard: pa.Table) -> pa.Table:
        shard = shard.take(np.argsort(mix64(shard["first"].to_numpy().view(np.uint64))))
        vectors = (
            shard["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        graph = SmallWorldGraph.build(
            _l2_normalize(vectors), config.degree, config.build_beam
        )
        row = shard.select(["space", "shard", "shards"]).slice(0, 1).to_pylist()[0] | {
            "nodes": shard["node"].to_numpy().tobytes(),
            "copies": shard["copies"].to_numpy().tobytes(),
            "vectors": vectors.tobytes(),
            "links": graph.to_bytes(),
        }
        return pa.Table.from_pylist([row])

    nodes_with_dim = nodes.withColumn("dimension", size("embedding"))
    spaces = nodes_with_dim.groupBy("label", "dimension").agg(
        F.min("node").alias("space"),
        ceil(F.count("*") / config.shard_size).alias("shards"),
    )
    sharded = join_aggregate(nodes_with_dim, spaces, ["label", "dimension"]).drop(
        "label", "dimension"
    )
    sharded = sharded.withColumn("shard", pmod(xxhash64("embedding"), col("shards")))
    return sharded.groupBy("space", "shard").applyInArrow(
        build_graph, f"space long, shard long, shards long, {_GRAPH_SCHEMA}"
    )


def _search_all_shards(graphs: DataFrame, config: VectorSearchConfig) -> DataFrame:
    def search_pair(pair: pa.Table) -> pa.Table:
        shards = [_Shard(row, config) for row in pair.sort_by("shard").to_pylist()]
        return _match_shard_pair(shards[0], shards[-1])

    other_shard = explode(sequence(lit(0), col("shards") - 1))
    pairs = graphs.withColumn("partner", other_shard).withColumns(
        {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
    )
    return pairs.groupBy("space", "low", "high").applyInArrow(
        search_pair, _MATCH_SUMMARY_SCHEMA
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _batches(count: int) -> Iterator[np.ndarray]:
    return iter(np.array_split(np.arange(count), -(-count // _QUERY_BATCH_SIZE)))


class _Shard:
    def __init__(self, row: dict, config: VectorSearchConfig):
        self.search = config
        self.nodes = np.frombuffer(row["nodes"], np.int64)
        self.copies = np.frombuffer(row["copies"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.nodes), -1)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.directions = _l2_normalize(self.vectors)
        self.graph = SmallWorldGraph.from_bytes(
            self.directions, config.degree, row["links"]
        )
        self.floor = config.threshold - _ROUNDING_MARGIN

    def answer(self, query_shard: "_Shard", candidate_mask: np.ndarray) -> float:
        """Mark the query shard's candidates in ``candidate_mask`` and return the audited recall."""
        beam_width, recall = self._audited_beam(query_shard)
        for rows in _batches(len(query_shard.nodes)):
            self_indices = rows if query_shard is self else None
            candidate_mask[rows] |= self._candidates(
                query_shard.directions[rows], beam_width, self_indices
            )
        return recall

    def _candidates(
        self, queries: np.ndarray, beam_width: int, self_indices: np.ndarray | None
    ) -> np.ndarray:
        if beam_width >= len(self.nodes):
            return queries @ self.directions.T >= self.floor
        return self.graph.within(queries, self.floor, beam_width, self_indices)

    def _audited_beam(self, query_shard: "_Shard") -> tuple[int, float]:
        """Return the first beam width whose mean per-query recall meets the target, and that recall.

        A beam at least as wide as the shard falls back to exact search.
        """
        queries = self._audit_queries(query_shard)
        ground_truth = queries @ self.directions.T >= self.search.threshold
        queries = queries[ground_truth.any(axis=1)]
        ground_truth = ground_truth[ground_truth.any(axis=1)]
        beam_width = self.search.first_beam
        while len(queries) and beam_width < len(self.nodes):
            true_positives = self._candidates(queries, beam_width, None) & ground_truth
            recall = (true_positives.sum(axis=1) / ground_truth.sum(axis=1)).mean()
            if recall >= self.search.min_recall:
                return beam_width, recall
            beam_width *= 2
        return beam_width, 1.0

    def _audit_queries(self, query_shard: "_Shard") -> np.ndarray:
        """Sample queries for the recall audit.

        Real queries rarely have matches, so add this shard's vectors perturbed to near the threshold.
        """
        rng = np.random.default_rng(0)
        query_sample, index_sample = (
            shard.directions[
                rng.permutation(len(shard.nodes))[: self.search.audit_queries]
            ]
            for shard in (query_shard, self)
        )
        radius = np.sqrt(max(1 - self.search.threshold**2, 0))
        perturbed = index_sample + 0.99 * radius * _l2_normalize(
            rng.normal(size=index_sample.shape)
        )
        return np.vstack([query_sample, _l2_normalize(perturbed)])


def _match_shard_pair(left: _Shard, right: _Shard) -> pa.Table:
    """Return verified matches between two shards, or within one, as counts and a spanning forest."""
    candidate_mask = np.zeros((len(left.nodes), len(right.nodes)), bool)
    recall = right.answer(left, candidate_mask)
    if left is right:
        nodes, offset = left.nodes, 0
    else:
        nodes = np.concatenate([left.nodes, right.nodes])
        offset = len(left.nodes)
        recall = min(recall, left.answer(right, candidate_mask.T))

    match_counts = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for rows in _batches(len(left.nodes)):
        candidates = candidate_mask[rows]
        if left is right:
            candidates = (candidates | candidate_mask.T[rows]) & (
                rows[:, None] < np.arange(len(nodes))
            )
        columns = np.flatnonzero(candidates.any(axis=0))
        similarities = left.vectors[rows] @ right.vectors[columns].T
        similarities /= np.outer(left.norms[rows], right.norms[columns])
        is_match = candidates[:, columns] & (similarities >= left.search.threshold)
        match_counts[rows] += is_match @ right.copies[columns]
        match_counts[offset + columns] += left.copies[rows] @ is_match
        left_indices, right_indices = np.nonzero(is_match)
        union_find.unite(rows[left_indices], offset + columns[right_indices])
    recalls = np.full(len(nodes), recall)
    return pa.table(
        {
            "node": nodes,
            "root": nodes[union_find.roots],
            "n_links": match_counts,
            "audited_recall": recalls,
        }
    )


def _build_vector_results(
    nodes: DataFrame, matches: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the match count, component id and recall per distinct ``label`` and ``embedding``."""
    node_stats = matches.groupBy("node").agg(
        F.sum("n_links").alias("others"),
        F.min("audited_recall").alias("audited_recall"),
    )
    clustered = nodes.join(node_stats, "node").join(components, "node", "left")
    clustered = clustered.withColumn("root", coalesce("root", "node"))
    component_ids = clustered.groupBy("root").agg(F.min("first").alias("component_id"))
    n_links = (col("others") + col("copies") - 1).alias("n_links")
    return join_aggregate(clustered, component_ids, ["root"]).select(
        "label", "embedding", n_links, "component_id", "audited_recall"
    )
