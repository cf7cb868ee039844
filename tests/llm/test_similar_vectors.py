import numpy as np
import pytest

from ratewright.llm.hnsw import SmallWorldGraph
from ratewright.llm.similar_vectors import VectorSearchConfig, near_duplicate_vectors
from tests.llm.brute_force import min_reachable_nodes
from tests.support import assert_same_rows, make_df

VECTORS_SCHEMA = "vec_id long, label int, embedding array<double>"
LOW_QUALITY_GRAPH_SEARCH = VectorSearchConfig(
    shard_size=300, degree=4, build_beam=8, first_beam=1, min_recall=1
)


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_hnsw_search_recalls_known_neighbours():
    rng = np.random.default_rng(0)
    vectors = unit(rng.normal(size=(2000, 32))).astype(np.float32)
    original_graph = SmallWorldGraph.build(vectors, degree=16, beam=48)
    graph = SmallWorldGraph.from_bytes(vectors, 16, original_graph.to_bytes())
    queries = unit(vectors[-500:] + rng.normal(0, 0.02, (500, 32))).astype(np.float32)
    actual = graph.within(queries, 0.98, beam=16)
    expected = queries @ vectors.T >= 0.98
    assert len(graph.layers) == 3
    assert not (actual & ~expected).any()
    assert actual.sum() >= 0.98 * expected.sum() > 0


@pytest.mark.parametrize(
    "search",
    [VectorSearchConfig(), LOW_QUALITY_GRAPH_SEARCH],
    ids=["one shard", "many shards and a beam that has to widen"],
)
def test_edges_and_components_match_brute_force(spark, search):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(900, 24)))
    dense_cluster = base_vectors[0] + rng.normal(0, 0.005, (450, 24))
    near_threshold = np.repeat(base_vectors[1:41], 4, axis=0) + rng.normal(
        0, 0.03, (160, 24)
    )
    duplicates = base_vectors[[50] * 30]
    scaled = 3 * base_vectors[60:70]
    vectors = rng.permutation(
        np.vstack([base_vectors, dense_cluster, near_threshold, duplicates, scaled])
    )
    labels = (np.arange(len(vectors)) % 4 == 0).astype(int)
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    component_ids = min_reachable_nodes(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        *zip(range(len(vectors)), labels.tolist(), vectors.tolist())
    )
    rows = near_duplicate_vectors(vectors_df, search).collect()
    expected = [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert min(row.audited_recall for row in rows) >= search.min_recall


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    unmatched_rows = [
        (n, 1, vector) for n, vector in enumerate(invalid_vectors * 2, start=10)
    ]
    unmatched_rows += [
        (30, None, [1.0, 1.0]),
        (31, None, [1.0, 1.0]),
        (None, 1, [1.0, 1.0]),
    ]
    unmatched_rows += [
        (32, 2, [1.0, 1.0]),
        (33, 1, [1.0, 1.0, 0.0]),
        (34, 1, [-1.0, -1.0]),
        (35, 1, [5.0]),
    ]
    duplicate_rows = [
        (n, 1, [value, value])
        for n, value in [(1, 1.0), (1, 1.0), (2, 1e300), (3, 1e-310)]
    ]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, *unmatched_rows, *duplicate_rows
    ).selectExpr("*", "0 AS node", "0 AS kept")
    expected = [(n, 0, n, True) for n, *_ in unmatched_rows] + [
        (n, 3, 1, n == 1) for n, *_ in duplicate_rows
    ]
    assert_same_rows(
        near_duplicate_vectors(vectors_df).drop("audited_recall"), expected
    )


def test_empty_input(spark):
    assert near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA)).collect() == []
