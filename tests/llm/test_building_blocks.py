from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.filesystem import Location
from ratewright.llm import bitmaps
from ratewright.llm.arrays import dense_ranks, mix64, slice_batches
from ratewright.llm.parcels import read_shuffle_blocks, send
from ratewright.llm.sieve import Sieve
from ratewright.llm.union_find import UnionFind, union_components
from ratewright.llm.workspace import Workspace
from tests.llm.brute_force import min_reachable_nodes
from tests.support import collect_tuples

WORDS = st.sampled_from([0, 1, 2, 2**40, 2**63, 2**64 - 1])


@settings(deadline=None)
@given(st.lists(st.tuples(WORDS, WORDS, WORDS)))
def test_dense_ranks_orders_multi_column_rows(rows):
    columns = np.array(rows, np.uint64).reshape(-1, 3).T
    expected = [sorted(set(rows)).index(row) for row in rows]
    assert dense_ranks(columns).tolist() == expected
    assert dense_ranks((columns ^ 2**63).view(np.int64)).tolist() == expected


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(30)
    union_find.unite(*np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(union_find.roots)) == min_reachable_nodes(range(30), edges)


def test_slice_batches_preserves_rows_and_limits_size_excluding_first_row():
    texts = ["x" * size for size in (10, 5000, 0, 300, 300, 300, 300)] + [None]
    batch = pa.record_batch({"text": texts})
    chunks = [
        chunk["text"].to_pylist() for chunk in slice_batches([batch], "text", 1000)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(len(text or "") for text in chunk[1:]) <= 1000 for chunk in chunks)


def test_shuffle_blocks_preserve_records_and_order():
    records = {"a": np.arange(100), "b": -np.arange(100)}
    dtypes = {"a": np.int64, "b": np.int16}
    blocks = pa.table(send(records, dtypes, records["a"] % 3 - 1))
    assert blocks["destination"].to_pylist() == [-1, 0, 1]
    decoded = read_shuffle_blocks(blocks.slice(1, 1), dtypes)
    assert all((decoded[name] == records[name][1::3]).all() for name in dtypes)


def test_sieve_finds_duplicate_keys_within_and_across_partitions(spark):
    keys = np.random.default_rng(0).integers(1, 20_000, 9000)
    keys[::3] = 0

    def extract_keys(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield {"key": mix64(keys[ids].view(np.uint64)), "id": ids}

    duplicates_df = Sieve(extract_keys, {"id": np.int64}, ["id"]).shared(
        spark.range(0, 9000, 1, 5), 9000
    )
    key_counts = Counter(keys)
    expected = [row_id for row_id, key in enumerate(keys) if key_counts[key] > 1]
    assert sorted(row.id for row in duplicates_df.collect()) == expected


def test_hot_key_is_spread_across_partitions():
    sieve = Sieve(iter, {"id": np.int64}, ["id"])
    partition_sizes = Counter()
    for ids in np.split(np.arange(40_000), 200):
        chunk = {"key": np.zeros(len(ids), np.uint64), "id": ids}
        for block in sieve._parcels(chunk, homes=20).to_pylist():
            partition_sizes[block["destination"]] += len(block["records"])
    assert max(partition_sizes.values()) < partition_sizes.total() / 8


@pytest.mark.parametrize("words", [1, 1 << 22])
def test_anti_join_is_exact_regardless_of_bitmap_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(bitmaps, "_BITMAP_WORDS", words)
    ids = [*range(-200, 200), *range(0, 2**40, 2**33), -(2**63), 2**63 - 1]
    excluded_ids = ids[::3]
    df, excluded_df = (
        spark.createDataFrame([(row_id,) for row_id in [*id_list, None]], "id long")
        for id_list in (ids * 2, excluded_ids * 2)
    )
    actual = Counter(
        row.id for row in bitmaps.unlisted(df, excluded_df, "id").collect()
    )
    assert actual == Counter(
        [row_id for row_id in ids * 2 if row_id not in excluded_ids] + [None]
    )


def test_chain_spanning_many_tasks_forms_one_component(spark):
    edges_df = spark.range(1, 25_000).selectExpr("id AS node", "id - 1 AS root")
    components_df = union_components(edges_df, links_per_task=3000)
    assert collect_tuples(components_df.groupBy("root").count()) == [(0, 24_999)]


def test_workspace_deletes_tables_on_exit(spark):
    with Workspace() as workspace:
        files = [
            Location(spark, path)
            for path in workspace.store(spark.range(3), "ids").inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
