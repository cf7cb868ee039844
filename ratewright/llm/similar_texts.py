"""Cluster near-duplicate texts with MinHash LSH, without generating all pairs in a cluster.

1. Exact duplicates collapse into one node, regardless of their number.
2. Nodes whose MinHash signatures match in a band share a bucket.
3. Each bucket yields a star of candidate pairs centered on its minimum node: one pair per member.
4. Candidates are verified against their full shingle sets and merged into connected components.
5. Two members can match each other even if neither matches the star's center. So in a bucket that
   still spans several components, each unmatched member (``stray``), meaning one outside the
   largest component, is compared with all other members.

This finds the same components as comparing all pairs in every bucket. A cluster of exact or near
duplicates is resolved by step 4 in linear time. Step 5 runs in tiles of bounded size and emits only
edges that merge components; its cost per bucket is unmatched members times total members.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from ratewright.llm.arrays import (
    ColumnArrays,
    to_bytes_list,
    item_lengths,
    mix64,
    concat_ranges,
    run_start_mask,
    slice_batches,
)
from ratewright.llm.bitmaps import unlisted
from ratewright.llm.documents import (
    DOC_KEY,
    lookup_texts,
    select_keyed_texts,
    to_utf8_bytes,
)
from ratewright.llm.minhash import LshBanding, Shingler
from ratewright.llm.sieve import Sieve
from ratewright.llm.union_find import EDGE_SCHEMA, union_components
from ratewright.llm.workspace import Workspace
from ratewright.operators.frames import join_aggregate

# Key columns that identify a text. When whole documents are compared, ``line_no`` is 0.
TEXT_KEY = (*DOC_KEY, "line_no")

_DIGEST_COLUMNS = ("digest_high", "digest_low")
_TILE_KEYS = ("arena", "low", "high")
_SLICE_BYTES = 1 << 16
_LINKS_PER_BATCH = 10_000
# Band keys are truncated to 40 bits; a collision only costs an extra comparison.
_BAND_KEY_DTYPE = np.dtype([("low", np.uint32), ("high", np.uint8)])
# Above this count, shuffle band keys in two passes, since their stored copy is also on disk.
_BAND_KEYS_IN_ONE_PASS = 1 << 22
# Target shingle count per block of a tile. Each member counts as at least ``_MIN_WEIGHT`` shingles.
_SHINGLES_PER_BLOCK = 1 << 18
_MIN_WEIGHT = 128
# Buckets with the same largest component are pooled if their total shingles fit within this limit.
_SHINGLES_PER_POOL = 1 << 24


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    shingler: Shingler
    threshold: float
    banding: LshBanding

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return self.shingler(to_bytes_list(texts)).distinct().parts()

    def reached(self, common: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check the threshold in integer arithmetic, so that a pair exactly at it matches."""
        return common * self._ratio.denominator >= union * self._ratio.numerator

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


class SimilarityClusters(NamedTuple):
    """Two DataFrames keyed by ``TEXT_KEY``. Duplicate input rows are preserved.

    ``sizes`` has ``n_shingles`` for every text. ``grouped`` has the texts that match another, each
    with ``first``, the minimum key in its connected component.
    """

    sizes: DataFrame
    grouped: DataFrame

    def repeats(self) -> DataFrame:
        """Return the texts that are not the first in their cluster."""
        return self.grouped.filter(struct(*TEXT_KEY) != col("first"))


def cluster_similar_texts(
    workspace: Workspace,
    docs: DataFrame,
    config: SimilarityConfig,
    by_line: bool = False,
) -> SimilarityClusters:
    """Cluster whole documents or their lines. A text without shingles never matches.

    The results read from tables in ``workspace``, so materialize what you need before it closes.
    """
    docs = select_keyed_texts(docs)
    sketches = workspace.store(_compute_sketches(docs, config, by_line), "sketches")
    non_empty = sketches.filter("n_shingles > 0")
    num_texts = sketches.count()
    with Workspace() as scratch:
        copies = workspace.store(_copies(scratch, non_empty, num_texts), "copies")
    members = workspace.store_passes(
        _bucket_members(non_empty, num_texts, copies, config.banding), "members"
    )
    # Drop the band keys and digests, which make up most of the sketches and are no longer needed.
    nodes = workspace.store(sketches.select(*TEXT_KEY, "node", "n_shingles"), "nodes")
    workspace.release(sketches)
    texts = workspace.store(
        _lookup_candidate_texts(members, nodes, docs, by_line), "texts"
    )

    star_components = union_components(
        _verify_candidate_pairs(_stars(members), texts, config)
    )
    with Workspace() as scratch:
        extra_edges = workspace.store(
            _find_residual_edges(scratch, members, star_components, texts, config),
            "links",
        )
    workspace.release(members)
    components = (
        star_components
        if extra_edges.isEmpty()
        else union_components(star_components.unionByName(extra_edges))
    )
    return SimilarityClusters(
        nodes.select(*TEXT_KEY, "n_shingles"),
        _build_clusters(workspace, copies, texts, components),
    )


def _compute_sketches(
    docs: DataFrame, config: SimilarityConfig, by_line: bool
) -> DataFrame:
    """Return one row per text with its key, ``node`` ID, digest, ``n_shingles`` and ``bands``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 64 * _SLICE_BYTES):
            lines = pc.split_pattern(
                batch["text"], b"\n", max_splits=None if by_line else 0
            )
            line_numbers = concat_ranges(0, lines.value_lengths().to_numpy()).astype(
                np.int32
            )
            doc_keys = batch.select(DOC_KEY).take(lines.value_parent_indices())
            slices = slice_batches(
                [pa.record_batch({"text": lines.flatten()})], "text", _SLICE_BYTES
            )
            digests, shingle_counts, bands = map(
                np.concatenate, zip(*map(sketch_slice, slices))
            )
            truncated = np.empty(bands.shape, _BAND_KEY_DTYPE)
            truncated["low"], truncated["high"] = bands, bands >> 32
            band_keys = pa.array(
                truncated.view(f"V{truncated[0].nbytes}").ravel(),
                pa.binary(truncated[0].nbytes),
            )
            columns = [
                *doc_keys.columns,
                line_numbers,
                *digests.T,
                shingle_counts,
                band_keys.cast(pa.binary()),
            ]
            yield pa.record_batch(
                columns, [*TEXT_KEY, *_DIGEST_COLUMNS, "n_shingles", "bands"]
            )

    def sketch_slice(batch_slice: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        texts = to_bytes_list(batch_slice["text"])
        shingles = config.shingler(texts)
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, texts)), np.int64)
        return digests.reshape(-1, 2), shingles.counts, config.banding.keys(shingles)

    schema = """doc_id long, variant long, line_no int, digest_high long, digest_low long,
        n_shingles long, bands binary"""
    sketches = docs.withColumn("text", to_utf8_bytes(col("text"))).mapInArrow(
        sketch_batches, schema
    )
    return sketches.withColumn("node", monotonically_increasing_id())


def _copies(workspace: Workspace, sketches: DataFrame, num_texts: int) -> DataFrame:
    """Return the nodes that have exact duplicates, with their representative node in ``model``."""
    fields = dict.fromkeys([*DOC_KEY, *_DIGEST_COLUMNS, "node"], np.int64) | {
        "line_no": np.int32
    }

    def extract_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in batches:
            records = {name: batch[name].to_numpy() for name in fields}
            yield records | {"key": records["digest_low"].view(np.uint64)}

    sieve = Sieve(extract_digests, fields, order=["node"])
    candidates = workspace.store(
        sieve.shared(sketches.select(*fields), num_texts), "digests"
    )
    representatives = candidates.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("node").alias("model"), count("*").alias("uses")
    )
    return join_aggregate(
        candidates, representatives.filter("uses > 1"), _DIGEST_COLUMNS
    ).select(*TEXT_KEY, "node", "model")


def _bucket_members(
    sketches: DataFrame, num_texts: int, copies: DataFrame, banding: LshBanding
) -> list[DataFrame]:
    """Return ``bucket`` and ``node`` rows, per pass, for buckets with multiple distinct texts."""

    def extract_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in batches:
            packed_keys = np.frombuffer(
                b"".join(to_bytes_list(batch["bands"])), _BAND_KEY_DTYPE
            )
            keys = (
                packed_keys["high"].astype(np.uint64) << 32 | packed_keys["low"]
            ).reshape(len(batch), -1)
            yield {
                "key": mix64(
                    keys << 16 | np.arange(banding.bands, dtype=np.uint64)
                ).ravel(),
                "node": np.repeat(batch["node"].to_numpy(), banding.bands),
            }

    distinct_sketches = unlisted(
        sketches.select("node", "bands"), copies.filter("node != model"), "node"
    )
    sieve = Sieve(extract_band_keys, {"node": np.int64}, order=["node"])
    num_records = num_texts * banding.bands
    sieves = sieve.in_passes(1 if num_records <= _BAND_KEYS_IN_ONE_PASS else 2)
    return [
        s.shared(distinct_sketches, num_records).withColumnRenamed("key", "bucket")
        for s in sieves
    ]


def _lookup_candidate_texts(
    members: DataFrame, sketches: DataFrame, docs: DataFrame, by_line: bool
) -> DataFrame:
    """Return the key, ``n_shingles`` and ``text`` of each node that belongs to a bucket."""
    candidates = sketches.join(members, "node", "left_semi").groupBy(*DOC_KEY)
    candidates = candidates.agg(
        collect_list(struct("line_no", "node", "n_shingles")).alias("wanted")
    )
    lines = split("text", "\n") if by_line else array("text")
    doc_lines = lookup_texts(docs, candidates).select(
        *DOC_KEY, lines.alias("lines"), "wanted"
    )
    exploded = doc_lines.select(*DOC_KEY, "lines", inline_outer("wanted"))
    text = to_utf8_bytes(get("lines", col("line_no"))).alias("text")
    return exploded.select(*TEXT_KEY, "node", "n_shingles", text).distinct()


def _stars(members: DataFrame) -> DataFrame:
    roots = members.groupBy("bucket").agg(F.min("node").alias("root"))
    edges = join_aggregate(members, roots, ["bucket"]).filter("node != root")
    return edges.select("node", "root").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices = slice_batches(
                slice_batches([batch], "text", _SLICE_BYTES),
                "root_text",
                2 * _SLICE_BYTES,
            )
            mask = [
                is_match
                for batch_slice in slices
                for is_match in is_similar(batch_slice).tolist()
            ]
            yield batch.select(["node", "root"]).filter(pa.array(mask, pa.bool_()))

    def is_similar(pairs: pa.RecordBatch) -> np.ndarray:
        encoded_roots = pairs["root_text"].dictionary_encode()
        node_sets = config.sets(pairs["text"])
        distinct_root_sets = config.sets(encoded_roots.dictionary)
        root_sets = [
            distinct_root_sets[index] for index in encoded_roots.indices.to_numpy()
        ]
        common = item_lengths(
            [_shared_shingles(pair) for pair in zip(node_sets, root_sets)]
        )
        return config.reached(
            common, item_lengths(node_sets) + item_lengths(root_sets) - common
        )

    root_texts = texts.select(col("node").alias("root"), col("text").alias("root_text"))
    pairs = candidates.join(texts.select("node", "text"), "node").join(
        root_texts, "root"
    )
    return pairs.mapInArrow(filter_similar_pairs, EDGE_SCHEMA)


def _shared_shingles(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shared shingles, sorted. A shingle found in n sets appears n - 1 times."""
    merged = np.concatenate(shingle_sets)
    merged.sort()
    return merged[1:][merged[1:] == merged[:-1]]


def _find_residual_edges(
    workspace: Workspace,
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Find edges between ``components`` that share a bucket but were not merged by star pairs."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            columns = batch.select([*_TILE_KEYS, "part", "stray"]).columns
            *tile_keys, component_ids, is_unmatched = (
                np.asarray(column).tolist() for column in columns
            )
            yield from zip(
                zip(*tile_keys), config.sets(batch["text"]), component_ids, is_unmatched
            )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_members(batches), itemgetter(0)):
            _, shingle_sets, old_ids, is_unmatched = zip(*tile)
            if config.reached(
                len(shared := _shared_shingles(shingle_sets)),
                min(map(len, shingle_sets)),
            ):
                new_ids = _merge_unmatched_members(
                    shingle_sets, shared, old_ids, is_unmatched, config
                )
                yield from {
                    (old, new)
                    for old, new in zip(old_ids, new_ids.tolist())
                    if old != new
                }

    def iter_edge_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = iter_edges(batches)
        while chunk := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(np.array(chunk).T), ["node", "root"])

    component_id = coalesce("root", "node").alias("part")
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    labels = texts.join(components, "node", "left").select("node", weight, component_id)
    group_members = workspace.store(
        _assign_comparison_groups(workspace, members, labels), "arenas"
    )
    block_members = _assign_comparison_blocks(group_members).join(
        texts.select("node", "text"), "node"
    )
    tiles = block_members.withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    tiles = tiles.filter("partner != block").select(
        "arena",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        *("part", "stray", "text"),
    )
    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(iter_edge_batches, EDGE_SCHEMA)
    )


def _assign_comparison_groups(
    workspace: Workspace, members: DataFrame, labels: DataFrame
) -> DataFrame:
    """Assign the members of unresolved buckets to comparison groups, identified by ``arena``.

    A cluster of near duplicates fills a bucket in every band. Pooling those buckets avoids
    shuffling each text once per band.
    """
    component_stats = (
        members.join(labels, "node")
        .groupBy("bucket", "part")
        .agg(count("*").alias("members"), F.sum("weight").alias("weight"))
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.max(struct("weight", "part"))["part"].alias("main"),
        F.sum("weight").alias("total"),
        ((count("*") > 1) & (F.sum("members") > 2)).alias("unfinished"),
    )
    buckets = workspace.store(buckets.filter("unfinished"), "unfinished")
    pools = buckets.groupBy("main").agg(
        (F.sum("total") <= _SHINGLES_PER_POOL).alias("pooled")
    )
    # Bucket and node IDs are both non-negative, so pools use negative IDs to avoid collisions.
    bucket_groups = join_aggregate(buckets, pools, ["main"]).selectExpr(
        "bucket", "main", "if(pooled, -1 - main, bucket) AS arena"
    )
    group_members = (
        members.join(bucket_groups, "bucket")
        .drop("bucket")
        .distinct()
        .join(labels, "node")
    )
    return group_members.selectExpr(
        "arena", "node", "part", "weight", "part != main AS stray"
    )


def _assign_comparison_blocks(group_members: DataFrame) -> DataFrame:
    """Hash-partition each group's members into blocks, numbering the unmatched blocks first.

    A block of unmatched members is compared with all blocks, and any other block only with the
    unmatched ones. ``partners`` is the exclusive upper bound of the block IDs to compare with.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight"))) / _SHINGLES_PER_BLOCK)

    is_unmatched = col("stray")
    node_hash = xxhash64("node")
    block_counts = group_members.groupBy("arena").agg(
        count_blocks(is_unmatched).alias("strays"),
        count_blocks(~is_unmatched).alias("mains"),
    )
    unmatched_blocks = col("strays")
    main_blocks = col("mains")
    return join_aggregate(group_members, block_counts, ["arena"]).select(
        *("arena", "node", "part", "stray"),
        when(is_unmatched, pmod(node_hash, unmatched_blocks))
        .otherwise(unmatched_blocks + pmod(node_hash, main_blocks))
        .alias("block"),
        when(is_unmatched, unmatched_blocks + main_blocks)
        .otherwise(unmatched_blocks)
        .alias("partners"),
    )


def _merge_unmatched_members(
    shingle_sets: Sequence[np.ndarray],
    shared_shingles: np.ndarray,
    component_ids: Sequence[int],
    is_unmatched: Sequence[bool],
    config: SimilarityConfig,
) -> np.ndarray:
    """Compare each unmatched member with all others using bitsets; return updated component IDs."""
    sizes = item_lengths(shingle_sets)
    component_ids = np.array(component_ids)
    shingles = np.concatenate(shingle_sets)
    shared_shingles = shared_shingles[run_start_mask(shared_shingles)]
    bit_indices = np.minimum(
        shared_shingles.searchsorted(shingles), len(shared_shingles) - 1
    )
    is_shared = shared_shingles[bit_indices] == shingles
    bit_indices = bit_indices[is_shared]
    member_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    bitsets = np.zeros((len(shingle_sets), len(shared_shingles) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.ravel(),
        member_indices * bitsets.shape[1] + (bit_indices >> 6),
        1 << (bit_indices & 63).view(np.uint64),
    )

    def count_bits(words: np.ndarray) -> np.ndarray:
        return np.bitwise_count(words).sum(axis=1, dtype=np.int64)

    # Prune texts that have too many unique shingles to reach the threshold with any other text.
    can_match = config.reached(count_bits(bitsets), sizes)
    for center in np.flatnonzero(can_match & is_unmatched):
        common = count_bits(bitsets & bitsets[center])
        is_similar = config.reached(common, sizes + sizes[center] - common)
        for other_id in set(
            component_ids[
                is_similar & (component_ids != component_ids[center])
            ].tolist()
        ):
            component_ids[component_ids == other_id] = component_ids[center]
    return component_ids


def _build_clusters(
    workspace: Workspace, copies: DataFrame, texts: DataFrame, components: DataFrame
) -> DataFrame:
    """Group exact and near duplicates by component root and attach each cluster's minimum key."""
    roots = components.select(col("root").alias("node"), "root").distinct()
    node_roots = components.unionByName(roots).withColumnRenamed("node", "model")
    unique_texts = texts.join(copies, "node", "left_anti").select(
        *TEXT_KEY, col("node").alias("model")
    )
    clustered = unique_texts.join(node_roots, "model").unionByName(
        copies.drop("node").join(node_roots, "model", "left")
    )
    root = coalesce("root", "model").alias("root")
    clustered = workspace.store(clustered.select(*TEXT_KEY, root), "classes")
    first_keys = clustered.groupBy("root").agg(F.min(struct(*TEXT_KEY)).alias("first"))
    return join_aggregate(clustered, first_keys, ["root"]).drop("root")
