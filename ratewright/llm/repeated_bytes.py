"""Exact substring deduplication: remove long byte strings that occur in an earlier document.

Duplicates are found with a suffix array. Sorting a suffix costs far more than reading it, so two
prefilters first reduce the input to the sort. Neither changes the result:

- Each window of the given length has an anchor, the minimum hash of its shorter substrings
  (winnowing). Equal windows have equal anchors, so a window with a unique anchor cannot be a
  duplicate and is dropped.
- The remaining windows are merged into passages, split at content-defined boundaries. Identical
  passages are deduplicated, attributed to the first document that contains them, and sorted once.

A second round applies the same prefilters to the distinct passages, treating them as documents.

Chance matches increase with corpus size. To keep disk usage from outgrowing the corpus, each large
shuffle is split into enough passes to limit it to a fixed fraction of the corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id
from xxhash import xxh3_128_digest

from ratewright.llm.arrays import (
    HASH_MULTIPLIER,
    ColumnArrays,
    to_bytes_list,
    dense_ranks,
    item_lengths,
    mix64,
    offsets,
    concat_ranges,
    run_start_mask,
    slice_batches,
    sort_order,
    take_records,
)
from ratewright.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    total_bytes,
    unwrap_rows,
    to_utf8_bytes,
)
from ratewright.llm.parcels import read_shuffle_blocks, send
from ratewright.llm.sieve import Sieve
from ratewright.llm.spans import remove_spans
from ratewright.llm.suffix_array import find_repeated_spans
from ratewright.llm.workspace import Workspace, split_by_key

_WORD_BYTES = 8
_SLICE_BYTES = 1 << 20
_WINDOWS_PER_BATCH = 1 << 14
_BUCKET_BYTES = 2 << 20
# Each pass processes half of the corpus bytes, or one suffix for every ten of those bytes.
_PASSES_PER_CORPUS = 2
_BYTES_PER_SUFFIX = 10
_LEAST_PASS_BYTES = 64 << 20
# Average number of anchors per passage in the first and second prefilter rounds.
_ANCHORS_PER_PASSAGE = (8, 4)
_MAX_WINDOWS_PER_PASSAGE = 4096
# A run of consecutive windows with the same anchor. ``cut`` marks a passage boundary before a run.
_RUN_LAYOUT = {
    "doc_id": np.int64,
    "variant": np.int64,
    "start": np.int32,
    "windows": np.int32,
}
_CANDIDATE_RUN_LAYOUT = _RUN_LAYOUT | {"cut": np.bool}
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Return every row with ``kept_bytes``, its UTF-8 text with duplicate substrings removed.

    A byte is removed if it is covered by a substring of ``length`` bytes that also occurs in a
    document with a smaller ``doc_id``. Substrings never cross document boundaries and are matched
    against the original input, so repeats within one document are kept. ``n_removed`` counts the
    removed bytes and ``n_spans`` their maximal runs. The result is binary because a removal may
    split a multibyte character.

    A null text has no bytes, and a text shorter than ``length`` is kept in full. See ``documents``
    for other edge cases.
    """
    if length < _WORD_BYTES:
        raise ValueError(f"length must be at least {_WORD_BYTES}")
    texts = select_keyed_texts(docs).withColumn("text", to_utf8_bytes(col("text")))
    corpus_bytes = total_bytes(texts)
    pass_bytes = max(corpus_bytes // _PASSES_PER_CORPUS + 1, _LEAST_PASS_BYTES)
    with Workspace() as workspace:
        occurrences_by_round = []
        for anchors_per_passage in _ANCHORS_PER_PASSAGE:
            size = total_bytes(texts) if occurrences_by_round else corpus_bytes
            num_passes = size // pass_bytes + 1
            passages = _extract_anchored_passages(
                workspace, texts, size, length, anchors_per_passage, num_passes
            )
            texts, occurrences = _find_candidate_passages(
                workspace, passages, num_passes
            )
            occurrences_by_round.append(occurrences)
            workspace.keep_only(texts, *occurrences_by_round)
        spans = find_repeated_spans(
            workspace, texts, length, pass_bytes // _BYTES_PER_SUFFIX
        )
        spans = workspace.store(spans, "repeats")
        workspace.keep_only(spans, *occurrences_by_round)
        for occurrences in reversed(occurrences_by_round):
            spans = _map_spans_to_documents(spans, occurrences)
        rows = remove_spans(docs, spans)
    count_columns = {name: col(name) for name in ("n_removed", "n_spans")}
    return unwrap_rows(rows, kept_bytes=col("kept"), **count_columns)


def _find_candidate_passages(
    workspace: Workspace, passages: DataFrame, num_passes: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate candidate passages and return the distinct passages and their occurrences.

    Each distinct passage gets a unique ``variant`` and the ``doc_id`` of its ``owner``, the first
    document that contains it.
    """
    distinct_by_pass = [
        shard.groupBy(*_DIGEST_COLUMNS, "text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("variant", monotonically_increasing_id() * num_passes + pass_index)
        for pass_index, shard in enumerate(
            split_by_key(passages, "digest_low", num_passes)
        )
    ]
    distinct_passages = workspace.store_passes(distinct_by_pass, "texts")
    passage_ids = distinct_passages.selectExpr(
        *_DIGEST_COLUMNS, "doc_id AS owner", "variant AS passage"
    )
    occurrences = passages.join(passage_ids, _DIGEST_COLUMNS).drop(
        *_DIGEST_COLUMNS, "text"
    )
    return distinct_passages, workspace.store(occurrences, "occurrences")


def _map_spans_to_documents(spans: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Convert passage-relative ``spans`` to the spans to remove from each document.

    The owner gets only the spans found in the passage; later documents get the whole passage.
    """
    passage_spans = spans.select(col("variant").alias("passage"), "start", "stop")
    owner_spans = occurrences.filter("doc_id = owner").join(passage_spans, "passage")
    duplicate_spans = occurrences.filter("doc_id > owner").selectExpr(
        "*", "0 AS start", "size AS stop"
    )
    doc_bounds = (
        (col("offset") + col(bound)).alias(bound) for bound in ("start", "stop")
    )
    return owner_spans.unionByName(duplicate_spans).select(*DOC_KEY, *doc_bounds)


def _anchor_bytes(length: int) -> int:
    """Return the anchor width, about two thirds of the window length.

    Longer anchors produce more records, and shorter ones match by chance more often.
    """
    return max(2 * length // 3 // _WORD_BYTES, 1) * _WORD_BYTES


def _extract_anchored_passages(
    workspace: Workspace,
    texts: DataFrame,
    size: int,
    length: int,
    anchors_per_passage: int,
    num_passes: int,
) -> DataFrame:
    """Extract passages that cover each window with a non-unique anchor exactly once.

    The texts (``size`` bytes in total) are cogrouped with their candidate windows in buckets of a
    few megabytes.
    """
    texts = texts.select(*DOC_KEY, "text")
    num_buckets = size // _BUCKET_BYTES + 1

    def route_to_buckets(runs: ColumnArrays) -> pa.RecordBatch:
        bucket_ids = (runs["doc_id"] ^ runs["variant"]) % num_buckets
        return send(
            runs | {"cut": runs["key"] % anchors_per_passage == 0},
            _CANDIDATE_RUN_LAYOUT,
            bucket_ids,
        )

    expected_records = 2 * size // (length - _anchor_bytes(length) + 2)
    sieve = Sieve(partial(_iter_anchor_runs, length=length), _RUN_LAYOUT, DOC_KEY)
    runs_by_pass = [
        s.forward_shared(texts, expected_records, route_to_buckets)
        for s in sieve.in_passes(num_passes)
    ]
    bucketed_texts = texts.withColumn(
        "bundle", expr(f"pmod(doc_id ^ variant, {num_buckets})")
    )

    def extract_passages(text_shard: DataFrame, candidate_runs: DataFrame) -> DataFrame:
        cogrouped = text_shard.groupBy("bundle").cogroup(
            candidate_runs.groupBy("destination")
        )
        return cogrouped.applyInArrow(
            lambda bucket, blocks: _slice_passages(
                bucket, read_shuffle_blocks(blocks, _CANDIDATE_RUN_LAYOUT), length
            ),
            """doc_id long, variant long, offset long, size long, digest_high long, digest_low long,
            text binary""",
        )

    with Workspace() as scratch:
        candidate_runs = split_by_key(
            scratch.store_passes(runs_by_pass, "suspects"), "destination", num_passes
        )
        passages = map(
            extract_passages,
            split_by_key(bucketed_texts, "bundle", num_passes),
            candidate_runs,
        )
        return workspace.store_passes(list(passages), "passages")


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[ColumnArrays]:
    """Yield arrays with one record per run of consecutive windows that share an anchor."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = to_bytes_list(batch["text"])
        text_offsets = offsets(item_lengths(texts))
        window_stops = np.maximum(text_offsets[1:] - length + 1, text_offsets[:-1])
        data = b"".join([*texts, bytes(length)])
        anchors = np.empty(text_offsets[-1] + 1, np.uint64)
        for start in range(0, len(anchors), _WINDOWS_PER_BATCH):
            stop = start + _WINDOWS_PER_BATCH
            anchors[start:stop] = _window_anchors(
                data[start : stop + length - 1], length
            )
        is_run_start = run_start_mask(anchors)
        is_run_start[text_offsets], is_run_start[window_stops] = True, True
        run_bounds = np.flatnonzero(is_run_start)
        first_runs = run_bounds.searchsorted(text_offsets[:-1])
        run_counts = run_bounds.searchsorted(window_stops) - first_runs
        run_indices = concat_ranges(first_runs, run_counts)
        starts = run_bounds[run_indices]
        yield {
            "key": mix64(anchors[starts]),
            **{name: np.repeat(batch[name].to_numpy(), run_counts) for name in DOC_KEY},
            "start": (starts - np.repeat(text_offsets[:-1], run_counts)).astype(
                np.int32
            ),
            "windows": (run_bounds[run_indices + 1] - starts).astype(np.int32),
        }


def _window_anchors(data: bytes, length: int) -> np.ndarray:
    anchor_width = _anchor_bytes(length)
    word_hashes = mix64(
        np.ndarray(len(data) - _WORD_BYTES + 1, np.uint64, data, strides=1).copy()
    )
    num_substrings = len(data) - anchor_width + 1
    hashes = word_hashes[:num_substrings].copy()
    for shift in range(_WORD_BYTES, anchor_width, _WORD_BYTES):
        hashes *= HASH_MULTIPLIER
        hashes += word_hashes[shift : shift + num_substrings]
    covered = 1
    hashes_per_window = length - anchor_width + 1
    while covered < hashes_per_window:
        step = min(covered, hashes_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _slice_passages(bucket: pa.Table, runs: ColumnArrays, length: int) -> pa.Table:
    """Merge adjacent runs into passages and slice them out of the bucket's texts."""
    ranks = dense_ranks(
        [np.concatenate([bucket[name].to_numpy(), runs[name]]) for name in DOC_KEY]
    )
    _, row_by_rank = np.unique(ranks[: len(bucket)], return_index=True)
    row_indices, starts, stops = _passage_bounds(
        runs | {"row": row_by_rank[ranks[len(bucket) :]]}
    )
    sizes = stops - starts + length - 1
    texts = to_bytes_list(bucket["text"])
    byte_ranges = zip(row_indices.tolist(), starts.tolist(), (starts + sizes).tolist())
    passages = [texts[index][start:stop] for index, start, stop in byte_ranges]
    digests = np.frombuffer(b"".join(map(xxh3_128_digest, passages)), np.int64).reshape(
        -1, 2
    )
    key_columns = bucket.select(DOC_KEY).take(row_indices).columns
    return pa.table(
        [*key_columns, starts, sizes, *digests.T, pa.array(passages, pa.binary())],
        [*DOC_KEY, "offset", "size", *_DIGEST_COLUMNS, "text"],
    )


def _passage_bounds(runs: ColumnArrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's row index and its half-open range of window positions."""
    runs = take_records(runs, sort_order([runs["row"], runs["start"]]))
    # Deduplicate runs, since duplicate input rows emit the same runs more than once.
    runs = take_records(
        runs, run_start_mask(runs["row"]) | run_start_mask(runs["start"])
    )
    starts = runs["start"]
    stops = runs["start"] + runs["windows"]
    is_start = run_start_mask(runs["row"]) | runs["cut"] | (starts != np.roll(stops, 1))
    row_indices = runs["row"][is_start]
    starts = starts[is_start]
    stops = stops[np.roll(is_start, -1)]

    chunk_counts = -((starts - stops) // _MAX_WINDOWS_PER_PASSAGE)
    chunk_starts = (
        np.repeat(starts, chunk_counts)
        + concat_ranges(0, chunk_counts) * _MAX_WINDOWS_PER_PASSAGE
    )
    chunk_stops = np.minimum(
        chunk_starts + _MAX_WINDOWS_PER_PASSAGE, np.repeat(stops, chunk_counts)
    )
    return np.repeat(row_indices, chunk_counts), chunk_starts, chunk_stops
