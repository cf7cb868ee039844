"""Remove duplicate passages from a corpus by matching spans of consecutive sentences."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from xxhash import xxh3_128_digest

from ratewright.llm.arrays import ColumnArrays, item_lengths, offsets, slice_batches
from ratewright.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    total_bytes,
    unwrap_rows,
    to_utf8_bytes,
)
from ratewright.llm.sieve import Sieve
from ratewright.llm.spans import remove_spans
from ratewright.llm.workspace import Workspace
from ratewright.operators.frames import join_aggregate

# A sentence ends at a line feed, a full-width terminator, or an ASCII terminator followed by
# optional closing quotes or brackets and then whitespace. It includes its trailing whitespace.
_SENTENCE_END_PATTERN = re.compile(r"""(?:[.!?]["')\]]*\s|\n|。|！|？)\s*""".encode())
_TYPICAL_SENTENCE_BYTES = 50
_SLICE_BYTES = 1 << 20
_SPAN_LAYOUT = {
    "digest": np.int64,
    "doc_id": np.int64,
    "variant": np.int64,
    "start": np.int32,
    "stop": np.int32,
}


def remove_repeated_sentences(
    docs: DataFrame, span_sentences: int = 3, long_span_bytes: int = 200
) -> DataFrame:
    """Return every row with duplicate sentence spans removed from its ``text``.

    A span is any run of ``span_sentences`` sentences, regardless of length, or a run of fewer
    sentences that is at least ``long_span_bytes`` long. Spans are compared after normalizing
    whitespace and ASCII case. The first occurrence, by ``doc_id`` and position, is the original;
    every sentence covered by a later occurrence is removed. A text's leading whitespace is treated
    as part of its first sentence.

    ``n_removed`` counts the removed bytes and ``n_spans`` their maximal runs. A text too short to
    contain a span is unchanged. See ``documents`` for other edge cases.
    """
    if span_sentences < 1:
        raise ValueError("span_sentences must be at least 1")

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield _hash_sentence_spans(batch, span_sentences, long_span_bytes)

    texts = select_keyed_texts(docs).withColumn("text", to_utf8_bytes(col("text")))
    expected_records = total_bytes(texts) // _TYPICAL_SENTENCE_BYTES
    position = struct(*DOC_KEY, "start")
    span_key = ["key", "digest"]
    with Workspace() as workspace:
        candidates = workspace.store(
            Sieve(hash_spans, _SPAN_LAYOUT, DOC_KEY).shared(texts, expected_records),
            "spans",
        )
        originals = candidates.groupBy(*span_key).agg(F.min(position).alias("original"))
        duplicates = join_aggregate(candidates, originals, span_key).filter(
            position != col("original")
        )
        rows = remove_spans(docs, duplicates)
    text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    return unwrap_rows(
        rows, text=text, n_removed=col("n_removed"), n_spans=col("n_spans")
    )


def sentence_bounds(text: bytes) -> list[int]:
    """Return the start offset of each sentence, followed by the end offset of the last one."""
    start = len(text) - len(text.lstrip())
    bounds = [
        start,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, start)),
    ]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _hash_sentence_spans(
    batch: pa.RecordBatch, span_sentences: int, long_span_bytes: int
) -> ColumnArrays:
    """Return one record per span, with its 128-bit hash split across ``key`` and ``digest``."""
    sentences = []
    starts = []
    stops = []
    sentence_counts = []
    for text in batch["text"].to_pylist():
        bounds, lowered = sentence_bounds(text), text.lower()
        sentences += [
            b" ".join(lowered[a:b].split()) for a, b in zip(bounds, bounds[1:])
        ]
        starts += [0, *bounds[1:]][:-1]
        stops += bounds[1:]
        sentence_counts.append(len(bounds) - 1)

    joined = b" ".join(sentences)
    sentence_offsets = offsets(item_lengths(sentences) + 1)
    doc_indices, span_sizes = np.repeat(
        np.arange(len(batch)), sentence_counts
    ), np.arange(1, span_sentences + 1)
    candidate_stops = np.arange(len(sentences))[:, None] + span_sizes
    is_long = (
        candidate_stops
        >= sentence_offsets.searchsorted(sentence_offsets[:-1] + long_span_bytes + 1)[
            :, None
        ]
    )
    is_within_doc = candidate_stops <= np.cumsum(sentence_counts)[doc_indices][:, None]
    span_starts, size_indices = np.nonzero(
        is_within_doc & (is_long | (span_sizes == span_sentences))
    )
    doc_indices, span_stops = (
        doc_indices[span_starts],
        candidate_stops[span_starts, size_indices],
    )

    byte_ranges = zip(
        sentence_offsets[span_starts].tolist(),
        (sentence_offsets[span_stops] - 1).tolist(),
    )
    hashes = np.frombuffer(
        b"".join(xxh3_128_digest(joined[a:b]) for a, b in byte_ranges), np.uint64
    )
    return {
        "key": hashes[::2],
        "digest": hashes[1::2].view(np.int64),
        **{name: batch[name].to_numpy()[doc_indices] for name in DOC_KEY},
        "start": np.array(starts, np.int32)[span_starts],
        "stop": np.array(stops, np.int32)[span_stops - 1],
    }
