"""Remove byte ranges from documents."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    sort_array,
    when,
)

from ratewright.llm.documents import DOC_KEY, to_utf8_bytes, join_results
from ratewright.llm.workspace import checkpoint_to_table

_REMOVAL_RESULT_TYPE = pa.struct(
    {"kept": pa.binary(), "n_removed": pa.int64(), "n_spans": pa.int64()}
)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the byte ranges in ``spans`` from each document's text.

    ``spans`` has the document key and the byte offsets ``start`` and ``stop``; spans may overlap.
    The result has the original document as the struct ``row``, the remaining bytes as ``kept``,
    the removed byte count ``n_removed`` and ``n_spans``, the number of maximal removed runs. The
    spans are checkpointed, so the result does not depend on their source tables.
    """
    sorted_spans = sort_array(collect_list(array("start", "stop"))).alias("spans")
    df = join_results(
        docs, checkpoint_to_table(spans.groupBy(*DOC_KEY).agg(sorted_spans), "spans")
    )
    text = to_utf8_bytes(col("row.text"))
    remove_udf = arrow_udf(
        _remove_spans_from_batch, "kept binary, n_removed long, n_spans long"
    )
    df = df.withColumn(
        "cut", remove_udf(when(col("spans").isNotNull(), text), flatten("spans"))
    )
    return df.select(
        "row",
        coalesce("cut.kept", text).alias("kept"),
        *("cut.n_removed", "cut.n_spans"),
    )


def _remove_spans_from_batch(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    results = [
        (
            (None, 0, 0)
            if text is None
            else _remove_spans_from_text(text, spans.values.to_numpy().tolist())
        )
        for text, spans in zip(texts.to_pylist(), bounds)
    ]
    return pa.array(results, _REMOVAL_RESULT_TYPE)


def _remove_spans_from_text(text: bytes, bounds: list[int]) -> tuple[bytes, int, int]:
    segments = [text[: bounds[0]]]
    position = bounds[0]
    for start, stop in zip(bounds[::2], bounds[1::2]):
        if start > position:
            segments.append(text[position:start])
        position = max(position, stop)
    remaining = b"".join([*segments, text[position:]])
    return remaining, len(text) - len(remaining), len(segments)
