"""Encode and decode DataFrames of documents. Rows are independent, so no shuffle is needed.

A null text encodes to no tokens, and a null list of token ids decodes to an empty string. Document
ids are not used, so they may be null or duplicated. Other columns are passed through, unless an
output column of the same name replaces them.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ratewright.llm.arrays import slice_batches
from ratewright.llm.bpe import Tokenizer

# Bytes of text that share one BPE pair index. Larger is faster, but needs 15x this size in memory.
_ENCODE_BATCH_BYTES = 12 << 20
_OUTPUT_BATCH_ROWS = 256


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, verify: bool = False
) -> DataFrame:
    """Replace each row's ``text`` with the ``token_ids`` of the full text.

    With ``verify``, also decode the ids and report in ``round_trips`` whether they match the text.
    """

    def encode(
        tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Sequence]:
        for batch, token_ids in _encode_batches(tokenizer, batches):
            if verify:
                yield batch, token_ids, pc.equal(
                    tokenizer.decode(token_ids), batch["text"].fill_null("")
                )
            else:
                yield batch, token_ids

    result_ddl = (
        "token_ids array<int>, round_trips boolean"
        if verify
        else "token_ids array<int>"
    )
    return _append_computed_columns(
        docs, tokenizer, encode, result_ddl, dropped=["text"]
    )


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column."""

    def decode(
        tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice in _few_rows(len(batch)):
                yield batch[row_slice], tokenizer.decode(batch["token_ids"][row_slice])

    return _append_computed_columns(encoded, tokenizer, decode, "text string")


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass to validate a tokenizer, replacing ``text`` with the result.

    ``token_bytes`` holds the ``n_tokens`` ids as little-endian unsigned 32-bit integers.
    """

    def encode_and_decode(
        tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Sequence]:
        for batch, token_ids in _encode_batches(tokenizer, batches):
            token_bytes = pa.array(
                [np.asarray(row.values, "<u4").tobytes() for row in token_ids]
            )
            yield batch, _token_lengths(token_ids), token_bytes, tokenizer.decode(
                token_ids
            )

    return _append_computed_columns(
        docs,
        tokenizer,
        encode_and_decode,
        "n_tokens long, token_bytes binary, text string",
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace each row's ``text`` with its token count, ``n_tokens``."""

    def count(
        tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Sequence]:
        for batch, token_ids in _encode_batches(tokenizer, batches):
            yield batch, _token_lengths(token_ids)

    return _append_computed_columns(
        docs, tokenizer, count, "n_tokens long", dropped=["text"]
    )


def _encode_batches(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Encode text in large batches, and yield the rows with their token ids in small batches."""
    for batch in slice_batches(batches, "text", _ENCODE_BATCH_BYTES):
        token_ids = tokenizer.encode(batch["text"])
        for row_slice in _few_rows(len(batch)):
            yield batch[row_slice], token_ids[row_slice]


def _token_lengths(token_ids: pa.ListArray) -> pa.Array:
    return token_ids.value_lengths().cast(pa.int64())


def _few_rows(n_rows: int) -> Iterator[slice]:
    step = _OUTPUT_BATCH_ROWS
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _append_computed_columns(
    df: DataFrame,
    tokenizer: Tokenizer,
    compute_fn: Callable[[Tokenizer, Iterator[pa.RecordBatch]], Iterator[Sequence]],
    result_ddl: str,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Append the columns declared in ``result_ddl``.

    ``compute_fn`` yields tuples of an input batch followed by one array per new column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    column_names = [name.lower() for name in df.columns]
    passthrough_indices = [
        i
        for i, name in enumerate(column_names)
        if name not in (*result_schema.names, *dropped)
    ]
    schema = StructType([*(df.schema[i] for i in passthrough_indices), *result_schema])
    # Broadcast only the fields: unlike a task closure, a broadcast cannot ship the class definition.
    broadcast_fields = df.sparkSession.sparkContext.broadcast(vars(tokenizer))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        renamed_batches = (batch.rename_columns(column_names) for batch in batches)
        for batch, *columns in compute_fn(
            Tokenizer(**broadcast_fields.value), renamed_batches
        ):
            yield pa.record_batch(
                [*batch.select(passthrough_indices).columns, *columns], schema.names
            )

    # Use positional names, since mapInArrow would parse a dot in a column name as struct field access.
    return df.toDF(*(f"c{i}" for i in range(len(column_names)))).mapInArrow(
        process_partition, schema
    )
