"""Helpers for the documents table: an integer ``doc_id``, a ``text`` and any other columns.

All operators that compare documents follow these rules:

- A null text is treated as empty, and stays null in the result.
- A row with a null ``doc_id`` is excluded from comparisons and passes through unchanged.
- Rows with the same ``doc_id`` and text count as one document, and all get the same result.
- Rows with the same ``doc_id`` but different text are distinguished by a text hash, ``variant``.
- Other columns are preserved, unless a result column of the same name overwrites them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ratewright.llm.bitmaps import with_bloom_filter_match
from ratewright.operators.frames import union_all

DOC_KEY = ("doc_id", "variant")


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words. Null text yields an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def to_utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8. Null text yields empty bytes."""
    return coalesce(text, lit("")).cast("binary")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text`` from rows with a non-null id and text."""
    comparable = docs.filter(col("doc_id").isNotNull() & col("text").isNotNull())
    return comparable.select(*_doc_key_columns(), "text")


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Wrap each document in the struct ``row`` and left join ``results`` on ``DOC_KEY``.

    The struct prevents name collisions between the caller's columns and the operator's.
    """
    return _wrap_rows(docs).join(results.hint("merge"), list(DOC_KEY), "left")


def join_sparse_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Like ``join_results``, for when most documents have no result. Those are read twice but not shuffled."""
    rows = with_bloom_filter_match(_wrap_rows(docs), results, "doc_id")
    joined = rows.filter("suspected").join(results.hint("merge"), list(DOC_KEY), "left")
    return union_all([joined, rows.filter("NOT suspected")]).drop("suspected")


def lookup_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Inner join on ``DOC_KEY``, using a Bloom filter to avoid shuffling most texts not in ``keys``."""
    candidates = (
        with_bloom_filter_match(texts, keys, "doc_id")
        .filter("suspected")
        .drop("suspected")
    )
    return candidates.join(keys.hint("merge"), list(DOC_KEY))


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the struct ``row``, adding or overwriting the columns given in ``results``."""
    row = col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return rows.select(row.alias("row")).select("row.*")


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def _wrap_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*_doc_key_columns(), struct("*").alias("row"))


def _doc_key_columns() -> tuple[Column, Column]:
    variant = shiftrightunsigned(xxhash64("text"), 32)
    return col("doc_id").cast("long").alias("doc_id"), variant.alias("variant")
