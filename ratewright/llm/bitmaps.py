"""Joins that use a Bloom filter of ids to shuffle only the rows that may match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in the broadcast bitmap, regardless of corpus size.
_BITMAP_WORDS = 1 << 22


def with_bloom_filter_match(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Flag rows whose long ``key`` is in ``keys_df`` as ``suspected``, with some false positives.

    Each block of 64 ids hashes to one word, so consecutive ids need few words and do not collide.
    The filter is effective up to about 100 million ids; beyond that, only false positives increase.
    """
    block_hash = xxhash64(shiftright(key, 6))
    word_index = pmod(shiftright(block_hash, 6), lit(_BITMAP_WORDS))
    bit_index = block_hash.bitwiseXOR(col(key)).bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined_df = rows.join(broadcast(bitmap_df), word_index == col("word"), "left")
    might_match = coalesce(col("bits").bitwiseAND(bit_mask) != 0, lit(False))
    return joined_df.select(*rows.columns, might_match.alias("suspected"))


def unlisted(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Run an exact anti-join, optimised for keeping most rows: they are read twice, not shuffled."""
    flagged_df = with_bloom_filter_match(rows, keys_df, key)
    false_positives_df = flagged_df.filter("suspected").join(
        keys_df.hint("merge"), key, "left_anti"
    )
    return (
        flagged_df.filter("NOT suspected")
        .unionByName(false_positives_df)
        .drop("suspected")
    )
