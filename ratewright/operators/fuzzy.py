"""Fuzzy join of strings at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)


def find_single_edit_pairs(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return the distinct string pairs that differ by one insertion, deletion or substitution.

    Two such strings become equal after deleting a character from one of them, or from the same
    position in both. Joining on these deletion variants therefore yields only close candidates.
    Variants are shuffled as hashes to keep long strings cheap, and every match is verified against
    the original strings.
    """
    left = left.select(left_col).distinct()
    right = right.select(right_col).distinct()
    left_pos = col("left_cut")
    right_pos = col("right_cut")
    candidates_df = (
        _deletion_variants(left, left_col, "left")
        .join(_deletion_variants(right, right_col, "right"), "variant")
        .filter((left_pos == right_pos) | (left_pos == 0) | (right_pos == 0))
        .select("left_id", "right_id")
        .distinct()
    )
    return (
        candidates_df.join(left, col("left_id") == xxhash64(left_col))
        .join(right, col("right_id") == xxhash64(right_col))
        .filter(levenshtein(left_col, right_col, 1) == 1)
        .select(left_col, right_col)
    )


def _deletion_variants(df: DataFrame, text_col: str, prefix: str) -> DataFrame:
    """Return hashes of each string (position 0) and of all its single-character deletions."""
    positions_df = df.select(
        text_col,
        xxhash64(text_col).alias(f"{prefix}_id"),
        explode(sequence(lit(0), length(text_col))).alias(f"{prefix}_cut"),
    )
    position = col(f"{prefix}_cut")
    variant = concat(F.left(text_col, position - 1), substr(text_col, position + 1))
    return positions_df.select(
        f"{prefix}_id", position, xxhash64(variant).alias("variant")
    )
