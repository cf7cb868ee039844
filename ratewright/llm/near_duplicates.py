"""Detect exact and near-duplicate documents using MinHash on word shingles."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from ratewright.llm.documents import DOC_KEY, unwrap_rows, join_sparse_results
from ratewright.llm.minhash import LshBanding, word_shingles
from ratewright.llm.similar_texts import (
    TEXT_KEY,
    SimilarityConfig,
    cluster_similar_texts,
)
from ratewright.llm.workspace import Workspace, checkpoint_to_table

# Misses one pair in 17,000 at a similarity of 0.8, and one in four million at 0.85.
DOCUMENT_BANDING = LshBanding(bands=32, rows=6)


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    banding: LshBanding = DOCUMENT_BANDING,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Documents are linked if their word shingle sets have a Jaccard similarity of at least
    ``threshold``. ``component_id`` is the minimum ``doc_id`` in the connected component, and that
    document is kept.

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles and is
    never linked. A row with a null ``doc_id`` is skipped: it is kept, with null in the other columns.
    """
    with Workspace() as workspace:
        clusters = cluster_similar_texts(
            workspace, docs, _build_similarity_config(threshold, shingle_words, banding)
        )
        assignments = clusters.sizes.join(
            clusters.grouped.distinct(), list(TEXT_KEY), "left"
        )
        component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
        groups = checkpoint_to_table(
            assignments.select("doc_id", "n_shingles", component_id), "near-duplicates"
        )
    doc_id = col("doc_id")
    skipped_rows = docs.filter(doc_id.isNull() | col("text").isNull()).select(
        doc_id,
        when(doc_id.isNotNull(), 0).alias("n_shingles"),
        doc_id.alias("component_id"),
    )
    return groups.unionByName(skipped_rows).withColumn(
        "kept", doc_id.eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    banding: LshBanding = DOCUMENT_BANDING,
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    Among rows with the same ``doc_id`` and text, an arbitrary one is kept. Rows with a null id or
    no words are always kept.
    """
    with Workspace() as workspace:
        clusters = cluster_similar_texts(
            workspace, docs, _build_similarity_config(threshold, shingle_words, banding)
        )
        row_counts = clusters.grouped.groupBy(*TEXT_KEY, "first").count()
        keep_flags = row_counts.withColumn("stays", struct(*TEXT_KEY) == col("first"))
        keep_flags = keep_flags.filter("count > 1 OR NOT stays").select(
            *DOC_KEY, "stays"
        )
        rows = join_sparse_results(
            docs, checkpoint_to_table(keep_flags, "near-duplicates")
        )
    deduplicated_rows = rows.filter("stays").dropDuplicates(list(DOC_KEY))
    return unwrap_rows(rows.filter("stays IS NULL").unionByName(deduplicated_rows))


def _build_similarity_config(
    threshold: float, shingle_words: int, banding: LshBanding
) -> SimilarityConfig:
    return SimilarityConfig(
        partial(word_shingles, width=shingle_words), threshold, banding
    )
