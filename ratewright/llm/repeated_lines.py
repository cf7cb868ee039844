"""Remove duplicate and near-duplicate lines, such as menus, footers and notices, from a corpus."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from ratewright.llm.documents import DOC_KEY, unwrap_rows, join_results
from ratewright.llm.minhash import LshBanding, character_shingles
from ratewright.llm.similar_texts import SimilarityConfig, cluster_similar_texts
from ratewright.llm.workspace import Workspace, checkpoint_to_table

# Recall is 99.8% at a similarity of 0.8; at 0.9, only one pair in four million is missed.
LINE_BANDING = LshBanding(bands=20, rows=6)


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_chars: int = 5,
    banding: LshBanding = LINE_BANDING,
) -> DataFrame:
    """Every row, with repeated lines gone from its ``text`` and counted in ``n_removed_lines``.

    Lines end at line feeds. Two are linked if their sets of character shingles, in lower case and
    without surrounding white space, have a Jaccard similarity of ``threshold`` or more. Of each
    component of lines, the first by ``doc_id`` and position stays, also within one document.

    A line shorter than a shingle matches only its equals. Blank lines always stay. A document that
    loses all its lines has an empty text. See ``documents`` for other odd rows.
    """
    config = SimilarityConfig(
        partial(character_shingles, width=shingle_chars), threshold, banding
    )
    with Workspace() as workspace:
        duplicates = cluster_similar_texts(
            workspace, docs, config, by_line=True
        ).repeats()
        duplicates_by_doc = duplicates.groupBy(*DOC_KEY).agg(
            collect_set("line_no").alias("removed")
        )
        removals = checkpoint_to_table(duplicates_by_doc, "repeated-lines")

    rows = join_results(docs, removals)
    has_removals = col("removed").isNotNull()
    rows = rows.withColumn("lines", when(has_removals, split("row.text", "\n")))
    kept_line_numbers = array_except(sequence(lit(0), size("lines") - 1), "removed")
    text = array_join(
        transform(kept_line_numbers, lambda line_no: get("lines", line_no)), "\n"
    )
    return unwrap_rows(
        rows,
        text=when(has_removals, text).otherwise(col("row.text")),
        n_removed_lines=when(has_removals, size("removed")).otherwise(0).cast("long"),
    )
