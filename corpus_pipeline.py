"""From raw documents to token ids: drop toxic texts, repeated lines, near copies and test data.

Each stage takes the session, the documents that the stage before it kept, and the folder with the
side tables ``labels`` and ``benchmark``. All but the last return the columns that they were given.
Null and empty texts and rows without an id pass through every stage; the operators' own docstrings
say what happens to other odd rows.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from ratewright.llm.bpe import Tokenizer
from ratewright.llm.decontamination import drop_contaminated
from ratewright.llm.documents import unwrap_rows
from ratewright.llm.near_duplicates import drop_near_duplicates
from ratewright.llm.repeated_lines import remove_repeated_lines
from ratewright.llm.tokenization import encode_documents
from ratewright.llm.toxicity import drop_toxic, fit_severity
from ratewright.llm.workspace import Workspace, checkpoint_to_table
from ratewright.operators.frames import filter_without_pushdown
from ratewright.session import get_session
from ratewright.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the labelled documents and drop documents it predicts to be toxic."""
    return drop_toxic(
        docs, fit_severity(docs, read_table(spark, sf_dir, "labels"), grade="toxic")
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated lines and update ``n_chars``. A document that this leaves blank is dropped."""
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    text = col("text")
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length(text))
    return unwrap_rows(
        filter_without_pushdown(deduped_df, is_unchanged | text.rlike(r"\S")),
        text=text,
        n_chars=n_chars,
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``token_ids``, adding ``n_tokens`` and a round-trip decoding check."""
    encoded_df = encode_documents(docs, Tokenizer.load(), verify=True)
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Workspace() as workspace:
        for name, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
            workspace.keep_only(docs)
        return checkpoint_to_table(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
