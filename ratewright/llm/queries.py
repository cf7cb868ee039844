"""Queries that run the corpus operators with production settings on the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from ratewright.llm.bpe import Tokenizer
from ratewright.llm.decontamination import flag_contamination
from ratewright.llm.documents import to_utf8_bytes
from ratewright.llm.near_duplicates import near_duplicate_groups
from ratewright.llm.repeated_bytes import remove_repeated_bytes
from ratewright.llm.repeated_lines import remove_repeated_lines
from ratewright.llm.repeated_sentences import remove_repeated_sentences
from ratewright.llm.similar_vectors import near_duplicate_vectors
from ratewright.llm.token_ledger import TokenLedger, token_counts
from ratewright.llm.tokenization import round_trip
from ratewright.llm.toxicity import fit_severity, predict_severity
from ratewright.llm.warc import read_archive, resolve_revisits, write_archive
from ratewright.llm.workspace import checkpoint_to_table
from ratewright.scratch import create_scratch_folder
from ratewright.sources.tables import read_table


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the documents that contain a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "n_items", "similarity"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document removal statistics."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        octet_length(to_utf8_bytes(col("text"))).cast("long").alias("n_bytes"),
        *("n_removed", "n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the labelled documents."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    predictions = predict_severity(docs, fit_severity(docs, labels, grade="toxic"))
    return predictions.select("doc_id", "expected_severity", "grade", "toxic")


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.85."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), threshold=0.85)


def sentence_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove sentence spans that appear earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_sentences(docs)
    return deduplicated.withColumn("has_repeats", col("n_spans") > 0)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Commit all token counts to a new ledger and return totals by source, language and tokenizer."""
    ledger = TokenLedger(spark, create_scratch_folder(spark, "token-ledger").path)
    ledger.commit(
        "corpus", token_counts(read_table(spark, folder, "documents"), Tokenizer.load())
    )
    return ledger.totals()


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a new, deduplicated WARC archive and read them back."""
    archive_path = create_scratch_folder(spark, "archive").path
    write_archive(read_table(spark, folder, "pages"), archive_path)
    records = checkpoint_to_table(
        read_archive(spark, archive_path, payloads=False), "records"
    )
    return resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file_name",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return round_trip(docs, Tokenizer.load()).select(
        "doc_id",
        "n_tokens",
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
