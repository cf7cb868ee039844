"""Incrementally maintained token totals by source, language and tokenizer version.

Each batch of changes becomes signed entries: positive for a document's new counts, negative to
retract its previous ones. Totals are additive, so the new totals are the previous totals plus the
batch's entries. Entries and totals are written to a new directory, and a small version file then
publishes both atomically.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length
from pyspark.sql.types import StructType

from ratewright.filesystem import Location, OwnedDirectory
from ratewright.llm.bpe import Tokenizer
from ratewright.llm.documents import to_utf8_bytes
from ratewright.llm.tokenization import count_tokens
from ratewright.llm.workspace import Workspace
from ratewright.operators.frames import create_local_df
from ratewright.schemas import LONG, TEXT, schema
from ratewright.sinks.versions import VersionLog

GROUP_KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
TOTALS_SCHEMA = schema(
    **dict.fromkeys(GROUP_KEYS, TEXT), **dict.fromkeys(MEASURES, LONG)
)
ENTRIES_SCHEMA = StructType([*schema(doc_id=LONG), *TOTALS_SCHEMA])


def token_counts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return per-row counts in ``ENTRIES_SCHEMA``. A null text counts as a document with no tokens."""
    n_bytes = octet_length(to_utf8_bytes(col("text"))).alias("n_bytes")
    counts = count_tokens(
        docs.select("doc_id", "source", "lang", n_bytes, "text"), tokenizer
    )
    constants = {"tokenizer": lit(tokenizer.version), "n_docs": lit(1)}
    return counts.withColumns(constants).to(ENTRIES_SCHEMA)


@dataclass(frozen=True)
class TokenLedger:
    """A versioned ledger of token counts stored under ``path``, empty until its first commit."""

    spark: SparkSession
    path: str

    def totals(self) -> DataFrame:
        """Return the totals of every non-empty group, in ``TOTALS_SCHEMA``.

        A null source or language forms its own group.
        """
        return self._read(
            self._batches(self._versions.count())[-1:], "totals", TOTALS_SCHEMA
        )

    def rollup(self, *group_by: str) -> DataFrame:
        """Aggregate the totals by tokenizer version and, optionally, ``source`` and ``lang``."""
        return _sum_measures(self.totals(), "tokenizer", *group_by)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. Return False and do nothing if its id is already committed.

        Documents with a ``doc_id`` in ``deleted`` are removed for every tokenizer; unknown ids are
        ignored. Then ``counts``, from ``token_counts``, are upserted by document and tokenizer,
        replacing the previous counts, source and language.

        Rows with a duplicate id in a batch are all counted, and are later replaced together. Rows
        with a null id can never be updated or deleted. If two commits run concurrently, the later
        to finish raises ``ConcurrentWriteError`` and is safe to retry.
        """
        version = self._versions.count()
        batches = self._batches(version)
        if any(batch["id"] == batch_id for batch in batches):
            return False

        empty_df = create_local_df(self.spark, [], ENTRIES_SCHEMA)
        batch_dir = OwnedDirectory(Location(self.spark, self.path), "batch")
        batch = {"id": batch_id, "folder": batch_dir.name}
        with Workspace() as workspace:
            upserts = (
                empty_df
                if counts is None
                else workspace.store(counts.to(ENTRIES_SCHEMA), "counts")
            )
            deleted_ids = (empty_df if deleted is None else deleted).select("doc_id")
            signed_entries = upserts.unionByName(
                self._retractions(batches, upserts, deleted_ids)
            )
            _sum_measures(signed_entries, "doc_id", *GROUP_KEYS).write.parquet(
                f"{batch_dir.path}/entries"
            )
        previous_totals = self._read(batches[-1:], "totals", TOTALS_SCHEMA)
        deltas = self._read([batch], "entries", ENTRIES_SCHEMA).drop("doc_id")
        _sum_measures(previous_totals.unionByName(deltas), *GROUP_KEYS).write.parquet(
            f"{batch_dir.path}/totals"
        )
        self._versions.add({"batches": [*batches, batch]}, after=version)
        return True

    def _retractions(
        self, batches: list[dict], upserts: DataFrame, deleted_ids: DataFrame
    ) -> DataFrame:
        """Return the negated entries of updated and deleted documents.

        The ``doc_id`` range filter lets Parquet skip row groups outside the affected ids.
        """
        affected_ids = upserts.select("doc_id").union(deleted_ids)
        min_id, max_id = affected_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        existing = self._read(batches, "entries", ENTRIES_SCHEMA).filter(
            col("doc_id").between(min_id, max_id)
        )
        superseded = existing.join(upserts, ["doc_id", "tokenizer"], "left_semi")
        retracted = existing.join(deleted_ids, "doc_id", "left_semi").unionByName(
            superseded.join(deleted_ids, "doc_id", "left_anti")
        )
        return retracted.withColumns({name: -col(name) for name in MEASURES})

    @property
    def _versions(self) -> VersionLog:
        return VersionLog(Location(self.spark, f"{self.path}/_versions"))

    def _batches(self, version: int) -> list[dict]:
        return self._versions.read(version)["batches"] if version else []

    def _read(
        self, batches: list[dict], table: str, table_schema: StructType
    ) -> DataFrame:
        if paths := [f"{self.path}/{batch['folder']}/{table}" for batch in batches]:
            return self.spark.read.schema(table_schema).parquet(*paths)
        return create_local_df(self.spark, [], table_schema)


def _sum_measures(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by ``keys``, dropping groups whose sums are all zero."""
    sums = entries.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
