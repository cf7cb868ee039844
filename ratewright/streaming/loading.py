"""Streaming warehouse jobs: feed ingestion, drop folder ingestion and fact table refresh."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from ratewright.operators.frames import union_all
from ratewright.operators.latest import keep_latest_per_key
from ratewright.plans.ingest import count_outcomes, validate_and_deduplicate_rows, land
from ratewright.plans.refresh import repair_fact
from ratewright.schemas import LONG, VENDOR_CELL_KEY, TEXT, schema
from ratewright.scratch import stored
from ratewright.sinks.warehouse import Warehouse
from ratewright.sources.drops import (
    get_accepted_jsonl_rows,
    count_jsonl_lines,
    select_file_lines,
    parse_jsonl,
)
from ratewright.sources.feeds import CENTS_FEED, Feed, feed_rank
from ratewright.streaming.job import StreamJob

LEDGER_SCHEMA = schema(
    file_name=TEXT,
    status=TEXT,
    line_count=LONG,
    malformed_lines=LONG,
    upserted=LONG,
    quarantined=LONG,
)


class WarehouseJob(StreamJob):
    """A streaming job that writes to a warehouse, locking it for each batch."""

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse


class FeedIngest(WarehouseJob):
    """Validates, quarantines and upserts feed rows as they arrive.

    Each landing row stores its feed and line number, so the result matches a single batch load
    whichever stream is ahead: a late-arriving base row does not overwrite a correction.
    """

    def writer(self, streams: Mapping[Feed, DataFrame]) -> DataStreamWriter:
        """Build the stream writer. ``streams`` maps each feed to its raw rows, in processing order."""
        rows = union_all(feed.normalise(raw_df) for feed, raw_df in streams.items())
        processing_order = feed_rank(list(streams)), col("line_no")

        def load_batch(batch_df: DataFrame, batch_id: str) -> None:
            with stored(
                self.spark, validate_and_deduplicate_rows(batch_df), "digest"
            ) as staged_df:
                land(self.warehouse, staged_df, batch_id, precedence=processing_order)

        return self._each_batch(rows, load_batch)


class DropFolderIngest(WarehouseJob):
    """Loads each JSON Lines file in a watched folder once and records the outcome in ``ledger``.

    A file with a malformed line is rejected entirely without stopping the stream. If files in the
    same batch share a key, the file whose name sorts last takes precedence.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse, folder)
        self.ledger = self._append_log("ledger", LEDGER_SCHEMA)

    def writer(self, text_df: DataFrame, feed: Feed = CENTS_FEED) -> DataStreamWriter:
        """Build the stream writer. ``text_df`` is ``spark.readStream.text`` on ``feed``-format files."""
        return self._each_batch(select_file_lines(text_df), partial(self._load, feed))

    def _load(self, feed: Feed, lines: DataFrame, batch_id: str) -> None:
        with stored(self.spark, parse_jsonl(lines, feed), "records") as records:
            file_stats = count_jsonl_lines(records)
            accepted_df = get_accepted_jsonl_rows(records, file_stats, feed)
            deduplicated_df = validate_and_deduplicate_rows(
                accepted_df, file_order=col("source_file")
            )
            with stored(self.spark, deduplicated_df, "digest") as staged_df:
                land(self.warehouse, staged_df, batch_id)
                outcomes = count_outcomes(staged_df).withColumnRenamed(
                    "source_file", "file_name"
                )
                status = when(col("malformed_lines") > 0, "refused").otherwise("loaded")
                ledger_entries = file_stats.join(
                    outcomes, "file_name", "left"
                ).withColumn("status", status)
                self.ledger.append(ledger_entries.fillna(0), batch_id)


class FactRefresh(WarehouseJob):
    """Upserts rates into landing and refreshes the fact table to match a full rebuild after each batch."""

    def writer(self, landing_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. ``landing_df`` has the landing schema; each key keeps its latest load."""
        return self._each_batch(landing_df, self._apply)

    def _apply(self, batch_df: DataFrame, _: str) -> None:
        load_order = col("loaded_at"), col("rate_usd")
        # Lead with a hash so that the sort compares full keys only when hashes are equal.
        hashed_df = batch_df.withColumn("_lead", F.hash(*VENDOR_CELL_KEY))
        latest_df = keep_latest_per_key(
            hashed_df, ["_lead", *VENDOR_CELL_KEY], *load_order
        ).drop("_lead")
        with stored(
            self.spark, latest_df, "landed"
        ) as updates_df, self.warehouse.claimed() as warehouse:
            warehouse.landing.upsert(updates_df, *load_order)
            repair_fact(warehouse, updates_df)
