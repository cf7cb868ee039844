"""Streaming jobs that deduplicate quotes or match them between two vendors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    current_timestamp,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from ratewright.operators.frames import (
    join_aggregate,
    create_local_df,
    measure_and_apply_join_hint,
)
from ratewright.plans.validation import quotes, filter_valid_rows
from ratewright.schemas import (
    CELL_KEY,
    CELL_COLUMNS,
    LONG,
    MONEY,
    MONEY_CHANGE,
    TEXT,
    TIMESTAMP,
    schema,
)
from ratewright.scratch import stored
from ratewright.sinks.periods import DatePartitioner, Grain
from ratewright.sources.feeds import CENTS_FEED, US_FEED
from ratewright.streaming.job import StreamJob

QUOTES_SCHEMA = schema(**CELL_COLUMNS, shop_time=TIMESTAMP, rate_usd=MONEY)
SEEN_RATES_SCHEMA = schema(
    **CELL_COLUMNS, source_file=TEXT, line_no=LONG, rate_usd=MONEY, batch_id=TEXT
)
MATCHES_SCHEMA = schema(
    us_line_no=LONG,
    cents_line_no=LONG,
    **CELL_COLUMNS,
    us_rate=MONEY,
    cents_rate=MONEY,
    rate_gap=MONEY_CHANGE,
)


class QuoteDeduplicator(StreamJob):
    """Deduplicates the timestamped feed, appending each distinct quote to ``quotes`` once.

    ``dropDuplicates`` would shuffle every copy of a quote to one task, whereas an aggregation
    combines them map-side. A quote is new when its first and last batch times are equal.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quotes = self._append_log("quotes", QUOTES_SCHEMA)

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        # In a stream, current_timestamp() is the batch timestamp, which is checkpointed for replays.
        quotes_df = quotes(raw_df).withColumn("batch_time", current_timestamp())
        distinct_quotes = quotes_df.groupBy(*QUOTES_SCHEMA.names).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )

        def append_new_quotes(updates_df: DataFrame, batch_id: str) -> None:
            self.quotes.append(updates_df.filter("is_new"), batch_id)

        return self._each_batch(distinct_quotes, append_new_quotes, "update")


class VendorRateMatcher(StreamJob):
    """Joins US-format rows to cents rows on ``CELL_KEY`` and appends each pair to ``matches``.

    Matching rows may arrive arbitrarily far apart, so all rows are retained, partitioned by rate
    date. A batch reads only its own partitions. Rows are stored in Parquet instead of stream-stream
    join state so that a key with more than ``pairs_per_task`` pairs can be salted across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pairs_per_task: int = 1_000_000,
        grain: Grain = "month",
    ):
        super().__init__(spark, folder, grain)
        self.pairs_per_task = pairs_per_task
        self.matches = self._append_log("matches", MATCHES_SCHEMA)

    def writer(self, us_raw_df: DataFrame, cents_raw_df: DataFrame) -> DataStreamWriter:
        rows = US_FEED.normalise(us_raw_df).unionByName(
            CENTS_FEED.normalise(cents_raw_df)
        )
        return self._each_batch(filter_valid_rows(rows), self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: str) -> None:
        tagged_df = batch_df.withColumn("batch_id", lit(batch_id)).select(
            *SEEN_RATES_SCHEMA.names
        )
        with stored(self.spark, tagged_df, "rates") as new_rates:
            batch_keys = measure_and_apply_join_hint(new_rates.select(*CELL_KEY))
            matching_rates = self._remember(new_rates, batch_id).join(
                batch_keys, list(CELL_KEY), "left_semi"
            )
            flagged_df = matching_rates.withColumn(
                "is_new", col("batch_id") == batch_id
            )
            with stored(self.spark, flagged_df, "partners") as candidates:
                self.matches.append(self._new_pairs(candidates), batch_id)

    def _remember(self, new_rates: DataFrame, batch_id: str) -> DataFrame:
        """Write a batch idempotently and return all stored rows in its date partitions."""
        path = f"{self.folder}/seen"
        partition_columns = {
            "period": DatePartitioner("rate_date", self.grain).period(),
            "batch": lit(batch_id),
        }
        writer = (
            new_rates.withColumns(partition_columns)
            .hint("rebalance", "period")
            .write.partitionBy(*partition_columns)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            path
        )
        periods = new_rates.select(partition_columns["period"]).distinct().collect()
        if not periods:
            return create_local_df(self.spark, [], SEEN_RATES_SCHEMA)
        reader = self.spark.read.schema(SEEN_RATES_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{path}/period={period}" for (period,) in periods))

    def _new_pairs(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs with at least one new row. Two old rows are never joined.

        The join is salted: each new row gets one salt, and its candidates are replicated to all salts.
        """
        is_us = col("source_file") == US_FEED.name
        is_new = col("is_new")
        # New US rows join to all cents rows; new cents rows join only to old US rows.
        probe_df = candidates.filter(is_new).withColumn("us_asks", is_us)
        lookup_df = candidates.filter(~(is_us & is_new)).withColumn("us_asks", ~is_us)
        join_keys = [*CELL_KEY, "us_asks"]
        key_counts = probe_df.groupBy(*join_keys).agg(count("*").alias("askers"))
        key_counts = key_counts.join(lookup_df.groupBy(*join_keys).count(), join_keys)
        required_salts = ceil(col("askers") / self.pairs_per_task * col("count"))
        salt_counts = key_counts.select(
            *join_keys, least(required_salts, "askers").alias("shares")
        )

        def salt_and_repartition(
            df: DataFrame, salt: Column, struct_name: str
        ) -> DataFrame:
            payload = struct("line_no", "rate_usd").alias(struct_name)
            salted_df = join_aggregate(df, salt_counts, join_keys).select(
                *join_keys, salt.alias("share"), payload
            )
            # Fix the partition count, since a small input can still produce a large join output.
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            return salted_df.repartition(num_partitions, *join_keys, "share")

        salted_probe_df = salt_and_repartition(
            probe_df, pmod(xxhash64("line_no"), "shares"), "asking"
        )
        replicated_lookup_df = salt_and_repartition(
            lookup_df, explode(sequence(lit(0), col("shares") - 1)), "asked"
        )
        us_row = expr("if(us_asks, asking, asked)")
        cents_row = expr("if(us_asks, asked, asking)")
        return salted_probe_df.join(
            replicated_lookup_df.hint("merge"), [*join_keys, "share"]
        ).select(
            *CELL_KEY,
            us_row["line_no"].alias("us_line_no"),
            cents_row["line_no"].alias("cents_line_no"),
            us_row["rate_usd"].alias("us_rate"),
            cents_row["rate_usd"].alias("cents_rate"),
            (us_row["rate_usd"] - cents_row["rate_usd"]).alias("rate_gap"),
        )
