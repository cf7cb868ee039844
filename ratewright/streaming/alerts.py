"""Streaming alerts for sudden price changes and inactive vendors."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    floor,
    lead,
    lit,
    max_by,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from ratewright.functions.dates import date_literal
from ratewright.operators.frames import create_local_df, measure_and_apply_join_hint
from ratewright.operators.latest import with_previous_value
from ratewright.plans.validation import filter_valid_rows
from ratewright.schemas import (
    CELL_KEY,
    CELL_COLUMNS,
    DATE,
    DOUBLE,
    LONG,
    MONEY,
    TEXT,
    schema,
)
from ratewright.scratch import stored
from ratewright.sinks.periods import Grain
from ratewright.sinks.tables import OverwriteTable
from ratewright.sizing import repartition_if_large
from ratewright.sources.feeds import ISO_FEED, Feed
from ratewright.streaming.job import StreamJob

LAST_RATES_SCHEMA = schema(**CELL_COLUMNS, line_no=LONG, rate_usd=MONEY)
PRICE_ALERTS_SCHEMA = schema(
    line_no=LONG, **CELL_COLUMNS, previous_rate=MONEY, rate_usd=MONEY
)

_PROPERTY_VENDOR_KEY = ("property_code", "vendor_code")
LAST_LOADS_SCHEMA = schema(vendor_code=TEXT, property_code=TEXT, last_load_date=DATE)
INACTIVITY_SCHEMA = schema(
    vendor_code=TEXT, property_code=TEXT, last_load_date=DATE, resumed_date=DATE
)

# Approximate maximum number of rows per key to sort in a single task.
MAX_UNCHUNKED_ROWS = 250_000


class PriceAlerts(StreamJob):
    """Appends to ``alerts`` each row that changes its key's rate by more than ``max_change``.

    Rows must arrive in ``line_no`` order. State is a table of each key's latest rate, which keeps
    processing in the JVM and allows a hot key's rows to be split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_change: Decimal = Decimal("0.2"),
        max_ordered_together: int = MAX_UNCHUNKED_ROWS,
        grain: Grain = "month",
    ):
        super().__init__(spark, folder, grain)
        self.max_change = max_change
        self.max_ordered_together = max_ordered_together
        self.alerts = self._append_log("alerts", PRICE_ALERTS_SCHEMA)
        self.last_rates = self._keyed_table(
            "last_rates", LAST_RATES_SCHEMA, CELL_KEY, "rate_date"
        )

    def writer(self, raw_df: DataFrame, feed: Feed = ISO_FEED) -> DataStreamWriter:
        """Build the stream writer. ``raw_df`` contains the unprocessed rows of ``feed``."""
        rates = filter_valid_rows(feed.normalise(raw_df)).select(
            *LAST_RATES_SCHEMA.names
        )
        return self._each_batch(rates, self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: str) -> None:
        with stored(self.spark, batch_df, "rates") as rates:
            per_key = rates.groupBy(*CELL_KEY).agg(
                F.max("line_no").alias("line_no"),
                max_by("rate_usd", "line_no").alias("rate_usd"),
                F.min("line_no").alias("first_line"),
                count("*").alias("lines"),
            )
            with stored(self.spark, per_key, "keys") as key_stats:
                # Write alerts before updating state; a replay must not recompute them.
                if not self.alerts.holds(batch_id):
                    self.alerts.append(self._sudden_changes(rates, key_stats), batch_id)
                self.last_rates.upsert(key_stats)

    def _sudden_changes(self, rates: DataFrame, key_stats: DataFrame) -> DataFrame:
        # Include each key's stored rate as its first row, which never triggers an alert itself.
        rows = rates.unionByName(self.last_rates.read_matching(key_stats))
        hot_keys = key_stats.filter(col("lines") > self.max_ordered_together)
        chunk_id = None
        if not hot_keys.isEmpty():
            avg_line_gap = (col("line_no").cast(DOUBLE) - col("first_line")) / col(
                "lines"
            )
            chunk_widths = hot_keys.select(
                *CELL_KEY, (avg_line_gap * self.max_ordered_together).alias("width")
            )
            rows = rows.join(
                measure_and_apply_join_hint(chunk_widths), list(CELL_KEY), "left"
            )
            chunk_id = coalesce(floor(try_divide("line_no", "width")), lit(0))
        lagged_df = with_previous_value(
            rows, CELL_KEY, "line_no", "rate_usd", "previous_rate", chunk_id
        )
        previous_rate = col("previous_rate")
        return lagged_df.filter(
            F.abs(col("rate_usd") - previous_rate) > previous_rate * self.max_change
        )


class InactivityAlerts(StreamJob):
    """Records in ``silences`` each gap of over ``max_silent_days`` in a vendor's loads for a property.

    Rows must arrive in load date order, and the latest date seen is the current time. An alert
    opens with a null ``resumed_date`` once the limit is exceeded and closes when loads resume.
    State is one date per vendor and property, and a batch writes only alerts that open or close.
    """

    def __init__(self, spark: SparkSession, folder: str, max_silent_days: int = 7):
        super().__init__(spark, folder)
        self.max_silent_days = max_silent_days
        self.last_loads = OverwriteTable(
            spark, f"{folder}/last_loads", LAST_LOADS_SCHEMA
        )
        self.silences = self._keyed_table(
            "silences", INACTIVITY_SCHEMA, LAST_LOADS_SCHEMA.names, "last_load_date"
        )

    def writer(self, landing_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. ``landing_df`` has the landing schema."""
        load_date = col("loaded_at").cast(DATE).alias("last_load_date")
        return self._each_batch(
            landing_df.select(*_PROPERTY_VENDOR_KEY, load_date), self._apply
        )

    def alerts(self) -> DataFrame:
        """Return all alerts with ``silent_days``, counted up to the latest load date if still open."""
        end_date = coalesce("resumed_date", date_literal(_max_load_date(self._state())))
        silent_days = datediff(end_date, "last_load_date").cast(LONG)
        return self.silences.read().withColumn("silent_days", silent_days)

    def _state(self) -> DataFrame:
        table = self.last_loads
        return (
            table.read()
            if table.exists()
            else create_local_df(self.spark, [], LAST_LOADS_SCHEMA)
        )

    def _apply(self, batch_df: DataFrame, _: str) -> None:
        state = self._state()
        load_date = col("last_load_date")
        previous_loads = state.withColumnRenamed("last_load_date", "known")
        # The source sizes the batch's partitions, which may be too large to deduplicate in memory.
        row_count = batch_df.count()
        loads = repartition_if_large(batch_df, _PROPERTY_VENDOR_KEY, row_count)
        distinct_loads = loads.distinct().join(
            previous_loads, list(_PROPERTY_VENDOR_KEY), "left"
        )
        new_loads = distinct_loads.filter(
            col("known").isNull() | (load_date > col("known"))
        ).drop("known")
        next_load_date = lead(load_date).over(
            Window.partitionBy(*_PROPERTY_VENDOR_KEY).orderBy(load_date)
        )
        gaps = new_loads.unionByName(state).withColumn("resumed_date", next_load_date)

        def exceeds_limit(as_of: Column) -> Column:
            return (datediff(as_of, load_date) > self.max_silent_days).eqNullSafe(True)

        with stored(self.spark, gaps, "pauses", row_count) as gaps:
            previous_max_date, max_date = (
                date_literal(_max_load_date(df)) for df in (state, gaps)
            )
            is_ongoing = col("resumed_date").isNull()
            is_new_alert = (
                is_ongoing & exceeds_limit(max_date) & ~exceeds_limit(previous_max_date)
            )
            # Write alerts before updating state so that a replay produces the same alerts.
            self.silences.upsert(
                gaps.filter(is_new_alert | exceeds_limit(col("resumed_date")))
            )
            self.last_loads.replace(gaps.filter(is_ongoing))


def _max_load_date(loads: DataFrame) -> dt.date | None:
    return loads.agg(F.max("last_load_date")).first()[0]
