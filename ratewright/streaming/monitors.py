"""Running metrics over live feeds, kept in Spark's state store and mirrored to tables for readers.

These are streaming aggregations, so hot keys are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    explode,
    hour,
    lit,
    make_dt_interval,
    minute,
)
from pyspark.sql.streaming import DataStreamWriter

from ratewright.functions.money import from_cents, to_cents
from ratewright.operators.series import merge_intervals
from ratewright.plans.models import get_current_properties
from ratewright.plans.validation import (
    REASON_CODES,
    is_valid,
    quotes,
    validate_timestamped_feed,
)
from ratewright.schemas import DATE, DOUBLE, INT, LONG, MONEY, TEXT, TIMESTAMP, schema
from ratewright.sinks.periods import Grain
from ratewright.streaming.job import StreamJob

HOURLY_COUNTS_SCHEMA = schema(
    hour_start=TIMESTAMP,
    row_count=LONG,
    valid_rows=LONG,
    **{reason.lower(): LONG for reason in REASON_CODES},
)
MARKET_WINDOWS_SCHEMA = schema(
    market_code=TEXT,
    duration_band=TEXT,
    window_start=DATE,
    row_count=LONG,
    mean_rate=DOUBLE,
    low_rate=MONEY,
    high_rate=MONEY,
)
SHOP_SLOTS_SCHEMA = schema(
    property_code=TEXT,
    shop_date=DATE,
    slot=INT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    quote_count=LONG,
    first_rate_date=DATE,
    last_rate_date=DATE,
)


class RejectRateMonitor(StreamJob):
    """Maintains ``hours``: the timestamped feed's row and reject counts per hour of shop time.

    Rows without a parseable shop time are counted under a null hour.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = self._keyed_table(
            "hours", HOURLY_COUNTS_SCHEMA, ["hour_start"], "hour_start"
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        # Avoid date_trunc, which applies the session time zone and its DST shifts to NTZ timestamps.
        midnight = col("shop_time").cast(DATE).cast(TIMESTAMP)
        hour_start = midnight + make_dt_interval(hours=hour("shop_time"))
        counts = (
            validate_timestamped_feed(raw_df)
            .groupBy(hour_start.alias("hour_start"))
            .agg(
                count("*").alias("row_count"),
                count_if(is_valid()).alias("valid_rows"),
                *(
                    count_if(col("reason_code") == code).alias(code.lower())
                    for code in REASON_CODES
                ),
            )
        )
        return self._keep_current(counts, self.hours)


class MarketRateMonitor(StreamJob):
    """Maintains ``windows``: rate statistics per market and band over sliding ``window_days`` windows.

    Unlisted properties and those without a market are counted under a null market.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_days: int = 7,
        grain: Grain = "month",
    ):
        super().__init__(spark, folder, grain)
        self.window_days = window_days
        key = ["market_code", "duration_band", "window_start"]
        self.windows = self._keyed_table(
            "windows", MARKET_WINDOWS_SCHEMA, key, "window_start"
        )

    def writer(
        self, landing_df: DataFrame, property_list: DataFrame
    ) -> DataStreamWriter:
        """Build the stream writer. ``landing_df`` streams landing rows; ``property_list`` is static."""
        markets = get_current_properties(property_list).select(
            "property_code", "market_code"
        )
        window_starts = array(
            *(date_sub("rate_date", offset) for offset in range(self.window_days))
        )
        window_stats = (
            landing_df.join(markets, "property_code", "left")
            .withColumn("cents", to_cents(col("rate_usd")))
            .withColumn("window_start", explode(window_starts))
            .groupBy(*self.windows.key)
            .agg(
                count("*").alias("row_count"),
                (avg("cents") / 100).alias("mean_rate"),
                from_cents(F.min("cents")).alias("low_rate"),
                from_cents(F.max("cents")).alias("high_rate"),
            )
        )
        return self._keep_current(window_stats, self.windows)


class ShopSessionMonitor(StreamJob):
    """Tracks shopping sessions per property. A gap of more than ``gap_minutes`` ends a session.

    Quotes are aggregated into time slots of ``gap_minutes``, so a slot never spans two sessions.
    Slots are merged into sessions on read, so a late quote can extend or merge earlier sessions,
    and even the busiest property has only a few dozen rows per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        grain: Grain = "month",
    ):
        super().__init__(spark, folder, grain)
        self.gap_minutes = gap_minutes
        key = ["property_code", "shop_date", "slot"]
        self.slots = self._keyed_table("slots", SHOP_SLOTS_SCHEMA, key, "shop_date")

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        minute_of_day = hour("shop_time") * 60 + minute("shop_time")
        quotes_by_slot = quotes(raw_df).groupBy(
            "property_code",
            col("shop_time").cast(DATE).alias("shop_date"),
            (minute_of_day / self.gap_minutes).cast(INT).alias("slot"),
        )
        slot_stats = quotes_by_slot.agg(
            F.min("shop_time").alias("session_start"),
            F.max("shop_time").alias("session_end"),
            count("*").alias("quote_count"),
            F.min("rate_date").alias("first_rate_date"),
            F.max("rate_date").alias("last_rate_date"),
        )
        return self._keep_current(slot_stats, self.slots)

    def sessions(self) -> DataFrame:
        """Return all sessions so far, including those that are still open."""
        return merge_intervals(
            self.slots.read(),
            ["property_code"],
            "session_start",
            "session_end",
            make_dt_interval(mins=lit(self.gap_minutes)),
            F.sum("quote_count").alias("quote_count"),
            F.min("first_rate_date").alias("first_rate_date"),
            F.max("last_rate_date").alias("last_rate_date"),
        )
