"""Price history from repeated quotes for the same stay, which the landing table overwrites."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from ratewright.operators.runs import find_value_runs, find_value_runs_chunked
from ratewright.schemas import CELL_KEY, DATE
from ratewright.scratch import materialize

# Cells with more quotes than this are treated as hot keys and processed in daily chunks. Each
# chunk has at most 86,400 distinct shop times.
MAX_QUOTES_PER_WINDOW = 100_000


def quote_history(
    quotes_df: DataFrame, max_together: int = MAX_QUOTES_PER_WINDOW
) -> DataFrame:
    """Return each cell's price versions with ``valid_from`` and ``valid_to`` shop times.

    Quotes with the same shop time are deduplicated by keeping the highest line number. Reverting
    to an earlier price starts a new version.
    """
    quotes_df = materialize(quotes_df, "quotes")
    cell_counts_df = quotes_df.groupBy(*CELL_KEY).count()
    hot_cells_df = materialize(
        cell_counts_df.filter(col("count") > max_together), "hot-cells"
    )

    regular_quotes_df = quotes_df.join(
        hot_cells_df, list(CELL_KEY), "left_anti"
    ).repartition(*CELL_KEY)
    versions_df = find_value_runs(
        _deduplicate_by_shop_time(regular_quotes_df), CELL_KEY, "shop_time", "rate_usd"
    )
    if not hot_cells_df.isEmpty():
        hot_quotes_df = _deduplicate_by_shop_time(
            quotes_df.join(hot_cells_df, list(CELL_KEY), "left_semi")
        )
        shop_date = col("shop_time").cast(DATE)
        versions_df = versions_df.union(
            find_value_runs_chunked(
                hot_quotes_df, CELL_KEY, "shop_time", "rate_usd", shop_date
            )
        )
    return versions_df.select(
        *CELL_KEY,
        col("run_no").alias("version_no"),
        "rate_usd",
        col("starts").alias("valid_from"),
        col("ends").alias("valid_to"),
        col("run_rows").alias("quote_count"),
    )


def lead_time_rates(
    quotes_df: DataFrame, lead_days: Sequence[int] = (0, 3, 7)
) -> DataFrame:
    """Return each cell's latest price quoted at least N days before the stay.

    There is one row per N in ``lead_days``; the price is null if no quote is early enough.
    """
    days_ahead = datediff("rate_date", col("shop_time").cast(DATE))

    def get_latest_quote(min_lead_days: int) -> Column:
        quote = F.max(
            when(
                days_ahead >= min_lead_days, struct("shop_time", "line_no", "rate_usd")
            )
        )
        return struct(
            lit(min_lead_days).alias("lead_days"),
            quote["rate_usd"].alias("rate_usd"),
            quote["shop_time"].alias("shop_time"),
        )

    cells_df = quotes_df.groupBy(*CELL_KEY).agg(
        array(*map(get_latest_quote, lead_days)).alias("leads")
    )
    return cells_df.select(*CELL_KEY, inline("leads"))


def _deduplicate_by_shop_time(quotes_df: DataFrame) -> DataFrame:
    return quotes_df.groupBy(*CELL_KEY, "shop_time").agg(
        max_by("rate_usd", "line_no").alias("rate_usd")
    )
