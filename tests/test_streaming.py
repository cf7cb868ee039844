"""Tests for streaming jobs. Each run restarts the job and replays the previous micro-batch."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from ratewright.plans import models
from ratewright.schemas import LANDING_SCHEMA
from ratewright.sources.feeds import (
    BASE_FEED,
    CENTS_FEED,
    CORRECTIONS_FEED,
    ISO_FEED,
    US_FEED,
)
from ratewright.streaming.alerts import PriceAlerts, InactivityAlerts
from ratewright.streaming.loading import FactRefresh, FeedIngest
from ratewright.streaming.monitors import (
    MarketRateMonitor,
    RejectRateMonitor,
    ShopSessionMonitor,
)
from ratewright.streaming.quotes import QuoteDeduplicator, VendorRateMatcher
from tests.awkward_tables import write_parquet
from tests.support import (
    assert_same_rows,
    march_date,
    make_property_list_df,
    collect_tuples,
)


class StreamSource:
    """A Parquet file streaming source that tests can append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def send(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        write_parquet(self.folder / f"{file_index}.parquet", self.schema, rows)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def shops(spark, tmp_path):
    return StreamSource(spark, tmp_path / "shops", ISO_FEED.schema)


@pytest.fixture
def loads(spark, tmp_path):
    return StreamSource(spark, tmp_path / "loads", LANDING_SCHEMA)


def run_with_batch_replay(job, *inputs):
    """Process all available input, as if the last run crashed just before committing its batch."""
    commits = list(Path(job.folder).glob("checkpoint/commits/[0-9]"))
    for file in Path(job.folder).glob(f"checkpoint/commits/*{len(commits) - 1}*"):
        file.unlink()
    query = job.start(*inputs, partitions=2)
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def make_rate_shop_row(line_no, time, rate, day="2024-03-12"):
    return line_no, "P1", day, "1N", str(rate), time and f"2024-03-10T{time}"


def at(time):
    return dt.datetime.fromisoformat(f"2024-03-10T{time}")


def load(code, day, rate=100, vendor="A", loaded_on=None):
    loaded_at = dt.datetime.combine(march_date(loaded_on or day), dt.time(5))
    return vendor, code, march_date(day), "1N", Decimal(rate), loaded_at


def test_late_base_row_does_not_overwrite_correction(warehouse, folder, tmp_path):
    base, corrections = (
        StreamSource(warehouse.spark, tmp_path / n, BASE_FEED.schema) for n in "bc"
    )
    streams = {BASE_FEED: base.stream, CORRECTIONS_FEED: corrections.stream}
    corrections.send(
        (1, "P1", "2024-03-01", "1N", "90"), (2, "P1", "2024-03-01", "1N", "0")
    )
    run_with_batch_replay(FeedIngest(warehouse, folder), streams)
    base.send((7, "P1", "2024-03-01", "1N", "80"), (8, "P2", "2024-03-01", "1N", "70"))
    run_with_batch_replay(FeedIngest(warehouse, folder), streams)
    landing_df = warehouse.landing.read(audit=True).select(
        "rate_usd", "source_file", "line_no"
    )
    assert sorted(collect_tuples(landing_df)) == [
        (70, "feed_base", 8),
        (90, "feed_corrections", 1),
    ]
    assert warehouse.quarantine.read().count() == 1


def test_fact_matches_full_rebuild_after_every_batch(warehouse, folder, loads):
    initial_rows = [load("P1", 1), load("P1", 4, 110), load("P2", 2), load("P3", 3)]
    late_rows = [
        load("P1", 1, 90, "B", 6),
        load("P1", 4, 95, loaded_on=6),
        load("P2", -5, loaded_on=6),
    ]
    for batch in (initial_rows, [*late_rows, load("P4", 35)]):
        loads.send(*batch)
        run_with_batch_replay(FactRefresh(warehouse, folder), loads.stream)
        assert_same_rows(
            warehouse.fact.read(), models.fct_daily_rates(warehouse.landing.read())
        )
    assert set(late_rows) < set(collect_tuples(warehouse.landing.read()))


def test_quotes_are_deduplicated_regardless_of_formatting(spark, folder, shops):
    job = QuoteDeduplicator(spark, folder)
    shops.send(
        make_rate_shop_row(1, "09:00:00", "100"),
        make_rate_shop_row(2, "09:00:00", "100.00"),
    )
    run_with_batch_replay(job, shops.stream)
    shops.send(
        make_rate_shop_row(3, "09:00:00", "1e2", "2024-3-12"),
        make_rate_shop_row(4, "09:00:00", "101"),
    )
    run_with_batch_replay(job, shops.stream)
    assert sorted(row.rate_usd for row in job.quotes.read().collect()) == [100, 101]


def test_late_rows_are_counted_in_their_event_time_hour(spark, folder, shops):
    job = RejectRateMonitor(spark, folder)
    shops.send(
        make_rate_shop_row(1, "02:00:00", 100),
        make_rate_shop_row(2, "03:00:00", 100),
        make_rate_shop_row(3, None, 100),
    )
    run_with_batch_replay(job, shops.stream)
    shops.send(
        make_rate_shop_row(4, "02:59:59", 0),
        make_rate_shop_row(5, None, 100, day="soon"),
    )
    run_with_batch_replay(job, shops.stream)
    hourly_counts = [(at("02:00"), 2, 1, 0, 0, 0, 1), (at("03:00"), 1, 1, 0, 0, 0, 0)]
    assert_same_rows(job.hours.read(), [*hourly_counts, (None, 2, 1, 0, 1, 0, 0)])


def test_late_quote_merges_two_sessions(spark, folder, shops):
    job = ShopSessionMonitor(spark, folder)
    shops.send(
        make_rate_shop_row(1, "09:00:00", 1),
        make_rate_shop_row(2, "10:00:00", 1),
        make_rate_shop_row(3, "10:30:01", 1),
    )
    run_with_batch_replay(job, shops.stream)
    assert job.sessions().count() == 3
    shops.send(make_rate_shop_row(4, "09:30:00", 1, day="2024-03-20"))
    run_with_batch_replay(job, shops.stream)
    assert sorted(collect_tuples(job.sessions())) == [
        ("P1", at("09:00:00"), at("10:00:00"), 3, march_date(12), march_date(20)),
        ("P1", at("10:30:01"), at("10:30:01"), 1, march_date(12), march_date(12)),
    ]


@pytest.mark.parametrize("max_ordered_together", [2, 100])
def test_price_alerts_compare_across_batches(
    spark, folder, shops, max_ordered_together
):
    job = PriceAlerts(spark, folder, max_ordered_together=max_ordered_together)
    rates = [100, 120, 0, "144.01", 100, 80, 60, 60]
    rows = [
        make_rate_shop_row(line_no, None, rate) for line_no, rate in enumerate(rates)
    ]
    for batch in (rows[:4], rows[4:]):
        shops.send(*batch)
        run_with_batch_replay(job, shops.stream)
    alerts = sorted(
        collect_tuples(job.alerts.read().select("line_no", "previous_rate"))
    )
    assert alerts == [(3, 120), (4, Decimal("144.01")), (6, 80)]


def test_inactivity_alert_stays_open_until_data_resumes(spark, folder, loads):
    job = InactivityAlerts(spark, folder)
    steps = [
        ([load("P1", 1), load("P2", 8)], []),
        ([load("P2", 9)], [("A", "P1", march_date(1), None, 8)]),
        ([load("P1", 12)], [("A", "P1", march_date(1), march_date(12), 11)]),
    ]
    for batch, expected_alerts in steps:
        loads.send(*batch)
        run_with_batch_replay(job, loads.stream)
        assert collect_tuples(job.alerts()) == expected_alerts
    files_before = job.silences.read().inputFiles()
    loads.send(load("P1", 13), load("P2", 13))
    run_with_batch_replay(job, loads.stream)
    assert job.silences.read().inputFiles() == files_before


@pytest.mark.parametrize("pairs_per_task", [1, 100])
def test_each_pair_of_vendor_rows_is_matched_once(
    spark, folder, tmp_path, pairs_per_task
):
    us, cents = (
        StreamSource(spark, tmp_path / feed.name, feed.schema)
        for feed in (US_FEED, CENTS_FEED)
    )
    job = VendorRateMatcher(spark, folder, pairs_per_task)
    for batch in ((1, 2, 3), (4, 5, 6)):
        us.send(*((n, "P1", "3/1/2024", "1", f"{n}0", "USD") for n in batch))
        cents.send(*((n, "P1", "2024-03-01", "1N", f"{n}00") for n in batch))
        run_with_batch_replay(job, us.stream, cents.stream)
    pairs_df = job.matches.read().select("us_line_no", "cents_line_no", "rate_gap")
    assert sorted(collect_tuples(pairs_df)) == [
        (a, b, 10 * a - b) for a in range(1, 7) for b in range(1, 7)
    ]


def test_rate_is_included_in_every_sliding_window_covering_its_date(
    spark, folder, loads
):
    job = MarketRateMonitor(spark, folder, window_days=2)
    properties_df = make_property_list_df(
        spark, ("P1", "Bay Inn", "OLD", 1), ("P1", "Bay Inn", "M", 1)
    )
    for batch in (
        [load("P1", 2, 100)],
        [load("P1", 1, 50, loaded_on=30), load("P404", 1, 10)],
    ):
        loads.send(*batch)
        run_with_batch_replay(job, loads.stream, properties_df)
    expected = [
        ("M", march_date(0), 50.0),
        ("M", march_date(1), 75.0),
        ("M", march_date(2), 100.0),
    ]
    expected += [(None, march_date(0), 10.0), (None, march_date(1), 10.0)]
    windows_df = job.windows.read().select("market_code", "window_start", "mean_rate")
    assert_same_rows(windows_df, expected)
