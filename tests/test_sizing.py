"""Tests that task counts scale with row counts without affecting results."""

import gzip
import random
import re
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, input_file_name, lit

from ratewright import scratch, sizing
from ratewright.analytics.markets import market_daily_rates
from ratewright.learning.correction_risk import backtest_correction_risk
from ratewright.learning.forecast import backtest_forecast, outlook
from ratewright.learning.gap_fill import backtest_gap_fill
from ratewright.learning.seasonality import with_weekday_effect
from ratewright.plans import models
from ratewright.plans.build import build_marts
from ratewright.plans.full_run import run_all
from ratewright.plans.ingest import validate_and_deduplicate_rows, ingest
from ratewright.plans.refresh import backfill, find_drift, refresh_fact, repair_fact
from ratewright.quality.suite import CheckSuite
from ratewright.schemas import BANDS
from ratewright.scratch import stored
from ratewright.sinks.keyed import ConstraintError, KeyedTable
from ratewright.sinks.tables import AppendLog
from ratewright.sinks.warehouse import Warehouse
from ratewright.streaming.alerts import InactivityAlerts
from tests.support import (
    assert_same_rows,
    dying_in,
    make_df,
    make_landing_df,
    march_date,
    make_property_list_df,
    collect_tuples,
    write_files,
)

PROPERTY_CODES = [f"P{number}" for number in range(40)]
DAYS = range(1, 31)
ROW_COUNT = len(PROPERTY_CODES) * len(DAYS)


@pytest.fixture
def landing(spark):
    rng = random.Random(0)
    rates = (
        ("A", code, day, rng.randint(90, 110))
        for code in PROPERTY_CODES
        for day in DAYS
    )
    return make_landing_df(spark, *rates)


@pytest.fixture
def tasks(spark):
    return 2 * spark.sparkContext.defaultParallelism


def patch_rows_per_task(num_tasks):
    return patch.object(sizing, "ROWS_PER_TASK", ROW_COUNT // num_tasks + 1)


def get_min_scan_partitions(spark):
    return int(spark.conf.get("spark.sql.files.minPartitionNum", None) or 0)


@contextmanager
def stored_steps():
    """Record the minimum scan partition count of each step materialised in the block, by label."""
    scan_partitions, store_in = {}, scratch.store_in

    def store_in_spy(folder, df):
        label = folder.path.rpartition("/")[2].rpartition("-")[0]
        scan_partitions[label] = get_min_scan_partitions(df.sparkSession)
        return store_in(folder, df)

    with patch.object(scratch, "store_in", store_in_spy):
        yield scan_partitions


@contextmanager
def appends(capsys):
    """Record whether the plan of each append in the block contains a shuffle."""
    shuffle_flags, append = [], AppendLog.append

    def append_spy(table, df, entry_id):
        df.explain()
        shuffle_flags.append("Exchange" in capsys.readouterr().out)
        append(table, df, entry_id)

    with patch.object(AppendLog, "append", append_spy):
        yield shuffle_flags


def assert_task_sizing(build_df, num_tasks, capsys, *partition_keys):
    expected = collect_tuples(build_df())
    with patch_rows_per_task(num_tasks):
        result_df = build_df()
    result_df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    for key in partition_keys:
        assert f"hashpartitioning({key}, {num_tasks}), REPARTITION_BY_NUM" in plan
    assert expected
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("model", [backtest_gap_fill, backtest_forecast, outlook])
def test_models_scale_tasks_with_row_count(landing, tasks, capsys, model):
    assert_task_sizing(lambda: model(landing), tasks, capsys, "property_code")


def test_drift_join_scales_tasks(spark, landing, tasks, capsys):
    stale_fact_df = models.fct_daily_rates(landing.filter("day(rate_date) < 29"))
    with stored(spark, stale_fact_df, "fact") as fact_df:
        series_key = "property_code, duration_band"
        join_key = "property_code, duration_band, date_key"
        assert_task_sizing(
            lambda: find_drift(fact_df, landing), tasks, capsys, series_key, join_key
        )


def test_market_medians_scale_tasks(spark, landing, tasks, capsys):
    properties_df = make_property_list_df(
        spark, *((code, "Inn", code[-1], 10) for code in PROPERTY_CODES)
    )
    key = "market_code, duration_band, rate_date"
    assert_task_sizing(
        lambda: market_daily_rates(landing, properties_df),
        tasks,
        capsys,
        key,
        f"{key}, _value",
    )


def test_materialised_step_scales_shuffle_partitions_and_restores_conf(spark, tasks):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    counts_df = session.range(ROW_COUNT).groupBy(F.hash("id").alias("key")).count()
    with patch_rows_per_task(tasks), stored(
        session, counts_df, "groups", ROW_COUNT
    ) as stored_df:
        assert len(stored_df.inputFiles()) == tasks
        assert session.conf.get("spark.sql.shuffle.partitions") == "1"


def test_large_landing_partition_is_merged_in_multiple_tasks(warehouse, landing, tasks):
    updates_df = landing.filter("day(rate_date) > 9").withColumn("rate_usd", lit(1))
    with patch_rows_per_task(tasks), patch(
        "ratewright.sinks.keyed._LEAST_TASK_ROWS", ROW_COUNT // 3
    ):
        warehouse.landing.replace(landing)
        assert len(warehouse.landing.read().inputFiles()) == min(tasks, 4)
        warehouse.landing.upsert(updates_df, presumed_unique=True)
    assert_same_rows(
        warehouse.landing.read(),
        landing.filter("day(rate_date) <= 9").union(updates_df),
    )


def test_upsert_rejects_duplicate_keys_even_when_presumed_unique(spark, warehouse):
    valid_df = make_landing_df(spark, ("A", "P1", 1, 50))
    warehouse.landing.replace(valid_df)
    with pytest.raises(ConstraintError, match="repeated keys: 1"):
        warehouse.landing.upsert(valid_df.union(valid_df), presumed_unique=True)
    assert warehouse.landing.version() == 1
    assert_same_rows(warehouse.landing.read(), valid_df)


def test_ingest_scales_tasks_with_delivery_size(warehouse, tmp_path, tasks):
    lines = [
        f"{code},2024-03-{day:02},1N,100.00" for code in PROPERTY_CODES for day in DAYS
    ]
    header = "property_code,rate_date,duration_band,rate_usd"
    delivery = write_files(tmp_path / "in", {"feed_base.csv": [header, *lines]})
    conf_patch = patch.object(sizing, "changed_settings", wraps=sizing.changed_settings)
    with patch_rows_per_task(tasks), conf_patch as conf_spy, patch.object(
        sizing, "partitioned"
    ) as repartition_mock:
        ingest(warehouse, delivery)
    dedup_conf, merge_conf = (call.args[1] for call in conf_spy.call_args_list)
    assert int(dedup_conf["spark.sql.shuffle.partitions"]) >= tasks
    assert int(merge_conf["spark.sql.files.minPartitionNum"]) == tasks
    assert not repartition_mock.called
    assert warehouse.landing.read().count() == ROW_COUNT


def test_fact_build_and_refresh_scale_tasks(landing, tasks, capsys):
    series_key = "property_code, duration_band"
    assert_task_sizing(
        lambda: models.fct_daily_rates(landing), tasks, capsys, series_key
    )
    assert_task_sizing(
        lambda: models.fct_daily_rates(landing, march_date(16)),
        tasks,
        capsys,
        series_key,
    )


def test_repair_scales_tasks_and_matches_full_rebuild(warehouse, landing, tasks):
    late_df = landing.filter("day(rate_date) % 4 != 1")
    warehouse.landing.replace(landing)
    refresh_fact(warehouse, landing.filter("day(rate_date) % 4 = 1"))
    sizing_patch = patch("ratewright.scratch.sized_tasks", wraps=sizing.sized_tasks)
    with patch_rows_per_task(tasks), sizing_patch as sizing_spy:
        repair_fact(warehouse, late_df)
    assert sizing_spy.call_args.args[1] >= ROW_COUNT
    assert_same_rows(warehouse.fact.read(), models.fct_daily_rates(landing))


def test_correction_risk_backtest_scales_tasks(landing, tasks):
    base_df = landing.withColumn("line_no", lit(1))
    corrections_df = base_df.filter("day(rate_date) = 20")
    expected = collect_tuples(backtest_correction_risk(base_df, corrections_df))
    with patch_rows_per_task(tasks), stored_steps() as scan_partitions:
        result_df = backtest_correction_risk(base_df, corrections_df)
    assert scan_partitions["correction-cases"] >= tasks
    assert len(expected) == 21 * len(PROPERTY_CODES)
    assert_same_rows(result_df, expected)


def test_weekday_effect_window_reuses_blend_sort_order(landing, capsys):
    with_weekday_effect(
        models.blend_rates_in_cents(landing, models.PROPERTY_PARTITION_KEYS)
    ).explain()
    assert capsys.readouterr().out.count("Sort [") == 2


def test_outlook_aggregates_recent_days_but_keeps_older_weekday_effects(spark, capsys):
    fridays = [("A", "P1", day, 200) for day in (1, 8, 15)]
    other_days = [("A", "P1", day, 100) for day in range(1, 50) if day % 7 != 1]
    forecast_df = outlook(make_landing_df(spark, *fridays, *other_days))
    forecast_df.explain()
    assert re.search(r"Filter \(recency#\d+ <= 14\)", capsys.readouterr().out)
    rates = {row.rate_date: row.forecast_rate for row in forecast_df.collect()}
    assert rates[march_date(50)] == pytest.approx(100 * 2 ** (6 / 7))


def test_bands_are_shuffled_together_and_deduplicated_separately(spark, capsys):
    input_df = make_df(
        spark,
        "source_file string, line_no long, duration_band string, rate_usd long",
        *(
            ("a", 1, "1N", 10),
            ("a", 2, "7+N", 20),
            ("a", 3, "7+N", 30),
            ("a", 4, "7+N", 0),
        ),
        *(
            ("b", 1, "1N", 40),
            ("b", 2, "7+N", -1),
            ("b", 3, None, 50),
            ("b", 4, "2-3N", 60),
        ),
    ).selectExpr("*", "'A' vendor_code", "'P1' property_code", "'2024-03-01' rate_date")
    deduplicated_df = validate_and_deduplicate_rows(input_df, col("source_file"))
    deduplicated_df.explain()
    shuffles = re.findall("Exchange hashpartitioning.*", capsys.readouterr().out)
    assert shuffles and not any("duration_band" in shuffle for shuffle in shuffles)
    assert_same_rows(
        deduplicated_df.select(
            "source_file", "line_no", "duration_band", "rate_usd", "copies", "lands"
        ),
        [
            ("a", 1, "1N", 10, 1, False),
            ("a", 3, "7+N", 30, 2, True),
            ("a", 4, "7+N", 0, 1, False),
            ("b", 1, "1N", 40, 1, True),
            ("b", 2, "7+N", -1, 1, False),
            ("b", 3, None, 50, 1, False),
            ("b", 4, "2-3N", 60, 1, True),
        ],
    )


def test_landing_write_colocates_all_bands_of_a_property(warehouse, landing):
    rates_df = landing.withColumn("duration_band", explode(lit(list(BANDS))))
    with patch_rows_per_task(1), patch(
        "ratewright.sinks.keyed._LEAST_TASK_ROWS", ROW_COUNT
    ):
        warehouse.landing.replace(rates_df)
    written_df = warehouse.landing.read()
    assert len(written_df.inputFiles()) > 1
    assert written_df.select(
        "property_code", input_file_name()
    ).distinct().count() == len(PROPERTY_CODES)
    assert_same_rows(written_df, rates_df)


def test_refresh_scales_scan_tasks_for_long_history(warehouse, landing, tasks):
    refresh_fact(warehouse, landing.filter("day(rate_date) < 29"))
    with patch_rows_per_task(8 * tasks), stored_steps() as scan_partitions:
        refresh_fact(warehouse, landing)
    assert scan_partitions["window"] == tasks
    assert_same_rows(warehouse.fact.read(), models.fct_daily_rates(landing))


@pytest.fixture
def delivery(tmp_path):
    """Write a property list and a feed with three rows per key, at rates 90, 100 and 0."""
    keys = [
        f"{code},2024-03-{day:02},1N" for code in PROPERTY_CODES for day in DAYS[:10]
    ]
    files = {
        "feed_base.csv": [
            "property_code,rate_date,duration_band,rate_usd",
            *(f"{key},{rate}" for rate in (90, 100, 0) for key in keys),
        ],
        "property_list.csv": [
            "property_code,property_name,market_code,market_name,rooms",
            *(f"{code},Inn,M,Market,10" for code in PROPERTY_CODES),
        ],
    }
    return write_files(tmp_path / "delivery", files)


def test_full_run_scales_parsing_tasks(warehouse, delivery, tmp_path, tasks):
    with patch_rows_per_task(tasks), stored_steps() as scan_partitions:
        run_all(warehouse, delivery, str(tmp_path / "exports"))
    assert scan_partitions["digest"] >= tasks
    assert collect_tuples(warehouse.fact.read().groupBy("filled_rate").count()) == [
        (100, ROW_COUNT // 3)
    ]


def test_compressed_delivery_scales_tasks_with_row_count(warehouse, tmp_path, tasks):
    rng = random.Random(0)
    lines = [
        f"P{rng.getrandbits(32):x},2024-03-01,1N,{rng.randint(1, 999)}"
        for _ in range(ROW_COUNT)
    ]
    text = "\n".join(["property_code,rate_date,duration_band,rate_usd", *lines])
    (folder := tmp_path / "in/feed_base.csv").mkdir(parents=True)
    (folder / "part-0.csv.gz").write_bytes(gzip.compress(text.encode()))
    with patch_rows_per_task(tasks), stored_steps() as scan_partitions:
        ingest(warehouse, str(folder.parent))
    assert scan_partitions["digest"] == tasks
    assert warehouse.landing.read().count() == ROW_COUNT


def test_parallel_parsing_quarantines_all_rejected_rows(warehouse, delivery, tasks):
    with patch_rows_per_task(tasks), stored_steps() as scan_partitions:
        ingest(warehouse, delivery)
    assert scan_partitions["digest"] >= tasks
    records = [
        (f"DOGWOOD|{code}|{march_date(day)}|1N|0.00",)
        for code in PROPERTY_CODES
        for day in DAYS[:10]
    ]
    assert_same_rows(warehouse.quarantine.read().select("raw_record"), records)


def test_rejected_rows_are_repartitioned_only_if_they_fit_one_task(
    warehouse, delivery, capsys
):
    with appends(capsys) as shuffle_flags:
        for rows_per_task in (ROW_COUNT // 3, ROW_COUNT // 3 - 1):
            with patch.object(sizing, "ROWS_PER_TASK", rows_per_task):
                ingest(warehouse, delivery)
    assert shuffle_flags == [True, False]
    records = [
        (f"DOGWOOD|{code}|{march_date(day)}|1N|0.00",)
        for code in PROPERTY_CODES
        for day in DAYS[:10]
    ]
    assert_same_rows(warehouse.quarantine.read().select("raw_record"), 2 * records)


def test_restarted_ingest_scales_tasks_and_writes_no_duplicates(
    spark, warehouse, delivery, tasks
):
    with patch_rows_per_task(tasks):
        with dying_in(KeyedTable, "_write"):
            ingest(warehouse, delivery, run_id="night-1")
        assert not get_min_scan_partitions(spark)
        with stored_steps() as scan_partitions:
            ingest(warehouse, delivery, run_id="night-1")
    assert scan_partitions["digest"] >= tasks
    assert (
        warehouse.landing.read().count()
        == warehouse.quarantine.read().count()
        == ROW_COUNT // 3
    )


def test_duplicates_across_scan_tasks_count_as_superseded(
    spark, delivery, tmp_path, tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    warehouse = Warehouse.at(session, str(tmp_path / "warehouse"))
    with patch_rows_per_task(tasks), stored_steps() as scan_partitions:
        stats_df = ingest(warehouse, delivery)
    assert scan_partitions["digest"] >= tasks
    assert collect_tuples(stats_df) == [
        (
            "feed_base",
            "DOGWOOD",
            ROW_COUNT,
            ROW_COUNT // 3,
            ROW_COUNT // 3,
            ROW_COUNT // 3,
        )
    ]
    assert collect_tuples(warehouse.landing.read().select("rate_usd").distinct()) == [
        (100,)
    ]


def test_inactivity_alerts_scale_tasks_for_large_batch(spark, landing, tmp_path, tasks):
    loaded_at = expr(
        "make_timestamp_ntz(2024, 3, if(day(rate_date) < 9, 1, 20), 5, 0, 0)"
    )
    landing.withColumn("loaded_at", loaded_at).write.parquet(
        folder := str(tmp_path / "landed")
    )
    job = InactivityAlerts(spark, str(tmp_path / "job"))
    stream = spark.readStream.schema(landing.schema).parquet(folder)
    with patch_rows_per_task(tasks), stored_steps() as scan_partitions:
        job.start(stream, availableNow=True).awaitTermination()
    assert scan_partitions["pauses"] == tasks
    assert_same_rows(
        job.alerts(),
        [("A", code, march_date(1), march_date(20), 19) for code in PROPERTY_CODES],
    )


def test_backfill_scales_tasks_and_matches_full_rebuild(
    spark, warehouse, landing, tasks
):
    warehouse.landing.replace(landing)
    refresh_fact(warehouse)
    with patch_rows_per_task(tasks), stored_steps() as scan_partitions:
        changes_df = backfill(warehouse, make_landing_df(spark, ("A", "P1", 16, 500)))
    assert scan_partitions["fact-changes"] == tasks
    assert collect_tuples(changes_df.select("date_key", "filled_rate")) == [
        (20240316, 500)
    ]
    assert_same_rows(
        warehouse.fact.read(), models.fct_daily_rates(warehouse.landing.read())
    )


def test_fact_quality_checks_scale_tasks(spark, warehouse, landing, tasks):
    scan_partitions, report = {}, CheckSuite.report

    def report_spy(suite, model):
        scan_partitions[model] = get_min_scan_partitions(spark)
        return report(suite, model)

    properties_df = make_property_list_df(
        spark, *((code, "Inn", "M", 10) for code in PROPERTY_CODES[1:])
    )
    with patch_rows_per_task(tasks), patch.object(CheckSuite, "report", report_spy):
        build_result = build_marts(warehouse, landing, properties_df)
    assert scan_partitions["fct_daily_rates"] == tasks
    assert (
        build_result.describe_failures()
        == f"fct_daily_rates.property_code relationships: {len(DAYS)}"
    )
