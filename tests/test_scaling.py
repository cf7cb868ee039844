"""Tests for cluster scalability: shuffle counts, scan pruning and shared scratch storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, when, xxhash64

from ratewright import scratch
from ratewright.analytics import queries as analytics
from ratewright.operators.frames import join_aggregate
from ratewright.operators.ranking import rank_by_range_partition
from ratewright.plans import queries as plans
from ratewright.quality import queries as quality
from ratewright.session import changed_settings, run_concurrently

# Expected number of hash-partitioning shuffles per query with automatic broadcast joins disabled.
EXPECTED_SHUFFLES = {
    plans.validate_reasons: 0,
    plans.validate_accepted: 1,
    plans.daily_rates_filled: 1,
    plans.dense_grid: 1,
    plans.staleness: 1,
    quality.check_not_null: 0,
    analytics.gap_runs: 1,
    analytics.outlier_rates: 1,
    analytics.rolling_rates: 1,
    analytics.stay_length_rates: 1,
    analytics.weekend_premium: 1,
    analytics.lead_time_rates: 1,
    analytics.top_rate_movers: 2,
    analytics.vendor_leave_one_out: 2,
    analytics.market_daily_rates: 4,
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(spark, small, capsys):
    def explain(query):
        with changed_settings(spark, NO_BROADCAST_CONF):
            query(spark, small).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_plans_avoid_python_udfs_and_extra_shuffles(plan_of, query):
    plan = plan_of(query)
    assert plan.count("Arguments: hashpartitioning") == EXPECTED_SHUFFLES[query]
    assert not re.search("Cartesian|Broadcast|Python", plan)


def test_refresh_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(plans.lookback_slice)
    assert "GreaterThanOrEqual(rate_date" in plan
    assert "loaded_at" not in plan


def test_late_corrections_semi_join_history_before_single_shuffle(plan_of):
    plan = plan_of(plans.late_corrections)
    assert plan.count("BroadcastHashJoin LeftSemi") == 2
    assert plan.count("Arguments: hashpartitioning") == 1


def test_validity_filter_parses_each_field_once(plan_of):
    assert plan_of(plans.dedupe_keep_last).count(" as date)") == 1


def test_join_aggregate_splits_skewed_key(spark, capsys):
    def uses_skew_join(joined_df):
        joined_df.collect()
        joined_df.explain()
        return "skew=true" in capsys.readouterr().out

    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(30_000, numPartitions=4).select(
        skewed_key.alias("key"), xxhash64("id")
    )
    counts_df = df.groupBy("key").count()
    with changed_settings(spark, SKEW_JOIN_CONF):
        assert uses_skew_join(join_aggregate(df, counts_df, ["key"]))
        assert not uses_skew_join(df.join(counts_df, "key"))


def test_tied_rows_are_ranked_across_multiple_tasks(spark, capsys):
    skewed_value = (
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1).alias("value")
    )
    df = spark.range(30_000, numPartitions=4).select(
        (col("id") >= 0).alias("key"), skewed_value, xxhash64("id").alias("payload")
    )
    with changed_settings(spark, SKEW_JOIN_CONF):
        ranked_df = rank_by_range_partition(
            df, ["key"], "value", floor(col("value") / 100)
        )
        assert {row.rank for row in ranked_df.collect() if row.value < 2} == {1, 10_001}
        ranked_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_exit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    (tmp_path / "other.txt").touch()
    with scratch.stored(spark, spark.range(3), "numbers") as numbers_df:
        assert numbers_df.count() == 3
        assert any(tmp_path.rglob("*.parquet"))
    assert [file.name for file in tmp_path.rglob("*") if file.is_file()] == [
        "other.txt"
    ]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.shared_root(session) == "hdfs:///shared"


def test_run_concurrently_raises_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
