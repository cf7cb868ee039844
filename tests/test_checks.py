"""Tests that each data quality check detects its violations and that failures block the build."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit

from ratewright.operators import checks
from ratewright.plans import models
from ratewright.plans.build import MODELS, ChecksFailedError, build_marts
from ratewright.plans.export import export_marts
from ratewright.quality.suite import CheckSuite, GapFillConsistency
from tests.support import (
    assert_same_rows,
    make_df,
    make_landing_df,
    make_property_list_df,
    collect_tuples,
)

VALID_OBSERVATIONS = [("A", "P1", 1, 100), ("A", "P1", 3, 110)]


@pytest.fixture
def properties(spark):
    return make_property_list_df(spark, ("P1", "Bay Inn", "M", 150))


def test_null_handling_per_check_type(spark):
    rows = [("a", 1), ("a", 0), (None, None), (None, None), ("", -1)]
    df = make_df(spark, "code string, price int", *rows)
    parent_df = make_df(spark, "code string", ("",), ("",), (None,))
    cases = [
        (checks.NotNull("code"), [(None, None)] * 2),
        (checks.Positive("price"), [("a", 0), ("", -1)]),
        (checks.Unique("code"), [("a", 2)]),
        (checks.UniqueCombination(["code", "price"]), [(None, None, 2)]),
        (checks.AcceptedValues("code", ["A", ""]), [("a", 2)]),
        (checks.Relationship("code", parent_df), [("a", 1), ("a", 0)]),
    ]
    for check, expected in cases:
        assert_same_rows(check.violations(df), expected)
    report = checks.count_violations(df, [check for check, _ in cases])
    assert_same_rows(
        report,
        [
            (check.name, check.column, len(violations), False)
            for check, violations in cases
        ],
    )


@pytest.mark.parametrize(
    "extra", [[], [("a", -1)], [(None, 64)] * 2, [("a", None)] * 2]
)
def test_unique_dense_key_detects_all_duplicates(spark, extra):
    keys = [*product(["a", None], range(-70, 130)), *extra]
    df = make_df(spark, "code string, day int", *keys)
    duplicates = [(*key, count) for key, count in Counter(keys).items() if count > 1]
    assert_same_rows(checks.UniqueDenseKey(["code", "day"]).violations(df), duplicates)


def test_gap_fill_flag_must_be_consistent_with_observation(spark):
    schema_ddl = "is_gap_filled boolean, observed_rate int, vendor_count int"
    invalid_rows = [(True, 5, 0), (True, None, 1), (False, None, 1)]
    valid_rows = [(True, None, 0), (False, 5, 1), (False, 5, 0), (None, None, 1)]
    df = make_df(spark, schema_ddl, *invalid_rows, *valid_rows)
    assert_same_rows(GapFillConsistency().violations(df), invalid_rows)


def test_every_fact_table_check_fails_on_invalid_data(spark, properties):
    landing_df = make_landing_df(spark, *VALID_OBSERVATIONS)
    # Deliberately invalid: unknown foreign keys, a zero rate, a flipped flag, duplicates and nulls.
    invalid_df = models.fct_daily_rates(
        make_landing_df(spark, ("A", "P9", 9, 0), band="9N")
    )
    invalid_df = invalid_df.withColumn("is_gap_filled", lit(True))
    all_null_df = invalid_df.withColumns(dict.fromkeys(invalid_df.columns, lit(None)))
    model_dfs = {
        "dim_date": models.dim_date(landing_df),
        "dim_property": models.dim_property(properties),
        "dim_duration_band": models.dim_duration_band(spark),
        "fct_daily_rates": invalid_df.union(invalid_df).union(all_null_df),
    }
    report = CheckSuite(model_dfs).report("fct_daily_rates").collect()
    assert [row.passed for row in report] == [False] * 11


def test_valid_build_passes_all_checks_and_registers_models(
    spark, warehouse, properties
):
    build = build_marts(
        warehouse, make_landing_df(spark, *VALID_OBSERVATIONS), properties
    )
    build.raise_on_failure()
    assert [row.passed for row in warehouse.check_history.read().collect()] == [
        True
    ] * 25
    assert [spark.table(name).count() for name in MODELS] == [2, 3, 3, 3, 1, 4]


def test_checks_scan_landing_once_and_fact_table_twice(
    spark, warehouse, properties, capsys
):
    warehouse.landing.upsert(make_landing_df(spark, *VALID_OBSERVATIONS))
    suite = build_marts(warehouse, properties=properties).suite
    # The other fact table scan, a duplicate key pre-check, runs before the report is planned.
    reports = {
        "rate_usd": suite.input_report(),
        "filled_rate": suite.report("fct_daily_rates"),
    }
    for column, report in reports.items():
        report.explain("formatted")
        plan = capsys.readouterr().out
        assert len(re.findall("Location: .*/period_slot=", plan)) == 1
        assert re.search(f"ReadSchema: .*{column}", plan) and "loaded_at" not in plan


def test_failed_staging_check_skips_downstream_models(
    spark, warehouse, properties, tmp_path
):
    build = build_marts(
        warehouse,
        make_landing_df(spark, *VALID_OBSERVATIONS, ("B", "P1", 2, -1)),
        properties,
    )
    assert sorted(collect_tuples(build.summary())) == [
        ("daily_rates_filled", "skipped", None),
        ("dim_date", "skipped", None),
        ("dim_duration_band", "passed", 4),
        ("dim_property", "passed", 1),
        ("fct_daily_rates", "skipped", None),
        ("staging", "failed", 3),
    ]
    violations_df = build.suite.violations("staging", "positive_value", "rate_usd")
    assert [row.vendor_code for row in violations_df.collect()] == ["B"]
    with pytest.raises(ChecksFailedError, match="staging.rate_usd positive_value: 1"):
        build.raise_on_failure()
    with pytest.raises(FileNotFoundError, match="has no dim_date, fct_daily_rates"):
        export_marts(warehouse, str(tmp_path / "exports"))
