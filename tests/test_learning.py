"""Tests for fitted models: exact models against brute force, the rest by held-out accuracy."""

import datetime as dt
import math
from statistics import fmean, median, median_low

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, xxhash64

from ratewright.learning import (
    anomalies,
    consensus,
    evaluation,
    forecast,
    gap_fill,
    queries,
)
from ratewright.learning.correction_risk import backtest_correction_risk
from ratewright.learning.listing_rates import backtest_listing_rates
from ratewright.plans.validation import filter_valid_rows
from ratewright.schemas import CELL_KEY, LANDING_KEY, MONEY
from ratewright.sources.feeds import BASE_FEED, CORRECTIONS_FEED, read_normalised
from ratewright.sources.tables import read_landing, read_property_list
from tests import plain
from tests.support import (
    assert_same_rows,
    make_df,
    make_landing_df,
    make_property_list_df,
    collect_tuples,
    read_stored_rows,
)


def scale_rates(landing_df, condition, factor):
    rate = col("rate_usd")
    return landing_df.withColumn(
        "rate_usd", when(condition, rate * factor).otherwise(rate).cast(MONEY)
    )


def median_absolute_error(rows, prediction_col):
    labelled_rows = (row for row in rows if row.actual_rate is not None)
    return median(
        abs(float(row[prediction_col]) - float(row.actual_rate))
        for row in labelled_rows
    )


def get_latest_date(points_by_series):
    return max(
        (points[-1][0] for points in points_by_series.values()),
        default=dt.date(2024, 1, 1),
    )


def assert_rows_with_finite_predictions(result_df, expected):
    """Assert that the last column is a finite prediction and the other columns match `expected`."""
    rows = collect_tuples(result_df)
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(math.isfinite(row[-1]) for row in rows)


def test_rate_trends_match_least_squares_fit(spark, tables):
    expected = []
    for series_key, points in plain.compute_blended_series(tables).items():
        log_rates = {day: math.log(rate) for day, rate in points if rate > 0}
        features = [
            (1, (day - max(log_rates)).days / 7, day.weekday() >= 5)
            for day in log_rates
        ]
        if 3 <= sum(is_weekend for *_, is_weekend in features) <= len(features) - 3:
            coefficients, *_ = np.linalg.lstsq(
                np.array(features), list(log_rates.values()), rcond=None
            )
            expected.append(
                (*series_key, len(features), *np.exp(coefficients).tolist())
            )
    assert_same_rows(queries.rate_trends(spark, tables), expected)


def compute_reference_consensus(tables, iterations):
    log_rates_by_cell = {
        cell: log_rates
        for cell, vendor_rates in plain.read_vendor_rates_by_cell(tables).items()
        if (
            log_rates := {
                vendor: math.log(rate) for vendor, rate in vendor_rates if rate > 0
            }
        )
    }
    weights = {
        vendor: 1.0 for log_rates in log_rates_by_cell.values() for vendor in log_rates
    }

    def weighted_mean(log_rates):
        return fmean(log_rates.values(), [weights[vendor] for vendor in log_rates])

    for _ in range(iterations):
        multi_vendor = (
            log_rates for log_rates in log_rates_by_cell.values() if len(log_rates) > 1
        )
        errors = plain.grouped(
            (v, abs(log_rates[v] - weighted_mean(log_rates)))
            for log_rates in multi_vendor
            for v in log_rates
        )
        weights |= {
            vendor: 1 / (0.01 + fmean(vendor_errors))
            for vendor, vendor_errors in errors.items()
        }
    return [
        (
            *cell,
            math.exp(weighted_mean(log_rates)),
            sum(map(weights.get, log_rates)),
            len(log_rates),
        )
        for cell, log_rates in log_rates_by_cell.items()
    ]


def test_consensus_matches_reference(spark, tables):
    assert_same_rows(
        queries.vendor_consensus(spark, tables), compute_reference_consensus(tables, 10)
    )


def test_consensus_matches_reference_above_max_vendor_columns(spark, awkward):
    result_df = consensus.vendor_consensus(
        read_landing(spark, awkward), 3, max_vendor_columns=2
    )
    assert_same_rows(result_df, compute_reference_consensus(awkward, 3))


def test_forecast_covers_every_series(spark, tables):
    points_by_series = plain.compute_blended_series(tables)
    origin = get_latest_date(points_by_series) - dt.timedelta(14)
    days = [origin + dt.timedelta(horizon) for horizon in range(1, 29)]
    expected_backtest, expected_outlook = [], []
    for series_key, points in points_by_series.items():
        expected_outlook += [(*series_key, day, points[-1][1]) for day in days[14:]]
        if history := [rate for day, rate in points if day <= origin]:
            expected_backtest += [
                (*series_key, day, history[-1], dict(points).get(day))
                for day in days[:14]
            ]
    assert_rows_with_finite_predictions(
        queries.rate_forecast(spark, tables), expected_backtest
    )
    assert_rows_with_finite_predictions(
        queries.rate_outlook(spark, tables), expected_outlook
    )


def test_forecast_beats_forward_fill_without_data_leakage(spark, medium):
    result_df = queries.rate_forecast(spark, medium)
    rows = result_df.collect()
    assert median_absolute_error(rows, "forecast_rate") <= 0.85 * median_absolute_error(
        rows, "carried_rate"
    )
    in_test_period = col("rate_date") >= min(row.rate_date for row in rows)
    perturbed_result_df = forecast.backtest_forecast(
        scale_rates(read_landing(spark, medium), in_test_period, 0.5)
    )
    assert_same_rows(
        perturbed_result_df.drop("actual_rate"), result_df.drop("actual_rate")
    )


def test_gap_fill_covers_every_gap_and_held_out_day(spark, tables):
    points_by_series = plain.compute_blended_series(tables)
    end_date = get_latest_date(points_by_series)
    expected = []
    for (code, band), points in points_by_series.items():
        rates = dict(points)
        day = points[0][0]
        carried_rate = None
        while day <= end_date:
            is_held_out = (
                (day - dt.date(1970, 1, 1)).days + ord(code[-1:] or "\0")
            ) % 10 == 0
            if day in rates and not is_held_out:
                carried_rate = rates[day]
            elif carried_rate is not None:
                expected.append((code, band, day, carried_rate, rates.get(day)))
            day += dt.timedelta(1)
    assert_rows_with_finite_predictions(
        queries.learned_gap_fill(spark, tables), expected
    )


def test_gap_fill_beats_forward_fill_without_data_leakage(spark, medium):
    result_df = queries.learned_gap_fill(spark, medium)
    rows = result_df.collect()
    assert median_absolute_error(
        rows, "estimated_rate"
    ) <= 0.75 * median_absolute_error(rows, "carried_rate")
    perturbed_df = scale_rates(read_landing(spark, medium), gap_fill.is_held_out(), 0.5)
    perturbed_result_df = gap_fill.backtest_gap_fill(perturbed_df)
    assert_same_rows(
        perturbed_result_df.drop("actual_rate"), result_df.drop("actual_rate")
    )


def test_listing_model_covers_every_listed_property(spark, tables):
    median_rates = {
        code: plain.floor_to_cent(median(dict(points).values()))
        for (code, band), points in plain.compute_blended_series(tables).items()
        if band == "1N"
    }
    listed_codes = {
        code for _, code, *_ in read_stored_rows(tables, "property_list")
    } - {None}
    expected = [
        (code, code.endswith(("0", "5")), median_rates.get(code))
        for code in listed_codes
    ]
    assert_rows_with_finite_predictions(
        queries.new_property_rates(spark, tables), expected
    )


@pytest.mark.parametrize(
    ("codes", "learns"), [(["P1", "P2"], True), (["P0", "P5"], False)]
)
def test_listings_with_null_features_get_prediction_only_with_training_data(
    spark, codes, learns
):
    landing_df = make_landing_df(spark, ("A", codes[0], 1, 80), ("A", codes[1], 1, 120))
    null_features_df = make_property_list_df(
        spark, *((code, None, None, None) for code in [*codes, "P9"])
    )
    predictions_df = backtest_listing_rates(landing_df, null_features_df).select(
        "predicted_rate"
    )
    assert_same_rows(predictions_df, [(math.sqrt(80 * 120) if learns else None,)] * 3)


def test_listing_model_beats_median_baseline(spark, large):
    rows = (
        queries.new_property_rates(spark, large)
        .filter("actual_rate IS NOT NULL")
        .collect()
    )
    train_median = median(row.actual_rate for row in rows if not row.is_test)
    test_rows = [row for row in rows if row.is_test]
    baseline_error = median(
        float(abs(row.actual_rate - train_median)) for row in test_rows
    )
    assert median_absolute_error(test_rows, "predicted_rate") <= 0.85 * baseline_error


def test_held_out_properties_do_not_leak_into_predictions(spark, medium):
    perturbed_df = scale_rates(
        read_landing(spark, medium), col("property_code").rlike("[05]$"), 0.5
    )
    perturbed_result_df = backtest_listing_rates(
        perturbed_df, read_property_list(spark, medium)
    )
    result_df = queries.new_property_rates(spark, medium)
    assert_same_rows(
        perturbed_result_df.drop("actual_rate"), result_df.drop("actual_rate")
    )


def read_base_and_corrections(spark, tables):
    feeds = BASE_FEED, CORRECTIONS_FEED
    return [filter_valid_rows(read_normalised(spark, tables, feed)) for feed in feeds]


def test_correction_risk_covers_every_recent_rate(spark, tables):
    base_cells, corrected_cells = (
        set(collect_tuples(df.select(*CELL_KEY)))
        for df in read_base_and_corrections(spark, tables)
    )
    latest_date = max((day for *_, day in base_cells), default=None)
    expected = [
        (*cell, cell in corrected_cells)
        for cell in base_cells
        if (latest_date - cell[-1]).days <= 20
    ]
    assert_rows_with_finite_predictions(
        queries.correction_risk(spark, tables), expected
    )


def test_correction_risk_ranks_corrected_rates_higher_without_label_leakage(
    spark, medium
):
    result_df = queries.correction_risk(spark, medium)
    assert evaluation.area_under_roc(result_df, "was_corrected", "risk") >= 0.65
    base_df, corrections_df = read_base_and_corrections(spark, medium)
    train_corrections_df = corrections_df.filter(
        col("rate_date") < result_df.agg(F.min("rate_date")).first()[0]
    )
    unlabelled_result_df = backtest_correction_risk(base_df, train_corrections_df)
    assert_same_rows(
        unlabelled_result_df.drop("was_corrected"), result_df.drop("was_corrected")
    )


def test_area_under_roc_counts_ties_as_half(spark):
    rows = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)]
    predictions_df = make_df(spark, "outcome boolean, chance double", *rows)
    assert evaluation.area_under_roc(predictions_df, "outcome", "chance") == 0.875
    assert (
        evaluation.area_under_roc(predictions_df.filter("outcome"), "outcome", "chance")
        is None
    )


def test_weekly_profiles_match_reference(spark, tables):
    expected = {}
    for (code, band), points in plain.compute_blended_series(tables).items():
        rates_by_weekday = plain.grouped(
            (day.weekday(), float(rate)) for day, rate in points if rate > 0
        )
        if band == "1N" and all(
            len(rates_by_weekday[weekday]) >= 3 for weekday in range(7)
        ):
            medians = [median(rates_by_weekday[weekday]) for weekday in range(7)]
            expected[code] = pytest.approx(
                [value / fmean(medians) for value in medians]
            )
    rows = queries.weekly_pattern_clusters(spark, tables).collect()
    assert {row.property_code: row.profile for row in rows} == expected
    assert {row.cluster_id for row in rows} <= {0, 1, 2, 3}


def test_weekly_clusters_have_low_within_cluster_variance(spark, large):
    _, profiles, labels = zip(
        *queries.weekly_pattern_clusters(spark, large).collect(), strict=True
    )
    profiles, labels = np.array(profiles), np.array(labels)
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.3 * total_sum_of_squares


def test_anomaly_scores_cover_every_landing_row(spark, tables):
    scores_df = queries.rate_anomaly_scores(spark, tables)
    landing_rows = [row[:-1] for row in read_stored_rows(tables, "rate_observations")]
    assert_rows_with_finite_predictions(
        scores_df.select(*LANDING_KEY, "rate_usd", "anomaly_score"), landing_rows
    )


def test_injected_anomalies_score_above_99th_percentile(spark, medium):
    # Inject synthetic anomalies by halving about one rate in 200.
    is_injected = xxhash64(*LANDING_KEY) % 200 == 0
    landing_df = scale_rates(read_landing(spark, medium), is_injected, 0.5)
    scores_df = anomalies.anomaly_scores(landing_df, read_property_list(spark, medium))
    scores = plain.grouped(scores_df.select(is_injected, "anomaly_score").collect())
    assert (np.array(scores[True]) > np.quantile(scores[False], 0.99)).mean() >= 0.9


@pytest.mark.parametrize("peers", [[], [("B", "P1", 77, 100)]])
def test_isolated_outlier_does_not_skew_its_own_expected_rate(spark, peers):
    normal_rows = [("A", "P1", day, 100 + day % 3) for day in range(70)]
    landing_df = make_landing_df(spark, *normal_rows, ("A", "P1", 77, 10_000), *peers)
    scores_df = anomalies.anomaly_scores(
        landing_df, make_property_list_df(spark, ("P1", "Inn", "M", 1))
    )
    outlier, *others = scores_df.orderBy(desc("anomaly_score")).collect()
    assert (outlier.rate_usd, outlier.expected_rate) == (
        10_000,
        pytest.approx(101, abs=2),
    )
    assert outlier.history_score > 100 > 5 > max(row.anomaly_score for row in others)


def test_model_accuracy_metrics_are_computed_on_held_out_rows(spark, medium):
    metrics = {
        row[:2]: row.value for row in queries.model_accuracy(spark, medium).collect()
    }
    for query, prediction_cols in {
        queries.rate_forecast: ["forecast_rate", "carried_rate"],
        queries.learned_gap_fill: ["estimated_rate", "carried_rate"],
        queries.new_property_rates: ["predicted_rate"],
    }.items():
        rows = [
            row.asDict()
            for row in query(spark, medium).dropna(subset="actual_rate").collect()
        ]
        held_out = [row for row in rows if row.get("is_test", True)]
        for col_name in prediction_cols:
            errors = [
                abs(float(row[col_name]) - float(row["actual_rate"]))
                for row in held_out
            ]
            reported_error = metrics.pop((query.__name__, f"{col_name}_median_error"))
            assert reported_error == pytest.approx(median_low(errors), rel=0.01)
    assert metrics.keys() == {("correction_risk", "area_under_roc")}
    predictions_df = queries.correction_risk(spark, medium).select(
        "was_corrected", "risk"
    )
    risks_by_label = plain.grouped(predictions_df.collect())
    mean_pairwise_sign = np.sign(
        np.subtract.outer(risks_by_label[True], risks_by_label[False])
    ).mean()
    assert list(metrics.values()) == pytest.approx(
        [(mean_pairwise_sign + 1) / 2], abs=0.01
    )
