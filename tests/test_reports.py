"""Tests for reports with no SQL equivalent and for code paths that handle very large groups."""

import re
from collections import Counter
from decimal import Decimal
from statistics import median

import pytest

from ratewright.analytics import competitors, markets, quotes
from ratewright.analytics import queries as analytics
from ratewright.definitions import SqlDefinitions
from ratewright.plans import validation
from ratewright.quality import quarantine
from ratewright.quality import queries as quality
from ratewright.sources.feeds import ISO_FEED
from ratewright.sources.tables import read_landing, read_property_list, read_quarantine
from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    read_stored_rows,
)

DEFINITIONS = SqlDefinitions()
JSON_TYPES = {str: "string", int: "number", Decimal: "number", bool: "boolean"}
JSON_TYPES |= {type(None): "null", list: "array", dict: "object"}


@pytest.mark.parametrize(
    ("report", "limit"),
    [
        (markets.market_position, {"max_ranked_together": 2}),
        (competitors.closest_competitors, {"block_size": 2}),
        (competitors.competitor_groups, {"block_size": 2}),
    ],
)
@pytest.mark.parametrize("folder", ["awkward", "medium"])
def test_reports_match_sql_when_large_markets_are_split(
    spark, request, folder, report, limit
):
    tables = request.getfixturevalue(folder)
    result_df = report(
        read_landing(spark, tables), read_property_list(spark, tables), **limit
    )
    assert_matches_sql(result_df, tables, DEFINITIONS.statement(report.__name__))


def test_quote_history_matches_sql_when_hot_keys_are_split(spark, awkward):
    quotes_df = validation.quotes(ISO_FEED.read_table(spark, awkward))
    result_df = quotes.quote_history(quotes_df, max_together=7)
    assert_matches_sql(result_df, awkward, DEFINITIONS.statement("quote_history"))


def test_level_shifts(spark, tables):
    def l1_cost(points):
        level = median(rate for _, rate in points)
        return sum(abs(rate - level) for _, rate in points)

    def split_segments(points, threshold):
        splits = [
            (l1_cost(points[:i]) + l1_cost(points[i:]), i)
            for i in range(14, len(points) - 13)
        ]
        min_cost, i = min(splits, default=(l1_cost(points), None))
        if l1_cost(points) - min_cost > threshold:
            return split_segments(points[:i], threshold) + split_segments(
                points[i:], threshold
            )
        return [points]

    expected = [
        (
            *series_key,
            segment[0][0],
            segment[-1][0],
            len(segment),
            median(dict(segment).values()),
        )
        for series_key, points in plain.compute_blended_series(tables).items()
        for segment in split_segments(points, 2 * abs(median(dict(points).values())))
    ]
    assert_same_rows(analytics.rate_level_shifts(spark, tables), expected)


def test_schema_drift_reports_json_fields_and_types(spark, tables):
    occurrences = plain.grouped(
        ((field, JSON_TYPES[type(value)]), (line_no, name))
        for line_no, name, line in read_stored_rows(tables, "jsonl_drops")
        for field, value in (plain.parse_json_object(line) or {}).items()
    )
    expected = [
        (*field_and_type, len(lines), len({name for _, name in lines}), *min(lines))
        for field_and_type, lines in occurrences.items()
    ]
    assert_same_rows(quality.jsonl_schema_drift(spark, tables), expected)


def test_orphan_codes_match_nearest_listed_codes(spark, tables):
    def normalise(code):
        return re.sub("[ -]", "", code).encode().upper().decode()

    listed_codes = {
        code for _, code, *_ in read_stored_rows(tables, "property_list")
    } - {None}
    row_counts = Counter(
        code for _, code, *_ in read_stored_rows(tables, "rate_observations")
    )
    expected = []
    for orphan in row_counts.keys() - listed_codes:
        distances = {
            code: plain.edit_distance(normalise(orphan), normalise(code))
            for code in listed_codes
        }
        nearest = [
            match
            for match in distances.items()
            if match[1] == min(1, *distances.values())
        ]
        expected += [
            (orphan, *match, row_counts[orphan]) for match in nearest or [(None, None)]
        ]
    assert_same_rows(quality.orphan_code_matches(spark, tables), expected)


def test_duplicate_property_entries_are_grouped(spark, tables):
    def match_keys(code, name, market, *_):
        name = re.sub(" +", " ", name or "").strip(" ").encode().lower()
        return {code, (market, name) if name and market is not None else None} - {None}

    entries = {
        line_no: entry for line_no, *entry in read_stored_rows(tables, "property_list")
    }
    roots = plain.label_components(
        entries,
        lambda left, right: match_keys(*entries[left]) & match_keys(*entries[right]),
    )
    expected = []
    for root, lines in plain.grouped(
        (root, line) for line, root in roots.items()
    ).items():
        codes = (entries[line][0] for line in sorted(lines, reverse=True))
        current_code = next((code for code in codes if code is not None), None)
        expected += [
            (line, entries[line][0], root, len(lines), current_code) for line in lines
        ]
    assert_same_rows(quality.property_identity_groups(spark, tables), expected)


def test_audit_sample_draws_from_every_stratum_without_replacement(spark, tables):
    strata = plain.grouped(
        ((vendor, reason), (file, record, loaded_at))
        for vendor, file, record, reason, loaded_at in read_stored_rows(
            tables, "quarantine_log"
        )
    )
    sample = collect_tuples(quality.audit_sample(spark, tables))
    assert len(sample) == sum(min(len(rows), 20) for rows in strata.values())
    for stratum, rows in strata.items():
        sampled_rows = [row for row in sample if row[:2] == stratum]
        expected_draws = [
            (draw_no + 1, len(rows)) for draw_no in range(min(len(rows), 20))
        ]
        assert sorted(row[2:4] for row in sampled_rows) == expected_draws
        assert Counter(row[4:] for row in sampled_rows) <= Counter(rows)


def test_audit_sample_depends_on_seed_and_not_on_partitioning(spark, awkward):
    rejected_df = read_quarantine(spark, awkward)
    sample = collect_tuples(quarantine.audit_sample(rejected_df, seed=1))
    assert_same_rows(
        quarantine.audit_sample(rejected_df.repartition(5), seed=1), sample
    )
    assert set(collect_tuples(quarantine.audit_sample(rejected_df, seed=2))) != set(
        sample
    )


def test_quarantine_reprocessing_is_idempotent(spark, warehouse, awkward):
    rejected_df = read_quarantine(spark, awkward)
    recovered_df = quarantine.reprocess_quarantine(warehouse.landing, rejected_df)
    assert not recovered_df.isEmpty()
    assert quarantine.reprocess_quarantine(warehouse.landing, rejected_df).isEmpty()
    assert_same_rows(
        warehouse.landing.read().drop("loaded_at"), recovered_df.drop("record_count")
    )
