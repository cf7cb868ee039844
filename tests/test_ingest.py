"""Tests for ingesting deliveries. Invalid rows and files are synthetic."""

import datetime as dt

import pytest

from ratewright.plans.ingest import ingest, load_properties, preview_ingest
from ratewright.quality.totals import outcome_totals, vendor_totals
from ratewright.sinks.keyed import KeyedTable
from ratewright.sinks.tables import AppendLog
from tests.support import (
    LOADED_AT,
    assert_same_rows,
    dying_in,
    march_date,
    collect_tuples,
    write_files,
)

HEADER = "property_code,rate_date,duration_band,rate_usd"
ZERO_RATE_LINE = "P1,2024-03-01,1N,0"
NEXT_DAY = LOADED_AT + dt.timedelta(1)
DELIVERY = {
    "feed_iso.csv": [
        HEADER,
        "P1,2024-03-01,1N,70",
        "P1,2024-3-1,1N,71",
        ZERO_RATE_LINE,
        ZERO_RATE_LINE,
    ],
    "feed_us.csv": ["price,los_bucket,shop_date,hotel_id", "72,1,3/1/2024,P1"],
    "feed_cents.jsonl": [
        '{"prop": "P1", "date": "2024-03-01", "band": "1N", "rate_cents": 7300}'
    ],
    "feed_base.csv": [HEADER, "P2,2024-03-01,1N,60", "P1,2024-03-01,1N,74"],
    "feed_corrections.csv": [HEADER, "P1,2024-03-01,1N,75", "P2,2024-03-01,1N,-1"],
    "notes.csv": ['not a "feed'],
}


def read_landing_rows(warehouse):
    rows = warehouse.landing.read().collect()
    return sorted(
        (row.vendor_code, row.property_code, row.rate_usd, row.loaded_at)
        for row in rows
    )


def write_delivery(folder, *file_names):
    return write_files(
        folder, {name: DELIVERY[name] for name in file_names or DELIVERY}
    )


def test_ingest_keeps_last_valid_row_per_key_and_reconciles_counts(warehouse, tmp_path):
    stats = ingest(warehouse, write_delivery(tmp_path / "in"), LOADED_AT)
    assert collect_tuples(stats) == [
        ("feed_iso", "ALDER", 4, 1, 2, 1),
        ("feed_us", "BIRCH", 1, 1, 0, 0),
        ("feed_cents", "CEDAR", 1, 1, 0, 0),
        ("feed_base", "DOGWOOD", 2, 2, 0, 0),
        ("feed_corrections", "DOGWOOD", 2, 1, 1, 0),
    ]
    assert read_landing_rows(warehouse) == [
        ("ALDER", "P1", 71, LOADED_AT),
        ("BIRCH", "P1", 72, LOADED_AT),
        ("CEDAR", "P1", 73, LOADED_AT),
        ("DOGWOOD", "P1", 75, LOADED_AT),
        ("DOGWOOD", "P2", 60, LOADED_AT),
    ]
    rejects = [("ALDER", "feed_iso", "ALDER|P1|2024-03-01|1N|0.00")] * 2
    rejects += [("DOGWOOD", "feed_corrections", "DOGWOOD|P2|2024-03-01|1N|-1.00")]
    expected = [(*reject, "NON_POSITIVE_RATE", LOADED_AT) for reject in rejects]
    assert_same_rows(warehouse.quarantine.read(), expected)


def test_replay_keeps_rates_and_appends_to_quarantine(warehouse, tmp_path):
    folder = write_delivery(tmp_path / "in", "feed_iso.csv")
    ingest(warehouse, folder, LOADED_AT)
    ingest(warehouse, folder, NEXT_DAY)
    totals = sorted(
        collect_tuples(
            vendor_totals(warehouse.landing.read(), warehouse.quarantine.read())
        )
    )
    assert totals[:2] == [("ALDER", 1, 71, NEXT_DAY, 4), ("BIRCH", 0, 0, None, 0)]


def test_last_write_wins_regardless_of_loaded_at(warehouse, tmp_path):
    ingest(
        warehouse, write_delivery(tmp_path / "first", "feed_corrections.csv"), NEXT_DAY
    )
    ingest(warehouse, write_delivery(tmp_path / "second", "feed_base.csv"), LOADED_AT)
    assert read_landing_rows(warehouse) == [
        ("DOGWOOD", "P1", 74, LOADED_AT),
        ("DOGWOOD", "P2", 60, LOADED_AT),
    ]


def test_preview_reports_correction_overwrite_without_writing(warehouse, tmp_path):
    ingest(
        warehouse, write_delivery(tmp_path / "first", "feed_corrections.csv"), LOADED_AT
    )
    changes = preview_ingest(
        warehouse, write_delivery(tmp_path / "second", "feed_base.csv")
    )
    assert collect_tuples(changes) == [
        ("feed_base", "DOGWOOD", 1, 1, 0, march_date(1), march_date(1))
    ]
    assert read_landing_rows(warehouse) == [("DOGWOOD", "P1", 75, LOADED_AT)]


@pytest.mark.parametrize("fatal_step", [(KeyedTable, "_commit"), (AppendLog, "append")])
def test_restart_does_not_lose_or_duplicate_rows(warehouse, tmp_path, fatal_step):
    folder = write_delivery(tmp_path / "in", "feed_iso.csv")
    with dying_in(*fatal_step):
        ingest(warehouse, folder, LOADED_AT, run_id="night-1")
    ingest(warehouse, folder, LOADED_AT, run_id="night-1")
    totals = outcome_totals(warehouse.landing.read(), warehouse.quarantine.read())
    expected = [("ALDER", "LANDED", 1, 71), ("ALDER", "NON_POSITIVE_RATE", 2, None)]
    assert sorted(collect_tuples(totals)) == expected


@pytest.mark.parametrize(
    ("name", "line", "complaint"),
    [
        ("feed_cents.jsonl", '{"prop": "P', "not a JSON object"),
        ("feed_iso.csv", 'P1,"2024-03', "feed_iso.csv.*never closed"),
    ],
)
def test_truncated_file_aborts_ingest_before_any_write(
    warehouse, tmp_path, name, line, complaint
):
    files = DELIVERY | {name: [*DELIVERY[name], line]}
    with pytest.raises(Exception, match=complaint):
        ingest(warehouse, write_files(tmp_path / "in", files))
    assert not warehouse.landing.exists()
    assert warehouse.quarantine.read().isEmpty()


def test_missing_files_are_skipped_and_empty_files_report_zero_counts(
    warehouse, tmp_path
):
    assert ingest(warehouse, write_files(tmp_path / "in", {})).isEmpty()
    stats = ingest(warehouse, write_files(tmp_path / "in", {"feed_base.csv": [HEADER]}))
    assert collect_tuples(stats) == [("feed_base", "DOGWOOD", 0, 0, 0, 0)]
    assert warehouse.landing.exists()


def test_load_properties_overwrites_table_unless_file_is_invalid(warehouse, tmp_path):
    header = "rooms,property_code,property_name,market_code,market_name"
    line_by_file = {
        "old": "1,OLD,,,",
        "new": '150,007," The ""É"", \\",NA,',
        "faulty": "many,P1,,,",
    }
    folder = write_files(
        tmp_path / "in", {name: [header, line_by_file[name]] for name in line_by_file}
    )
    load_properties(warehouse, f"{folder}/old")
    load_properties(warehouse, f"{folder}/new")
    with pytest.raises(ValueError, match="'many'"):
        load_properties(warehouse, f"{folder}/faulty")
    stored = collect_tuples(warehouse.properties.read().drop("line_no"))
    assert stored == [("007", ' The "É", \\', "NA", None, 150)]
