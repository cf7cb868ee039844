"""End-to-end tests of the CLI commands, from vendor file ingestion to export."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from ratewright.cli import main
from ratewright.reports import REPORTS, run_report
from ratewright.schemas import FACT_SCHEMA
from ratewright.session import DEFAULT_SETTINGS, changed_settings, run_concurrently
from tests.support import make_property_list_df, write_files

RATES = ["property_code,rate_date,duration_band,rate_usd", "P1,2024-02-01,1N,90"]
PROPERTIES = [
    "property_code,property_name,market_code,market_name,rooms",
    "P1,Bay Inn,M,Bay,300",
]
DELIVERY = {
    "feed_base.csv": [*RATES, "P1,2024-03-01,1N,95"],
    "property_list.csv": PROPERTIES,
}


@pytest.fixture
def command(spark, warehouse):
    # The CLI sets the time zone on a session shared with other tests, so restore it afterwards.
    time_zone_key = "spark.sql.session.timeZone"
    with changed_settings(spark, {time_zone_key: DEFAULT_SETTINGS[time_zone_key]}):
        yield lambda *args: main([*map(str, args), "--warehouse", warehouse.path])


def test_failed_check_blocks_export_unless_forced(command, tmp_path, capsys):
    valid_dir = write_files(tmp_path / "1", DELIVERY)
    export_dir = tmp_path / "exports"
    assert command("run", "--feeds", valid_dir, "--exports", export_dir) == 0
    fact_table = pq.read_table(export_dir / "fct_daily_rates")
    assert (fact_table.column_names, fact_table.num_rows) == (FACT_SCHEMA.names, 30)

    unknown_property_dir = write_files(
        tmp_path / "2", {"feed_base.csv": [*RATES, "P404,2024-03-02,1N,50"]}
    )
    assert command("run", "--feeds", unknown_property_dir, "--exports", export_dir) == 1
    assert "fct_daily_rates.property_code relationships: 1" in capsys.readouterr().err
    assert pq.read_table(export_dir / "fct_daily_rates").num_rows == 30
    command("violations", "fct_daily_rates", "relationships", "property_code")
    assert "P404" in capsys.readouterr().out

    assert (
        command(
            "run", "--feeds", unknown_property_dir, "--exports", export_dir, "--force"
        )
        == 0
    )
    assert pq.read_table(export_dir / "fct_daily_rates").num_rows == 32


def test_pipeline_steps_run_individually(command, tmp_path, capsys):
    files = {
        "fir.csv": [*DELIVERY["feed_base.csv"], "P1,2/10/2024,1n,77"],
        "hotels.csv": PROPERTIES,
        "feeds.toml": [
            "[[feed]]",
            'name = "fir"',
            'vendor = "FIR"',
            'like = "feed_base"',
        ],
    }
    input_dir = write_files(tmp_path / "in", files)
    feed_list_arg = f"--feed-list={input_dir}/feeds.toml"
    loaded_at_arg = "--loaded-at=2024-03-02"
    assert command("preview", "--feeds", input_dir, feed_list_arg) == 0
    assert command("ingest", "--feeds", input_dir, feed_list_arg, loaded_at_arg) == 0
    assert command("load-properties", f"{input_dir}/hotels.csv") == 0
    assert command("build") == 0
    assert command("reprocess") == 0
    assert command("repair", "--loaded-since=2024-03-03") == 0
    assert command("export", "--exports", tmp_path / "exports") == 0
    assert command("report", "gap_runs", "--output", tmp_path / "gaps") == 0
    assert sorted(pq.read_table(tmp_path / "gaps")["gap_days"].to_pylist()) == [8, 19]

    capsys.readouterr()
    star_join = "fct_daily_rates JOIN dim_property USING (property_code)"
    command(
        "sql",
        f"SELECT size_tier || filled_rate FROM {star_join} WHERE date_key = 20240211",
    )
    assert "Large77.00" in capsys.readouterr().out


def test_watch_loads_each_file_once(command, warehouse, tmp_path):
    record_template = (
        '{"prop": "P1", "date": "2024-03-01", "band": "1N", "rate_cents": %d}'
    )
    drop_dir = write_files(
        tmp_path / "drops", {"a.jsonl": [record_template % 9000, record_template % 0]}
    )
    command("watch", "--drops", drop_dir)
    # c.jsonl is deliberately truncated.
    write_files(
        tmp_path / "drops",
        {"b.jsonl": [record_template % 9100], "c.jsonl": [record_template % 1, "{"]},
    )
    command("watch", "--drops", drop_dir, "--output", tmp_path / "ledger")
    ledger = [
        tuple(entry.values())
        for entry in pq.read_table(tmp_path / "ledger").to_pylist()
    ]
    assert sorted(ledger) == [
        ("a.jsonl", "loaded", 2, 0, 1, 1),
        ("b.jsonl", "loaded", 1, 0, 1, 0),
        ("c.jsonl", "refused", 2, 1, 0, 0),
    ]
    assert [row.rate_usd for row in warehouse.landing.read().collect()] == [91]
    assert warehouse.quarantine.read().count() == 1


def test_every_report_resolves_its_source_tables(spark, warehouse):
    warehouse.properties.replace(make_property_list_df(spark))
    reports = run_concurrently(
        spark, *(partial(run_report, warehouse, name) for name in REPORTS)
    )
    assert all(report.columns for report in reports)
