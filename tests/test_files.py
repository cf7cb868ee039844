"""Tests for reading delivered files and drop folders. Malformed files are synthetic."""

import csv
import gzip
import io
import random
from decimal import Decimal

import pytest

from ratewright.quality.profiling import profile_json_fields
from ratewright.scratch import materialize
from ratewright.session import changed_settings
from ratewright.sources.drops import scan_csv_folder, scan_jsonl_folder
from ratewright.sources.feeds import CENTS_FEED
from ratewright.sources.files import MissingFieldError, read_csv, read_jsonl
from ratewright.sources.quoting import MalformedFileError
from tests import plain
from tests.support import assert_same_rows, make_df, collect_tuples, write_files

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "0",
}


def collect_in_line_order(df):
    return collect_tuples(df.orderBy("line_no").drop("line_no"))


def read(spark, tmp_path, reader, *lines):
    return collect_in_line_order(
        reader(spark, f"{write_files(tmp_path, {'file': lines})}/file", ["a", "b"])
    )


def test_csv_reads_columns_by_name_as_strings(spark, tmp_path):
    lines = ["\ufeffb,note,a", '007,x," 1,""2"" "', "", "C:\\,y, z ", "short"]
    expected = [(' 1,"2" ', "007"), (" z ", "C:\\"), (None, "short")]
    assert read(spark, tmp_path, read_csv, *lines) == expected


def test_csv_preserves_newline_in_quoted_field(spark, tmp_path):
    lines = ["a,b", '"two', 'lines",1', "next,2"]
    assert read(spark, tmp_path, read_csv, *lines) == [
        ("two\nlines", "1"),
        ("next", "2"),
    ]


def test_multiline_records_round_trip_across_splits(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "\n\n", '","', "é", " ", "text"]
    rows = [
        (str(n), "".join(rng.choices(tokens, k=rng.randint(1, 6)))) for n in range(900)
    ]
    rows[400] = ("long", "a line of a field that fills several splits\n" * 150)
    rows += [(str(n), "plain") for n in range(900)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b"), *rows])
    (tmp_path / "file").write_bytes(f'{buffer.getvalue()}\n last ,55" TV'.encode())
    with changed_settings(spark, SMALL_SPLIT_CONF):
        actual = collect_in_line_order(
            read_csv(spark, str(tmp_path / "file"), ["a", "b"])
        )
    assert actual == [*rows, (" last ", '55" TV')]


def test_multiline_records_are_merged_within_partitions_and_materialized_once(
    spark, tmp_path, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr("ratewright.sources.quoting.materialize", spy_materialize)
    lines = ["a,b", *(f'{n},"one\ntwo\nthree"' for n in range(200))]
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "5000"}
    ):
        actual = read(spark, tmp_path, read_csv, *lines)
    assert actual == [(str(n), "one\ntwo\nthree") for n in range(200)]
    assert len(materialized_dfs) == 1 and materialized_dfs[0].count() < 250


@pytest.mark.parametrize("later", ["2,fine", '2,"1,204.50"', '2,55" TV', '2,""'])
def test_unterminated_quote_raises_regardless_of_later_lines(spark, tmp_path, later):
    lines = ["a,b", '1,"2024-02-28T10', *["1,x"] * 900, later, "3,x"]
    with changed_settings(spark, SMALL_SPLIT_CONF), pytest.raises(
        MalformedFileError, match="quote"
    ):
        read(spark, tmp_path, read_csv, *lines)


def test_quote_in_unquoted_field_does_not_change_row_or_partition_count(
    spark, tmp_path
):
    notes = {"inches": '55" TV', "plain": "55  TV"}
    files = {
        name: ["a,note", f"0,{note}", *["1,"] * 2999] for name, note in notes.items()
    }
    folder = write_files(tmp_path, files)
    with changed_settings(spark, SMALL_SPLIT_CONF):
        dfs = [read_csv(spark, f"{folder}/{name}", ["a"]) for name in notes]
        assert [df.count() for df in dfs] == [3000, 3000]
        assert dfs[0].rdd.getNumPartitions() == dfs[1].rdd.getNumPartitions() > 1


@pytest.mark.parametrize("note", ["x", '"two\nlines"'])
@pytest.mark.parametrize("parts", [1, 3])
def test_single_and_multiple_part_files_are_read_consistently(
    spark, tmp_path, parts, note
):
    files = {f"{n}.csv": ["", "a,b,", f"{n},{note},,", "a,b,"] for n in range(parts)}
    rows = collect_in_line_order(
        read_csv(spark, write_files(tmp_path, files | {"9.csv": []}), ["a"])
    )
    assert rows == [(value,) for n in range(parts) for value in (str(n), "a")]


@pytest.mark.parametrize(
    ("reader", "lines"),
    [(read_csv, ["a,B", "1,2"]), (read_csv, []), (read_jsonl, ['{"a": 1, "B": 2}'])],
)
def test_missing_required_field_raises(spark, tmp_path, reader, lines):
    with pytest.raises(MissingFieldError, match="b$"):
        read(spark, tmp_path, reader, *lines)


def test_row_with_more_fields_than_header_raises(spark, tmp_path):
    with pytest.raises(MalformedFileError, match="wider than its header"):
        read(spark, tmp_path, read_csv, "a,b", "P1,1,204.50")


def test_json_fields_are_read_as_strings(spark, tmp_path):
    lines = ['{"a": 1, "a": "last", "c": {"b": 2}}', " ", '{"a": [1, true], "b": null}']
    assert read(spark, tmp_path, read_jsonl, *lines) == [
        ("last", None),
        ("[1,true]", None),
    ]


def test_only_top_level_cents_field_keeps_full_precision(spark, tmp_path):
    lines = [
        '{"rate_cents": 1234949999999999999999e-17}',
        '{"prop": {"rate_cents": 1.1234567}}',
    ]
    df = scan_jsonl_folder(
        spark, write_files(tmp_path, {"file": lines}), CENTS_FEED
    ).rows
    expected = [(None, Decimal("123.49")), ('{"rate_cents":1.1234567}', None)]
    assert_same_rows(df.select("property_code", "rate_usd"), expected)


def test_bom_is_ignored_only_at_start_of_file(spark, tmp_path):
    bom_line = '\ufeff{"prop": "P1"}'
    files = {"first": [bom_line], "later": ["{}", bom_line]}
    scan = scan_jsonl_folder(spark, write_files(tmp_path, files), CENTS_FEED)
    assert [row.source_file for row in scan.rows.collect()] == ["first"]
    rows = [(1, "first", bom_line), (2, "later", "{}"), (3, "later", bom_line)]
    lines_df = make_df(spark, "line_no long, file_name string, line string", *rows)
    assert collect_tuples(profile_json_fields(lines_df)) == [
        ("prop", "string", 1, 1, 1, "first")
    ]


SPOOFED_ENVELOPE_JSON = '{"a": 1},{"_ratewright_envelope":""}]} junk'


@pytest.mark.parametrize(
    "line",
    ['{"a": 1, "b"', '{"a": 1} {"b": 2}', '[{"a": 1}]', "null", SPOOFED_ENVELOPE_JSON],
)
def test_malformed_json_line_raises(spark, tmp_path, line):
    with pytest.raises(Exception, match="not a JSON object"):
        read(spark, tmp_path, read_jsonl, '{"a": 1, "b": 2}', line)


@pytest.mark.parametrize(
    ("reader", "header", "template"),
    [(read_csv, ["a,b"], "{},x"), (read_jsonl, [], '{{"a": {}, "b": "x"}}')],
)
def test_row_order_is_preserved_across_splits_and_part_files(
    spark, tmp_path, reader, header, template
):
    parts = {
        "part 0": range(90),
        "part 1": range(90, 1400),
        "part 2": range(1400, 1500),
    }
    files = {
        name: [*header, *map(template.format, numbers)]
        for name, numbers in parts.items()
    }
    with changed_settings(spark, SMALL_SPLIT_CONF):
        df = reader(spark, write_files(tmp_path, files), ["a"])
        assert collect_in_line_order(df) == [(str(number),) for number in range(1500)]


def test_reads_gzipped_part_file(spark, tmp_path):
    (tmp_path / "part.csv.gz").write_bytes(gzip.compress(b"a\n1\n2\n"))
    assert collect_in_line_order(read_csv(spark, str(tmp_path), ["a"])) == [
        ("1",),
        ("2",),
    ]


def test_header_mismatch_between_part_files_raises(spark, tmp_path):
    folder = write_files(tmp_path, {"0.csv": ["a,b", "1,2"], "1.csv": ["b,a", "2,1"]})
    with pytest.raises(MalformedFileError, match="1.csv has another header"):
        read_csv(spark, folder, ["a", "b"]).collect()


def test_csv_folder_scan_accepts_or_rejects_each_file_independently(
    spark, tmp_path, tables
):
    files = plain.read_drop_files(tables, "csv_drops")
    with changed_settings(spark, SMALL_SPLIT_CONF):
        scan = scan_csv_folder(spark, write_files(tmp_path, files), plain.CSV_FIELDS)
        assert_scan_matches(
            scan.rows,
            scan.refused,
            {name: plain.parse_csv_rows(files[name]) for name in files},
        )


def test_jsonl_folder_scan_accepts_or_rejects_each_file_independently(
    spark, tmp_path, tables
):
    files = plain.read_drop_files(tables, "jsonl_drops")
    scan = scan_jsonl_folder(spark, write_files(tmp_path, files), CENTS_FEED)
    df = scan.rows.select("source_file", *plain.CSV_FIELDS)
    assert_scan_matches(
        df, scan.refused, {name: plain.parse_jsonl_rows(files[name]) for name in files}
    )


def assert_scan_matches(df, rejected_files_df, expected):
    assert_same_rows(
        df, [(name, *row) for name in expected for row in expected[name] or []]
    )
    assert dict(rejected_files_df.collect()).keys() == {
        name for name in expected if expected[name] is None
    }


def test_rejected_files_are_logged_with_reason(spark, tmp_path, caplog):
    files = {"narrow": ["a", "1"], "quoted": ["a,b", '1,"2'], "wide": ["a,b", "1,2,3"]}
    scan_csv_folder(spark, write_files(tmp_path, files), ["a", "b"]).log_refusals()
    assert sorted(caplog.messages) == [
        "refused narrow: no column b",
        "refused quoted: badly quoted line",
        "refused wide: line wider than the header",
    ]
