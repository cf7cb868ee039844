"""Small test tables densely populated with edge cases for the jobs.

All values are synthetic, including the deliberately corrupted ones.
"""

import datetime as dt
import json
import math
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ratewright.schemas import (
    BANDS,
    LANDING_SCHEMA,
    LONG,
    PROPERTY_LIST_SCHEMA,
    QUARANTINE_SCHEMA,
    TEXT,
    schema,
)
from ratewright.sources.feeds import FEEDS, US_STAY_BUCKETS

_LINES_SCHEMA = schema(line_no=LONG, file_name=TEXT, line=TEXT)
SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    "csv_drops": _LINES_SCHEMA,
    "jsonl_drops": _LINES_SCHEMA,
    "property_list": PROPERTY_LIST_SCHEMA,
    "rate_observations": LANDING_SCHEMA,
    "quarantine_log": QUARANTINE_SCHEMA,
}

_START_DATE = dt.date(2023, 12, 18)
_NUM_DAYS = 88
_VENDORS = ["ALDER", "BIRCH", "CEDAR", "DOGWOOD", "ELM", "Ｅlm", "\U0001f332"]
_CODES = ["P1", "P2", "P3", "P5", "007", "p1", "P-2 ", "Hôtel0", 'a,"b"\\', "P|9"]
_CODES += ["\U0001f3e8", "x\ny"]
_EDGE_CASE_CODES = [None, "", " ", "\t", "\u00a0", "\u3000", "\u200b", "\n"]
_EDGE_CASE_CODES += ["N/A", "null", " NA", "#x", '"']
_EDGE_CASE_DATES = [
    None,
    "",
    "NaN",
    "2024",
    "2024-02-30",
    "0000-01-01",
    " 2024-03-01",
    "2024-03-01\n",
]
_EDGE_CASE_DATES += [
    "2024-03-01T00:00:00",
    "3/1/24",
    "13/1/2024",
    "3/1/2024",
    "2024-3-1",
    "２０２４-03-01",
]
_EDGE_CASE_BANDS = [
    None,
    "",
    "1n",
    "1N ",
    " 7+n ",
    "14N",
    "1",
    "7PLUS",
    "2–3N",
    "n/a",
    "1N",
]
_EDGE_CASE_RATES = [
    None,
    "",
    "0",
    "-0.001",
    "-1",
    "0.004",
    "0.005",
    "0.4",
    "0.5",
    "1.005",
]
_EDGE_CASE_RATES += [
    " 7 ",
    "\t7",
    "13140e-2",
    "1E2",
    "1e",
    "inf",
    "NaN",
    "12d",
    "$5",
    "1,204.50",
    "٣",
]
_EDGE_CASE_RATES += [
    "+5",
    ".5",
    "5.",
    "9999999.994",
    "9999999.995",
    "999999999.5",
    "10000000",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-03-10",
    "2024-03-10 02:30:00",
    "2024-03-10T24:00:00",
]
_EDGE_CASE_TIMESTAMPS += [
    "2024-03-10T02:30:00Z",
    "2024-3-10T02:30:00",
    "2024-02-30T00:00:00",
]


def write(output_dir, tables):
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, table_schema in SCHEMAS.items():
        write_parquet(
            output_dir / f"{name}.parquet", table_schema, tables.get(name, [])
        )
    return str(output_dir)


def write_parquet(path, table_schema, rows):
    records = [dict(zip(table_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table_schema)), path)


def generate_tables(seed):
    """Generate the rows of every table in random order, keyed by table name."""
    rng = random.Random(seed)
    source_rows = {
        "feed_iso": [
            (*_generate_feed_row(rng, days=4), _generate_shop_time(rng))
            for _ in range(2500)
        ],
        "feed_us": [
            (*_generate_feed_row(rng, days=6, us=True), rng.choice(["USD", None]))
            for _ in range(700)
        ],
        "feed_cents": [_generate_feed_row(rng, days=6, cents=True) for _ in range(700)],
        "feed_base": [_generate_feed_row(rng, days=40) for _ in range(1200)],
        "feed_corrections": [_generate_feed_row(rng, days=110) for _ in range(500)],
        "csv_drops": _generate_csv_drops(),
        "jsonl_drops": _generate_jsonl_drops(rng),
        "property_list": _generate_property_list(rng),
    }
    tables = {
        name: [(index * 100_003 - 5, *row) for index, row in enumerate(rows)]
        for name, rows in source_rows.items()
    }
    tables |= {
        "rate_observations": _generate_landing(rng),
        "quarantine_log": _generate_quarantine(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_edge_case(rng, default, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _generate_feed_row(rng, days, us=False, cents=False):
    day = _START_DATE + dt.timedelta(_NUM_DAYS + 1 - rng.randrange(days))
    dollars = rng.choice([100, 100, 120, 80, 96, 144, rng.randrange(50, 200)])
    return (
        _maybe_edge_case(rng, rng.choice(["P1"] * 6 + _CODES), _EDGE_CASE_CODES),
        _maybe_edge_case(
            rng, f"{day:%m/%d/%Y}" if us else day.isoformat(), _EDGE_CASE_DATES
        ),
        _maybe_edge_case(
            rng, rng.choice(list(US_STAY_BUCKETS if us else BANDS)), _EDGE_CASE_BANDS
        ),
        _maybe_edge_case(
            rng, str(dollars * 100 if cents else dollars), _EDGE_CASE_RATES
        ),
    )


def _generate_shop_time(rng):
    timestamp = dt.datetime(2024, 3, rng.choice([7, 9, 10, 13, 16]))
    timestamp += dt.timedelta(
        minutes=30 * rng.randrange(-3, 12), seconds=rng.choice([0, 0, 0, 1])
    )
    return _maybe_edge_case(rng, timestamp.isoformat(), _EDGE_CASE_TIMESTAMPS)


def _generate_landing(rng):
    rows = []
    for code in [*_CODES, "", "P11", "P4"]:
        phase = rng.choice([0, 0.3, 0.6, 2])
        amplitude = rng.choice([0, 30, 30, 30, 60])
        for band in ["1N", *rng.sample([*BANDS[1:], "14N"], rng.randrange(4))]:
            start, stop = rng.choice([0, 0, 9, 50]), rng.choice(
                [_NUM_DAYS, _NUM_DAYS, 80, 51]
            )
            density, noise = rng.choice([0.03, 0.2, 0.4, 0.7]), rng.choice([1, 3, 400])
            for offset in (day for day in range(start, stop) if day != 40):
                day = _START_DATE + dt.timedelta(offset)
                base_cents = 10_000 + round(
                    100 * amplitude * math.sin(offset / 9 + phase)
                )
                for vendor in (vendor for vendor in _VENDORS if rng.random() < density):
                    cents = base_cents + rng.randrange(noise)
                    if code in ("P3", "007", "P4") and rng.random() < 0.15:
                        cents = rng.choice(
                            [0, -1, -10_001, 1, 999_999_999, -999_999_999]
                        )
                    lag = dt.timedelta(
                        rng.choice([0, 0, 0, 0, 1, -2, 7, 8, 30]), hours=2.5
                    )
                    loaded_at = dt.datetime.combine(day, dt.time()) + lag
                    rows.append(
                        (vendor, code, day, band, Decimal(cents).scaleb(-2), loaded_at)
                    )
    return rows


def _generate_property_list(rng):
    names = [None, "", "  ", "Bay Inn", " bay  INN ", "bay\tinn"]
    names += ['The "É", \\', 'the "é", \\', "a\nb"]
    codes = [
        "P1",
        "P2",
        "P3",
        "P5",
        "007",
        "7",
        "Hôtel0",
        "HÔTEL0",
        "P|9",
        "\U0001f3e9",
        "x\ny",
    ]
    codes += ['a,"b"\\', "P1", "P5", None, None, "", "NA", "P 2", "P111"]
    return [
        (
            code,
            rng.choice(names),
            _maybe_edge_case(rng, rng.choice(["M", "M", "M", "m"]), [None, ""]),
            rng.choice([None, "Mîddle, Town"]),
            rng.choice([None, -1, 0, 149, 150, 299, 300, 2**31 - 1]),
        )
        for code in codes
    ] + [(None,) * 5]


def _generate_quarantine(rng):
    def generate_rejected_row():
        fields = [
            _maybe_edge_case(rng, rng.choice(_VENDORS[:2]), ["", " "]),
            *_generate_feed_row(rng, days=4),
        ]
        if rng.random() < 0.3:
            fields[2] = _generate_feed_row(rng, days=4, us=True)[1]
        loaded_at = dt.datetime(2024, 3, rng.choice([1, 2, 8, 9, 9, 9, 10, 20]), 2, 30)
        record = "|".join(field or "" for field in fields)
        row = (
            fields[0],
            "feed_iso",
            record,
            rng.choice(["BAD_DATE", "BAD_BAND"]),
            loaded_at,
        )
        return tuple(_maybe_edge_case(rng, value, [None]) for value in row)

    rows = [generate_rejected_row() for _ in range(400)]
    return rows + rows[:30] + rows[:1] * 60 + [(None,) * 5] * 2


def _generate_csv_drops():
    header = "property_code,rate_date,duration_band,rate_usd"
    files = {
        "plain.csv": [
            header,
            "P1,2024-03-01,1N,10",
            "P1,2024-03-01,1N,10",
            header,
            "NA,,n/a, 5 ",
        ],
        "marked.csv": [
            '\ufeff"property_code",rate_date,duration_band,rate_usd',
            '"",",","a""b",\\',
        ],
        "late header+%41.csv": [
            "",
            " \u00a0",
            "\ufeff" + header,
            "\t",
            "P2",
            ",",
            '"NULL"',
        ],
        "shuffled.csv": [
            "note,rate_usd,rate_usd,duration_band,rate_date,property_code",
            "n,1,2,b,d,p",
        ],
        "header_only.csv": [header],
        "blank.csv": ["", "  "],
        "narrow.csv": ["property_code,rate_date,duration_band", "P1,d,b", header],
        "upper.csv": [header.upper(), "P1,d,b,1"],
        "wide.csv": [header, "P1,d,b,1", "P1,d,b,1,"],
        "cut.csv": [header, "P1,d,b,1", 'P1,"d'],
        "stray_quote.csv": [header, 'P"1,d,b,1'],
        "after_quote.csv": [header, '"P1" ,d,b,1'],
        "long.csv": [header + ",note", 'P1,d,b,1,"' + 'say ""hi"", ' * 5000 + '"'],
    }
    return [(name, line) for name, lines in files.items() for line in lines]


def _generate_jsonl_drops(rng):
    field_names = ("prop", "date", "band", "rate_cents")
    feed_rows = [_generate_feed_row(rng, days=3, cents=True) for _ in range(90)]
    well_formed = [
        json.dumps(dict(zip(field_names, row, strict=True))) for row in feed_rows
    ]
    edge_cases = [
        "{}",
        " \u00a0",
        ' {"rate_cents": 12350.5, "band": "1N", "date": "2024-3-1", "prop": 17} ',
        '{"prop": "a", "prop": "P\\u00e9\\"", "Band": "1N", "rate_cents": 1, "rate_cents": "2e2"}',
        '{"prop": {"a": [1, true, null], "b": "é"}, "date": [], "band": false, "rate_cents": true}',
        '{"prop": "P1", "date": "2024-3-1", "band": "1N", "rate_cents": 100.49999999999999999999}',
        '{"prop": "x", "prop": null, "": 1, "n\\u00f6te": "1", "fees": {"prop": "inner"}}',
        '{"prop": "N/A", "date": "", "band": "1N", "rate_cents": 1e400}',
    ]
    malformed = [
        "null",
        "[]",
        '[{"prop": "P1"}]',
        "17",
        "{} {}",
        "{},{}",
        "{} x",
        "{}]",
    ]
    malformed += ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}']
    malformed += ['{"prop": "\\x}', '{"prop": "\t"}', '{"prop": "P']
    files = {
        "a.jsonl": well_formed[:60],
        "b c.jsonl": well_formed[30:] + edge_cases,
        "blank.jsonl": [""],
    }
    files |= {
        f"bad_{index}.jsonl": [well_formed[index], line]
        for index, line in enumerate(malformed)
    }
    return [(name, line) for name, lines in files.items() for line in lines]
