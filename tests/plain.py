"""Naive Python reference implementations for testing Spark logic that SQL cannot express."""

import csv
import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal, localcontext
from statistics import median

import regex

from ratewright.functions.parsing import MISSING_MARKERS
from ratewright.schemas import BANDS
from tests.support import read_stored_rows

CSV_FIELDS = ["property_code", "rate_date", "duration_band", "rate_usd"]


def grouped(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def is_blank(text):
    return text is None or regex.fullmatch(r"\p{White_Space}*", text) is not None


def parse_money(text, per_dollar=1):
    if not re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.ASCII
    ):
        return None
    with localcontext(prec=1000):
        dollars = Decimal(text) / per_dollar
        if abs(dollars) >= Decimal("9999999.995"):
            return None
        return dollars.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def floor_to_cent(dollars):
    return dollars.quantize(Decimal("0.01"), ROUND_FLOOR)


def parse_iso_date(text):
    match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text or "", re.ASCII)
    try:
        return match and dt.date(*map(int, match.groups()))
    except ValueError:
        return None


def landing_key(code, rate_date, band, rate):
    """Return the landing table key for a normalised row, or ``None`` if the row is rejected."""
    if (
        is_blank(code)
        or not parse_iso_date(rate_date)
        or band not in BANDS
        or not rate
        or rate < 0
    ):
        return None
    return code, parse_iso_date(rate_date), band


def read_drop_files(data_dir, table):
    """Return the lines in a table of file drops, grouped by file name."""
    return grouped(
        (name, line) for _, name, line in sorted(read_stored_rows(data_dir, table))
    )


def parse_csv_rows(lines):
    """Return the ``CSV_FIELDS`` of each data line, or ``None`` if the file should be rejected."""
    lines = [line for line in lines if not is_blank(line)]
    if not lines:
        return []
    lines[0] = lines[0].removeprefix("\ufeff")
    field_pattern = r'("([^"]|"")*"|[^",]*)'
    if not all(
        re.fullmatch(f"{field_pattern}(,{field_pattern})*", line) for line in lines
    ):
        return None
    header, *records = csv.reader(lines)
    if not set(CSV_FIELDS) <= set(header) or any(
        len(cells) > len(header) for cells in records
    ):
        return None
    padded = (cells + [""] * len(header) for cells in records)
    selected = ([cells[header.index(name)] for name in CSV_FIELDS] for cells in padded)
    return [
        tuple(None if cell in MISSING_MARKERS else cell for cell in cells)
        for cells in selected
    ]


def parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_float=Decimal, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_jsonl_rows(lines):
    """Return the normalised fields of each record, or ``None`` if the file should be rejected."""
    records = [parse_json_object(line) for line in lines if not is_blank(line)]
    if None in records:
        return None

    def get_as_string(record, name):
        value = record.get(name)
        if value is None or isinstance(value, str):
            return value
        if isinstance(value, Decimal):
            return str(value)
        return json.dumps(
            value, separators=(",", ":"), ensure_ascii=False, default=float
        )

    return [
        (
            *(get_as_string(record, name) for name in ("prop", "date", "band")),
            parse_money(get_as_string(record, "rate_cents"), per_dollar=100),
        )
        for record in records
    ]


def read_vendor_rates_by_cell(data_dir):
    """Return the landing table's (vendor, rate) pairs, grouped by (property, band, date)."""
    rows = read_stored_rows(data_dir, "rate_observations")
    return grouped(
        ((code, band, day), (vendor, rate)) for vendor, code, day, band, rate, _ in rows
    )


def compute_blended_series(data_dir):
    """Return the (date, median rate) pairs for each (property, band), sorted by date."""
    return grouped(
        ((code, band), (day, floor_to_cent(median(dict(vendor_rates).values()))))
        for (code, band, day), vendor_rates in sorted(
            read_vendor_rates_by_cell(data_dir).items()
        )
    )


def label_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += [other for other in nodes if has_edge(node, other)]
    return roots


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]
