"""Column types, keys, accepted values and table schemas of the warehouse."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(9, 2)
MONEY_CHANGE = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)

# Length-of-stay bands and their display labels, shortest first.
BAND_LABELS = {
    "1N": "1 night",
    "2-3N": "2-3 nights",
    "4-6N": "4-6 nights",
    "7+N": "7+ nights",
}
BANDS = tuple(BAND_LABELS)
ONE_NIGHT_BAND = BANDS[0]

# A series holds the daily rates for a property and band. A cell is one date in a series and has
# at most one rate per vendor. The property comes first because that is the cheapest sort order.
SERIES_KEY = ("property_code", "duration_band")
CELL_KEY = (*SERIES_KEY, "rate_date")
VENDOR_CELL_KEY = (*CELL_KEY, "vendor_code")
FACT_CELL_KEY = (*SERIES_KEY, "date_key")

# The same keys in table column order.
LANDING_KEY = ("vendor_code", "property_code", "rate_date", "duration_band")
FACT_KEY = ("date_key", *SERIES_KEY)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CELL_COLUMNS = {"property_code": TEXT, "duration_band": TEXT, "rate_date": DATE}

LANDING_SCHEMA = schema(
    vendor_code=TEXT,
    property_code=TEXT,
    rate_date=DATE,
    duration_band=TEXT,
    rate_usd=MONEY,
    loaded_at=TIMESTAMP,
)
QUARANTINE_SCHEMA = schema(
    vendor_code=TEXT,
    source_file=TEXT,
    raw_record=TEXT,
    reason_code=TEXT,
    loaded_at=TIMESTAMP,
)
PROPERTIES_SCHEMA = schema(
    property_code=TEXT,
    property_name=TEXT,
    market_code=TEXT,
    market_name=TEXT,
    rooms=INT,
)
PROPERTY_LIST_SCHEMA = StructType([StructField("line_no", LONG), *PROPERTIES_SCHEMA])
DIM_PROPERTY_SCHEMA = StructType([*PROPERTIES_SCHEMA, StructField("size_tier", TEXT)])
DIM_DURATION_BAND_SCHEMA = schema(duration_band=TEXT, band_label=TEXT, sort_order=INT)
DIM_DATE_SCHEMA = schema(
    date_key=INT,
    date_actual=DATE,
    year=LONG,
    quarter=LONG,
    month=LONG,
    month_name=TEXT,
    day_of_week=LONG,
    day_name=TEXT,
    is_weekend=BOOLEAN,
    year_month_key=INT,
)
FACT_SCHEMA = schema(
    date_key=INT,
    property_code=TEXT,
    duration_band=TEXT,
    observed_rate=MONEY,
    filled_rate=MONEY,
    is_gap_filled=BOOLEAN,
    days_since_observation=LONG,
    vendor_count=LONG,
)
FACT_MEASURES = tuple(name for name in FACT_SCHEMA.names if name not in FACT_KEY)
CHECK_REPORT_SCHEMA = schema(
    model=TEXT, check_name=TEXT, column_name=TEXT, violations=LONG, passed=BOOLEAN
)
CHECK_HISTORY_SCHEMA = StructType(
    [*CHECK_REPORT_SCHEMA, StructField("checked_at", TIMESTAMP)]
)
CODE_ALIASES_SCHEMA = schema(alias_code=TEXT, listed_code=TEXT, merged_at=TIMESTAMP)
