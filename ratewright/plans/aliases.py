"""Reassign rates loaded under a misspelt property code to the correct property."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ratewright.functions.dates import date_literal, timestamp_literal, utc_now
from ratewright.operators.latest import keep_latest_per_key
from ratewright.plans import models
from ratewright.plans.refresh import with_run_no
from ratewright.quality.properties import find_aliases
from ratewright.schemas import FACT_CELL_KEY, VENDOR_CELL_KEY, SERIES_KEY
from ratewright.scratch import materialize
from ratewright.sinks.warehouse import Warehouse, exclusive


@exclusive
def merge_aliases(
    warehouse: Warehouse, property_list: DataFrame | None = None
) -> DataFrame:
    """Correct misspelt codes in the landing table, repair the fact table, and return the aliases.

    On a key conflict, the latest load is kept. Ties prefer the row that was not remapped, then the
    lowest original code. In the fact table, alias series are deleted and their target series are
    rebuilt over their full history. The aliases are also appended to ``code_aliases``.

    The fact table is also searched for aliases, so a run that failed between the two table writes
    can be retried.
    """
    landing, fact = warehouse.landing, warehouse.fact
    if property_list is None:
        property_list = warehouse.properties.read()
    series_df = (
        landing.read()
        .select(*SERIES_KEY)
        .union(fact.read().select(*SERIES_KEY))
        .distinct()
    )
    alias_series_df = materialize(find_aliases(series_df, property_list), "aliases")
    aliases_df = alias_series_df.selectExpr(
        "property_code AS alias_code", "listed_code"
    ).distinct()
    if alias_series_df.isEmpty():
        return aliases_df
    audit_df = aliases_df.withColumn("merged_at", timestamp_literal(utc_now()))
    warehouse.code_aliases.append(audit_df, uuid.uuid4().hex)

    misspelt_df = materialize(
        landing.read().join(alias_series_df, list(SERIES_KEY)), "misspelt"
    )
    remapped_df = misspelt_df.withColumnsRenamed(
        {"property_code": "former", "listed_code": "property_code"}
    )
    candidates_df = remapped_df.unionByName(
        landing.read_matching(remapped_df), allowMissingColumns=True
    )
    landing.upsert(
        materialize(_resolve_key_conflicts(candidates_df), "moved"), delete=misspelt_df
    )
    if fact.exists():
        _repair_series(warehouse, alias_series_df)
    return aliases_df


def _resolve_key_conflicts(candidates_df: DataFrame) -> DataFrame:
    """Keep the latest load per key, breaking ties by the lowest ``former`` code, nulls first."""
    grouped_by_load = candidates_df.groupBy(*VENDOR_CELL_KEY, "loaded_at")
    deduplicated_df = grouped_by_load.agg(
        F.min(struct("former", "rate_usd"))["rate_usd"].alias("rate_usd")
    )
    return keep_latest_per_key(deduplicated_df, VENDOR_CELL_KEY, col("loaded_at"))


def _repair_series(warehouse: Warehouse, alias_series_df: DataFrame) -> None:
    landing, fact = warehouse.landing, warehouse.fact
    target_series_df = alias_series_df.select(
        col("listed_code").alias("property_code"), "duration_band"
    )
    # Stop at the fact table's latest date so all series align; the next refresh loads later dates.
    end_date = date_literal(fact.latest_day())
    history_df = landing.read().filter(col("rate_date") <= end_date)
    history_df = history_df.join(target_series_df, list(SERIES_KEY), "left_semi")
    rebuilt_df = models.to_fact_rows(
        models.forward_fill_blended_rates(models.blend_rates(history_df), end_date)
    )
    delete_keys_df = (
        fact.read()
        .join(alias_series_df, list(SERIES_KEY), "left_semi")
        .select(*FACT_CELL_KEY)
    )
    fact.upsert(
        with_run_no(warehouse, materialize(rebuilt_df, "rebuilt")),
        delete=materialize(delete_keys_df, "false-rows"),
    )
