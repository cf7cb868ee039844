"""Code matching and entity resolution for the manually maintained property list."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    nullif,
    regexp_replace,
    translate,
    trim,
    when,
)

from ratewright.operators.components import connected_components
from ratewright.operators.frames import join_aggregate
from ratewright.operators.fuzzy import find_single_edit_pairs
from ratewright.scratch import materialize


def match_orphan_codes(landing: DataFrame, property_list: DataFrame) -> DataFrame:
    """Fuzzy-match each unlisted property code in ``landing`` against the property list.

    Spaces, hyphens and ASCII case are ignored. Candidates are exact matches (``distance`` 0) or,
    if there are none, codes at edit distance 1. An unmatched orphan gets one row with a null match.
    """
    code = col("property_code")
    listed_df = (
        property_list.filter(code.isNotNull())
        .select(code.alias("listed_code"), _normalise_code(code).alias("listed_clean"))
        .distinct()
    )
    unlisted_df = (
        landing.groupBy(code)
        .agg(count("*").alias("landing_rows"))
        .join(property_list, "property_code", "left_anti")
        .select(
            code.alias("orphan_code"),
            _normalise_code(code).alias("orphan_clean"),
            "landing_rows",
        )
    )
    orphans_df = materialize(
        unlisted_df.join(listed_df, col("orphan_clean") == col("listed_clean"), "left"),
        "orphans",
    )
    is_matched = col("listed_code").isNotNull()
    unmatched_df = orphans_df.filter(~is_matched).drop(*listed_df.columns)
    edit_pairs_df = find_single_edit_pairs(
        unmatched_df, "orphan_clean", listed_df, "listed_clean"
    )
    fuzzy_matches_df = unmatched_df.join(
        edit_pairs_df.join(listed_df, "listed_clean"), "orphan_clean", "left"
    )
    distance = (col("orphan_clean") != col("listed_clean")).cast("int")
    return (
        orphans_df.filter(is_matched)
        .unionByName(fuzzy_matches_df)
        .select(
            "orphan_code", "listed_code", distance.alias("distance"), "landing_rows"
        )
    )


def find_aliases(df: DataFrame, property_list: DataFrame) -> DataFrame:
    """Return the rows whose unlisted code matches exactly one listed code, adding ``listed_code``.

    Matching ignores spaces, hyphens and ASCII case.
    """
    code = col("property_code")
    by_normalised_code = property_list.groupBy(_normalise_code(code).alias("clean"))
    listed_df = by_normalised_code.agg(
        F.min(code).alias("listed_code"), F.max(code).alias("last_code")
    )
    unambiguous_df = listed_df.filter("listed_code = last_code").drop("last_code")
    matched_df = df.join(unambiguous_df, _normalise_code(code) == col("clean"))
    return matched_df.filter(code != col("listed_code")).drop("clean")


def identity_groups(property_list: DataFrame) -> DataFrame:
    """Group entries for the same hotel, using connected components over shared codes and names.

    Names match only within a market, ignoring ASCII case and extra spaces. ``group_id`` is the
    group's lowest line number, and ``current_code`` is its last non-null code in line order.
    """
    normalised_name = nullif(_normalise_name(col("property_name")), lit(""))
    entries_df = property_list.select(
        "line_no", "property_code", "market_code", normalised_name.alias("name")
    )

    def build_edges(*key_columns: str) -> DataFrame:
        # Link each entry to the first one with the same key to avoid generating all pairs.
        non_null_df = entries_df.dropna(subset=key_columns)
        first_lines_df = non_null_df.groupBy(*key_columns).agg(
            F.min("line_no").alias("first")
        )
        return join_aggregate(non_null_df, first_lines_df, key_columns).select(
            "line_no", "first"
        )

    edges_df = build_edges("property_code").unionByName(
        build_edges("market_code", "name")
    )
    components_df = connected_components(
        edges_df, "line_no", "first"
    ).withColumnRenamed("node", "line_no")
    members_df = entries_df.join(components_df, "line_no", "left").select(
        "line_no", "property_code", coalesce("root", "line_no").alias("group_id")
    )
    line_no_with_code = when(col("property_code").isNotNull(), col("line_no"))
    group_stats_df = members_df.groupBy("group_id").agg(
        count("*").alias("group_rows"),
        max_by("property_code", line_no_with_code).alias("current_code"),
    )
    enriched_df = join_aggregate(members_df, group_stats_df, ["group_id"])
    return enriched_df.select(*members_df.columns, "group_rows", "current_code")


def _normalise_code(code: Column) -> Column:
    return translate(code, string.ascii_lowercase + " -", string.ascii_uppercase)


def _normalise_name(name: Column) -> Column:
    lowercased = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_replace(trim(lowercased), " {2,}", " ")
