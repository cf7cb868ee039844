"""Registry of named reports that run against the warehouse tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratewright.analytics import competitors, gaps, markets, rates, sketches, vendors
from ratewright.learning import accuracy, anomalies, consensus, forecast, trends
from ratewright.learning.weekly_patterns import weekly_pattern_clusters
from ratewright.plans.refresh import find_drift
from ratewright.quality import properties, quarantine, totals
from ratewright.sinks.warehouse import Warehouse

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "vendor_totals": totals.vendor_totals,
    "outcome_totals": totals.outcome_totals,
    "incremental_drift": find_drift,
    "quarantine_spikes": quarantine.reject_spikes,
    "audit_sample": quarantine.audit_sample,
    "orphan_code_matches": properties.match_orphan_codes,
    "property_identity_groups": properties.identity_groups,
    "forward_fill": gaps.fill_per_vendor,
    "gap_runs": gaps.gap_runs,
    "stale_series": gaps.series_freshness,
    "daily_fill_rates": gaps.daily_fill_rates,
    "fill_error_by_age": gaps.fill_error_by_age,
    "late_arrival_profile": vendors.late_arrival_profile,
    "vendor_coverage": vendors.vendor_coverage,
    "vendor_pair_agreement": vendors.vendor_pair_agreement,
    "vendor_drift": vendors.vendor_drift,
    "vendor_leave_one_out": vendors.vendor_leave_one_out,
    "outlier_rates": rates.outlier_rates,
    "weekend_premium": rates.weekend_premium,
    "stay_length_rates": rates.stay_length_rates,
    "rolling_rates": rates.rolling_rates,
    "top_rate_movers": rates.top_rate_movers,
    "rate_level_shifts": rates.rate_level_shifts,
    "market_daily_rates": markets.market_daily_rates,
    "market_peak_periods": markets.market_peak_periods,
    "market_position": markets.market_position,
    "market_price_index": markets.market_price_index,
    "star_rollup": markets.star_rollup,
    "closest_competitors": competitors.closest_competitors,
    "competitor_groups": competitors.competitor_groups,
    "approx_rate_quantiles": sketches.rate_quantiles,
    "approx_vendor_overlap": sketches.vendor_overlap,
    "rate_trends": trends.rate_trends,
    "vendor_consensus": consensus.vendor_consensus,
    "weekly_pattern_clusters": weekly_pattern_clusters,
    "rate_anomaly_scores": anomalies.anomaly_scores,
    "rate_outlook": forecast.outlook,
    "rate_forecast": accuracy.scored_forecast,
    "learned_gap_fill": accuracy.scored_gap_fill,
    "new_property_rates": accuracy.scored_listing_rates,
    "model_accuracy": accuracy.rate_model_accuracy,
}


def run_report(warehouse: Warehouse, name: str, **settings: object) -> DataFrame:
    """Run a report from ``REPORTS``, injecting tables by parameter name and passing ``settings``."""
    tables = {
        "landing": warehouse.landing,
        "quarantine": warehouse.quarantine,
        "property_list": warehouse.properties,
        "stored_fact": warehouse.fact,
    }
    report_fn = REPORTS[name]
    required_tables = inspect.signature(report_fn).parameters.keys() & tables
    return report_fn(
        **{table: tables[table].read() for table in required_tables}, **settings
    )
