"""Build the star schema, gated by data quality checks."""

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit

from ratewright.functions.dates import timestamp_literal, utc_now
from ratewright.operators.frames import create_local_df, union_all
from ratewright.plans import models
from ratewright.plans.refresh import LOOKBACK_DAYS, refresh_fact
from ratewright.quality.suite import CheckSuite
from ratewright.schemas import CHECK_REPORT_SCHEMA, LONG, TEXT, schema
from ratewright.session import run_concurrently
from ratewright.sinks.views import register_view
from ratewright.sinks.warehouse import Warehouse, exclusive
from ratewright.sizing import sized_tasks

log = logging.getLogger(__name__)

MODELS = (
    "staging",
    "daily_rates_filled",
    "fct_daily_rates",
    "dim_date",
    "dim_property",
    "dim_duration_band",
)


class ChecksFailedError(RuntimeError):
    """Raised when a build fails one or more data quality checks."""


@dataclass
class BuildResult:
    """The output of a build: its ``models`` by name and one result row per executed check."""

    spark: SparkSession
    models: dict[str, DataFrame] = field(default_factory=dict)
    results: list[Row] = field(default_factory=list)

    @property
    def suite(self) -> CheckSuite:
        """The check suite for the built models, which can also retrieve the failing rows."""
        return CheckSuite(self.models)

    @property
    def failures(self) -> list[Row]:
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failures

    def run_checks(self, model_names: Iterable[str]) -> None:
        """Check the given models concurrently, collecting only one row of counts per check."""

        def check_model(name: str) -> list[Row]:
            with sized_tasks(self.spark, self.models[name].count(), scans=True):
                return self.suite.report(name).collect()

        for model_results in run_concurrently(
            self.spark, *(partial(check_model, name) for name in model_names)
        ):
            self.results += model_results

    def check_report(self) -> DataFrame:
        return create_local_df(self.spark, self.results, CHECK_REPORT_SCHEMA).coalesce(
            1
        )

    def status(self, model: str) -> str:
        """Return the model's status: ``passed``, ``failed`` or ``skipped``."""
        if model not in self.models:
            return "skipped"
        return (
            "failed"
            if any(result.model == model for result in self.failures)
            else "passed"
        )

    def summary(self) -> DataFrame:
        """Return each ``model`` with its ``status`` and ``row_count`` (null if skipped)."""
        model_summaries = [
            self.models[name].agg(
                lit(name).alias("model"),
                lit(self.status(name)).alias("status"),
                count("*").alias("row_count"),
            )
            for name in MODELS
            if name in self.models
        ]
        skipped_rows = [
            (name, self.status(name), None)
            for name in MODELS
            if name not in self.models
        ]
        summary_schema = schema(model=TEXT, status=TEXT, row_count=LONG)
        return union_all(
            [
                *model_summaries,
                create_local_df(self.spark, skipped_rows, summary_schema),
            ]
        )

    def describe_failures(self) -> str:
        return "; ".join(
            f"{result.model}.{result.column_name} {result.check_name}: {result.violations}"
            for result in self.failures
        )

    def raise_on_failure(self) -> None:
        if not self.passed:
            raise ChecksFailedError(f"failed data checks: {self.describe_failures()}")


@exclusive
def build_marts(
    warehouse: Warehouse,
    landing: DataFrame | None = None,
    properties: DataFrame | None = None,
    *,
    force: bool = False,
    lookback_days: int = LOOKBACK_DAYS,
    full_refresh: bool = False,
) -> BuildResult:
    """Overwrite the dimensions, refresh the fact table, record check results and register views.

    ``landing`` and ``properties`` default to the warehouse tables. If landing or staging fails a
    check, downstream models are skipped and their tables are left unchanged, unless ``force`` is
    set. Failed checks do not raise; see ``BuildResult.raise_on_failure``.
    """
    spark = warehouse.spark
    use_stored_landing = landing is None
    if use_stored_landing:
        landing = warehouse.landing.read()
    if properties is None:
        properties = warehouse.properties.read()
    staging = models.stage_landing(landing)
    build = BuildResult(spark, {"landing": landing, "staging": staging})

    steps = {
        "dim_property": lambda: warehouse.dim_property.replace(
            models.dim_property(properties)
        ),
        "dim_duration_band": lambda: warehouse.dim_duration_band.replace(
            models.dim_duration_band(spark)
        ),
    }
    build.results += build.suite.input_report().collect()
    if build.passed or force:
        build.models["daily_rates_filled"] = models.daily_rates_filled(staging)
        steps["dim_date"] = lambda: warehouse.dim_date.replace(models.dim_date(staging))
        steps["fct_daily_rates"] = lambda: refresh_fact(
            warehouse,
            None if use_stored_landing else staging,
            lookback_days,
            full_refresh,
        )
    run_concurrently(spark, *steps.values())
    build.models.update({name: warehouse.marts[name].read() for name in steps})
    build.run_checks(steps)

    check_results = build.check_report().withColumn(
        "checked_at", timestamp_literal(utc_now())
    )
    warehouse.check_history.append(check_results, uuid.uuid4().hex)
    if not build.passed:
        log.warning("failed data checks: %s", build.describe_failures())
    sources = _view_sources(warehouse)
    for name in build.models:
        if use_stored_landing or name in steps:
            register_view(name, *sources[name])
        else:
            register_view(name, partial(build.models.get, name), None)
    return build


def register_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the warehouse's tables and models as views for ``spark.sql`` and return them.

    The views reflect this session's writes. Call this again to see another application's writes.
    """
    tables = {"properties": warehouse.properties, **warehouse.marts}
    missing_tables = [name for name, table in tables.items() if not table.exists()]
    sources = _view_sources(warehouse)
    return {
        name: register_view(name, *sources[name])
        for name in sources
        if name not in missing_tables
    }


def _view_sources(
    warehouse: Warehouse,
) -> dict[str, tuple[Callable[[], DataFrame], str]]:
    """Map each view name to its reader function and the path of its source table."""
    landing = warehouse.landing
    tables = {
        "landing": landing,
        "quarantine": warehouse.quarantine,
        "properties": warehouse.properties,
        "check_history": warehouse.check_history,
        "code_aliases": warehouse.code_aliases,
        **warehouse.marts,
    }
    return {name: (table.read, table.path) for name, table in tables.items()} | {
        "staging": (lambda: models.stage_landing(landing.read()), landing.path),
        "daily_rates_filled": (
            lambda: models.daily_rates_filled(landing.read()),
            landing.path,
        ),
    }
