"""Look up reports, jobs and their output tables by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from estate_analytics.entities import ENTITIES
from estate_analytics.models import (
    listing_price,
    networks,
    price_index,
    review_tone,
    segments,
)
from estate_analytics.plans import (
    asking_prices,
    budget_trend,
    city_resolution,
    colocation,
    csv_import,
    customer_history,
    double_imports,
    dumps,
    exports,
    federated,
    field_inventory,
    gateway_ingest,
    gateway_upserts,
    home_city_facts,
    layers,
    link_backfill,
    price_periods,
    reconciliation,
    rules,
    snapshot,
    spellings,
    summary_refresh,
    view_catalog,
    visit_funnel,
)
from estate_analytics.reports import (
    audits,
    consolidation,
    demand,
    documents,
    estimates,
    market,
    olap,
    people,
    source_views,
    star,
)
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.streaming import activity, bursts, feedback, prices, requests

REPORTS = (
    source_views,
    demand,
    consolidation,
    star,
    olap,
    documents,
    market,
    people,
    audits,
    estimates,
)
IMPORTS = (csv_import, rules, gateway_ingest, gateway_upserts, dumps, snapshot)
REPAIRS = (
    reconciliation,
    field_inventory,
    link_backfill,
    spellings,
    city_resolution,
    double_imports,
)
BUILDS = (federated, layers, view_catalog, colocation, summary_refresh, exports)
HISTORIES = (
    customer_history,
    home_city_facts,
    asking_prices,
    price_periods,
    budget_trend,
    visit_funnel,
)
STREAMS = (activity, bursts, prices, feedback, requests)
MODELS = (networks, price_index, listing_price, review_tone, segments)
MODULES = (*REPORTS, *IMPORTS, *REPAIRS, *BUILDS, *HISTORIES, *STREAMS, *MODELS)

UPSERT_TABLES = (
    activity.event_table,
    activity.hourly_table,
    activity.untimed_event_table,
    activity.session_table,
    bursts.burst_table,
    prices.latest_price_table,
    feedback.match_table,
    requests.change_log_table,
)


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the module that require only ``(spark, source)``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _required_parameters(function) == ["spark", "source"]
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all reports and jobs, keyed by name."""
    return {
        name: job for module in MODULES for name, job in get_module_jobs(module).items()
    }


def get_all_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return only the reports, which are read-only and can therefore be registered as views."""
    return {
        name: report
        for module in REPORTS
        for name, report in get_module_jobs(module).items()
    }


def read_output(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current rows of a table written by a batch or streaming job."""
    if name in ENTITIES:
        df = warehouse.read(warehouse.spark, ENTITIES[name])
        return df.drop(*(column for column in df.columns if column.startswith("_")))
    table = warehouse.table(name)
    upsert_tables = (open_table(warehouse) for open_table in UPSERT_TABLES)
    return next(
        (candidate for candidate in upsert_tables if candidate.table == table), table
    ).read()


def _required_parameters(function: Callable[..., object]) -> list[str]:
    signature = inspect.getfullargspec(function)
    return signature.args[: len(signature.args) - len(signature.defaults or ())]
