"""Each report and job against the plain SQL that states its result."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from importlib import import_module
from importlib.util import find_spec
from unittest import mock

import pytest

from estate_analytics import catalog
from estate_analytics.functions.calendar import REPORTING_DATE
from estate_analytics.operators import joins
from tests.helpers import (
    assert_same_rows,
    assert_same_ordered_rows,
    collect_rows,
    run_sql,
)


def _iter_jobs_with_sql():
    for module in catalog.MODULES:
        if find_spec(f"{module.__name__}_sql"):
            statements = vars(import_module(f"{module.__name__}_sql"))
            for name, job in catalog.get_module_jobs(module).items():
                if name.upper() in statements:
                    yield name, (job, statements[name.upper()])


JOBS_WITH_SQL = dict(_iter_jobs_with_sql())
ORDERED_JOBS = [
    "v_top_cities_by_requests",
    "popular_types_per_city",
    "property_price_evolution_view",
    "olap_monthly_city_reviews_view",
    "federated_monthly_city_reviews",
    "price_dump_top_increases",
    "top_price_increases",
    "recent_price_changes",
    "recent_insights",
]


@pytest.fixture(scope="module")
def results(spark, request, sample_folder, odd_folder, empty_folder):
    """The selected cases, run side by side: on tiny tables one job keeps only one core busy.

    The odd tables are treated as large ones, so that nothing is broadcast and hot keys are salted.
    """
    folders = {"sample": sample_folder, "odd": odd_folder, "empty": empty_folder}

    def run(name, tables):
        job, statement = JOBS_WITH_SQL[name]
        session = spark.newSession()
        if tables == "odd":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        if name == "view_catalog_publish":
            job = partial(job, database=f"{tables}_tables", today=REPORTING_DATE)
        if name == "colocated_demand_tables":
            job = partial(job, database=f"{tables}_buckets")
        result = job(session, folders[tables])
        return (result.columns, collect_rows(result)), run_sql(
            folders[tables], statement
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == test_result_equals_sql.__name__
    ]
    with mock.patch.object(joins, "SAMPLED_SHARE", 1.0):
        pool = ThreadPoolExecutor(5)
        yield {
            (case["name"], case["tables"]): pool.submit(run, **case)
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_equals_sql(results, name, tables):
    (columns, rows), (expected_columns, expected_rows) = results[name, tables].result()
    assert columns == expected_columns
    assert rows or tables == "empty"
    if name in ORDERED_JOBS:
        assert_same_ordered_rows(rows, expected_rows)
    else:
        assert_same_rows(rows, expected_rows)
