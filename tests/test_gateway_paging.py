"""Tests for reading full collections from paginated URLs, using synthetic valid and invalid pages."""

import json

import pytest

from estate_analytics.cli import main
from estate_analytics.plans.gateway_copy import copy_collections
from estate_analytics.plans.snapshot import demand_store_snapshot
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources.gateway import IncompleteReadError, PagedGateway
from estate_analytics.sources.tables import override_tables
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows


def serve_pages(folder, *pages):
    """Write the pages to files and return their URL template. None simulates an unreachable page."""
    folder.mkdir()
    for page_number, page in enumerate(pages, 1):
        if page is not None:
            (folder / str(page_number)).write_text(
                page if isinstance(page, str) else json.dumps(page)
            )
    return folder.as_uri() + "/{page}"


def test_each_collection_is_read_until_its_first_empty_page(spark, tmp_path):
    reviews = [{"_id": {"$oid": "x"}, "n": 1.5}, {"_id": "y"}, {"_id": {"$oid": [1]}}]
    customers_page = '[{"id": 1.50}, {"id": " 07"}, {"id": true}, {"id": {}}, {"id": null}, {"id": "true"}]'
    urls = {
        "property_requests": serve_pages(
            tmp_path / "a", *([{"request_id": n}] for n in range(9)), [], "["
        ),
        "property_reviews": serve_pages(
            tmp_path / "b", reviews, [], [{"after": "the end"}]
        ),
        "customers": serve_pages(tmp_path / "c", customers_page, []),
        "request_feedback": serve_pages(tmp_path / "d", []),
    }
    records_df = copy_collections(spark, PagedGateway(urls, connections=2))
    customer_keys = ["1.50", " 07", None, None, None, "true"]
    assert_same_rows(
        collect_rows(records_df.drop("record")),
        [("property_requests", n + 1, 1, str(n)) for n in range(9)]
        + [
            ("property_reviews", 1, n, key)
            for n, key in enumerate(["x", None, None], 1)
        ]
        + [("customers", 1, n, key) for n, key in enumerate(customer_keys, 1)],
    )
    review_rows = (
        records_df.filter("entity = 'property_reviews'").orderBy("position").collect()
    )
    assert [json.loads(row.record) for row in review_rows] == reviews


@pytest.mark.parametrize(
    ("bad", "fault"), [(None, "unreachable"), ('[{"id"', "unreadable")]
)
def test_failed_page_is_reported_and_previous_table_is_preserved(
    spark, tmp_path, bad, fault
):
    def run_copy(folder_name, *pages):
        gateway = PagedGateway(
            {"customers": serve_pages(tmp_path / folder_name, *pages)}, connections=2
        )
        copy_collections(spark, gateway, tmp_path / "out")

    run_copy("good", [{"id": 1}], [])
    with pytest.raises(IncompleteReadError, match=f"customers: page 3 is {fault}"):
        run_copy("bad", [{"id": 2}], [{"id": 3}], bad, [{"id": 4}], [])
    table = Warehouse.at(spark, tmp_path / "out").table("customers_records")
    assert collect_rows(table.read(), "record_key") == [("1",)]


def test_unreachable_gateway_preserves_previous_snapshot(spark, odd_folder, tmp_path):
    session = spark.newSession()
    demand_store_snapshot(session, odd_folder, tmp_path)
    unreachable_gateway = PagedGateway(
        {"customers": serve_pages(tmp_path / "dead")}, connections=1
    )
    with pytest.raises(IncompleteReadError, match="page 1"):
        demand_store_snapshot(
            session,
            override_tables(odd_folder, {"customers": unreachable_gateway}),
            tmp_path,
        )
    customers_df = Warehouse.at(spark, tmp_path).table("customers").read()
    assert_matches_sql(customers_df, odd_folder, "select * from customers")


def test_page_parameter_is_appended_to_url_without_placeholder():
    base_urls = {
        "customers": "https://gateway.example/c",
        "owners": "https://gateway.example/o?size=9",
    }
    assert list(PagedGateway(base_urls).addresses.values()) == [
        "https://gateway.example/c?page={page}",
        "https://gateway.example/o?size=9&page={page}",
    ]


def test_cli_reads_collection_from_url(spark, tmp_path, capsys):
    url = serve_pages(tmp_path / "customers", [{"id": 1}], [{"id": 2}, {"id": 1}], [])
    main(
        [
            "run",
            "customer_count",
            "--source",
            "/nowhere",
            "--table",
            f"customers=rest:{url}",
        ]
    )
    assert "|2 " in capsys.readouterr().out
