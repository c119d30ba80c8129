"""Tests for gateway batch reads, streams and live views. Pages, URLs and credentials are synthetic."""

import base64
import io
import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.error import HTTPError

import pytest

from estate_analytics.entities import CUSTOMERS, PRICE_HISTORY
from estate_analytics.plans.gateway_views import define_gateway_views, profile_views
from estate_analytics.reports.demand import customers_per_city
from estate_analytics.sinks.catalog_entries import CatalogDatabase
from estate_analytics.sources import gateway, gateway_source
from estate_analytics.sources.gateway import PagedGateway
from estate_analytics.sources.gateway_source import (
    FORMAT,
    PageReadError,
    Collection,
    GatewaySource,
    iter_json_objects,
    register_gateway_format,
)
from estate_analytics.streaming.gateway import follow_collections
from tests.helpers import collect_rows, fail_after_write, fail_before_write

SECRET = "someone:made:up-password"


def serve_pages(folder, *pages, first=1):
    """Write pages of the given IDs plus a terminating empty page, and return their URL template."""
    for page_number, page in enumerate([*pages, []], first):
        body = (
            page if isinstance(page, str) else json.dumps([{"id": key} for key in page])
        )
        (folder / f"{page_number}.json").write_text(body)
    return f"{folder.as_uri()}/{{page}}.json"


@pytest.fixture
def http(monkeypatch):
    """Provide a function that mocks urlopen and returns the list of captured requests.

    The function takes a callback that maps a page number to a response body, or None for HTTP 401.
    """

    def install_mock(get_body):
        def fake_urlopen(request, timeout):
            sent_requests.append(request)
            _, _, page = request.full_url.partition("page=")
            if (body := get_body(int(page or 0))) is None:
                raise HTTPError(request.full_url, 401, "refused", {}, None)
            return io.BytesIO(body.encode())

        sent_requests = []
        monkeypatch.setattr(gateway, "urlopen", fake_urlopen)
        return sent_requests

    return install_mock


@pytest.mark.parametrize("characters", [1, 3, 1000])
def test_iter_json_objects_preserves_raw_text_for_any_chunk_size(
    monkeypatch, characters
):
    monkeypatch.setattr(gateway_source, "_CHARACTERS_PER_READ", characters)
    objects = ['{"a": 1.50, "b": "},{\\"]"}', "{}", '{"c": [{"é": 1e999}]}']
    assert (
        list(iter_json_objects(io.StringIO(" [\n" + " ,\r\n".join(objects) + "] \n")))
        == objects
    )
    assert list(iter_json_objects(io.StringIO("[ ]"))) == []
    for invalid_body in [
        "",
        "{}",
        "[{}",
        "[{},]",
        "[{}] x",
        "[{} {}]",
        "[1]",
        "[[]]",
        '[{"a": NaN}]',
    ]:
        with pytest.raises(ValueError):
            list(iter_json_objects(io.StringIO(invalid_body)))


@pytest.mark.parametrize("past_the_end", ["[]", None])
@pytest.mark.parametrize(
    ("known", "pages"), [(0, 0), (0, 1), (0, 6), (7, 7), (7, 100_000)]
)
def test_last_page_probes_logarithmic_number_of_new_pages(
    http, known, pages, past_the_end
):
    sent_requests = http(
        lambda n: "[{}]" if n <= pages else "[]" if n == pages + 1 else past_the_end
    )
    assert Collection("https://gateway.example/a").last_page(known) == pages
    probed_pages = [
        int(request.full_url.rpartition("=")[2]) for request in sent_requests
    ]
    assert (
        min(probed_pages) > known
        and len(set(probed_pages)) == len(probed_pages) <= 2 * pages.bit_length() + 1
    )


def test_http_error_is_not_treated_as_end_of_collection(http):
    http(lambda page: "[{}]" if page < 4 else None)
    with pytest.raises(PageReadError, match="page 4 is unreachable or refused"):
        Collection("https://gateway.example/a").last_page(0)


def test_url_that_ignores_page_number_is_rejected(spark, tmp_path):
    (tmp_path / "all.json").write_text('[{"id": 1}]')
    url = f"{tmp_path.as_uri()}/all.json#{{page}}"
    with pytest.raises(ValueError, match="ignores the page number"):
        Collection(url).last_page(0)
    with pytest.raises(ValueError, match="ignores the page number"):
        PagedGateway({"customers": url}, connections=2).pages(spark)


def test_unpaginated_url_is_requested_once_with_basic_auth(http, tmp_path, caplog):
    (tmp_path / "secret").write_text(SECRET + "\n")
    sent_requests = http(lambda _: json.dumps([{}] * 4_500))
    collection = Collection(
        "https://gateway.example/a", False, str(tmp_path / "secret")
    )
    reader = GatewaySource(collection.options()).reader(None)
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert [n for batch in batches for n in batch["position"].to_pylist()] == [
        *range(1, 4_501)
    ]
    (request,) = sent_requests
    token = request.unredirected_hdrs["Authorization"].removeprefix("Basic ")
    assert (request.full_url, base64.b64decode(token).decode()) == (
        collection.address,
        SECRET,
    )
    assert "password" not in caplog.text + str(collection.options())
    with pytest.raises(ValueError, match="credentials_file"):
        Collection(f"https://{SECRET}@gateway.example/a")


def test_batch_read_splits_pages_across_partitions(spark, tmp_path):
    register_gateway_format(spark)
    url = serve_pages(tmp_path, [1, 2], [3], [3], [4], [5])
    reader = spark.read.format(FORMAT).options(address=url, pages_per_task=2)
    assert collect_rows(
        reader.load().selectExpr("spark_partition_id()", "page", "position")
    ) == [
        (0, 1, 1),
        (0, 1, 2),
        (0, 2, 1),
        (1, 3, 1),
        (1, 4, 1),
        (2, 5, 1),
    ]
    (tmp_path / "2.json").write_text('[{"id": 3}, {"i')
    with pytest.raises(Exception, match="page 2 is unreadable"):
        reader.load().collect()


@pytest.mark.parametrize(("pages", "tasks"), [(40, 3), (5_000, 16), (100_000, 98)])
def test_large_backlog_is_not_over_partitioned(pages, tasks):
    reader = GatewaySource(
        Collection("https://gateway.example/a").options()
    ).streamReader(None)
    partitions = reader.partitions({"page": 7}, {"page": 7 + pages})
    assert [page for partition in partitions for page in partition.value] == [
        *range(8, 8 + pages)
    ]
    assert len(partitions) == tasks


def test_small_pages_are_combined_into_record_batches(http):
    http(lambda page: json.dumps([{"id": page}] * 3))
    collection = Collection("https://gateway.example/a", pages_per_task=700)
    reader = GatewaySource(collection.options()).streamReader(None)
    batches = list(reader.read(*reader.partitions({"page": 0}, {"page": 700})))
    assert [tuple(row.values()) for batch in batches for row in batch.to_pylist()] == [
        (page, position, f'{{"id": {page}}}')
        for page in range(1, 701)
        for position in (1, 2, 3)
    ]
    assert list(map(len, batches)) == [2_000, 100]


def test_restarted_stream_fetches_only_new_pages_without_gaps(spark, tmp_path):
    def run_stream(run_id):
        options = {
            "run": run_id,
            "pages_per_batch": 2,
            "credentials_file": str(tmp_path / "secret"),
        }
        ingested_df = follow_collections(
            spark, {"customers": url}, tmp_path / "out", **options
        )
        return sorted(
            collect_rows(ingested_df, "page", "position", "record_key", "run")
        )

    def corrupt_pages(*pages):
        for page in pages:
            (tmp_path / f"{page}.json").write_text("must not be asked for again")

    (tmp_path / "secret").write_text(SECRET)
    url = serve_pages(tmp_path, [1, "x"], [1.5], [None])
    expected = [(1, 1, "1", 1), (1, 2, "x", 1), (2, 1, "1.5", 1), (3, 1, None, 1)]
    assert run_stream(1) == expected

    corrupt_pages(1, 2, 3)
    serve_pages(tmp_path, '[{"id": 4}, ', [5], first=4)
    with pytest.raises(Exception, match="page 4 is unreadable"):
        run_stream(2)
    serve_pages(tmp_path, [4], [5], [6], first=4)
    with fail_before_write("customers_followed"), pytest.raises(
        Exception, match="Stopped"
    ):
        run_stream(3)
    with fail_after_write("customers_followed"), pytest.raises(
        Exception, match="Stopped"
    ):
        run_stream(4)
    corrupt_pages(4, 5)
    assert run_stream(5) == [*expected, (4, 1, "4", 4), (5, 1, "5", 4), (6, 1, "6", 5)]
    output_contents = (
        path.read_bytes() for path in Path(tmp_path, "out").rglob("*") if path.is_file()
    )
    assert not any(b"password" in content for content in output_contents)


def test_live_views_return_current_data_and_drops_cascade(spark, tmp_path):
    customers_path = tmp_path / "it's.json"
    prices_path = tmp_path / "prices.json"
    urls = {
        CUSTOMERS.name: f"file://{customers_path}",
        PRICE_HISTORY.name: prices_path.as_uri(),
    }
    define_gateway_views(
        spark, {CUSTOMERS.name: "https://former.example"}, database="live"
    )
    views = define_gateway_views(spark, urls, database="live")
    analyst_session = spark.newSession()
    register_gateway_format(analyst_session)
    query = "SELECT id, city, registration_date FROM live.customers_live"
    with pytest.raises(Exception, match="unreachable"):
        analyst_session.sql(query).collect()

    customers_path.write_text("[]")
    assert collect_rows(analyst_session.sql(query)) == []
    customers_path.write_text(
        """[{"id": "7", "city": "", "registration_date": "2025-02-30"}, {"id": 1e3},
            {"id": 7, "city": "Arn", "registration_date": "2024-02-29", "more": [1]}]"""
    )
    prices_path.write_text(
        """[{"_id": {"$oid": "a"}, "oracle_id": 7, "new_price": 1234567890.125},
            {"_id": "{\\"$oid\\": \\"b\\"}"}]"""
    )
    assert collect_rows(analyst_session.sql(query)) == [
        (7, "", None),
        (None, None, None),
        (7, "Arn", date(2024, 2, 29)),
    ]
    join_sql = "live.property_history_live JOIN live.customers_live ON oracle_id = id AND city = 'Arn'"
    analyst_session.sql(
        f"CREATE VIEW default.priced AS SELECT mongo_id, new_price FROM {join_sql}"
    )
    assert collect_rows(analyst_session.table("priced")) == [
        ("a", Decimal("1234567890.13"))
    ]
    assert collect_rows(profile_views(analyst_session, views)) == [
        ("customers", 3, 1, 19),
        ("property_history", 2, 1, 11),
    ]
    live_source = {CUSTOMERS.name: Collection(urls[CUSTOMERS.name], paged=False)}
    assert collect_rows(customers_per_city(analyst_session, live_source)) == [
        ("Arn", 1)
    ]

    analyst_session.sql(
        "CREATE VIEW live.any_priced AS SELECT EXISTS (SELECT * FROM priced) AS found"
    )
    catalog = CatalogDatabase(spark.newSession(), "live")
    assert catalog.drop("customers_gateway") == [
        "live.any_priced",
        "default.priced",
        "live.customers_live",
        "live.customers_gateway",
    ]
    assert catalog.drop("customers_gateway") == []
    assert catalog.drop("property_history_live") == ["live.property_history_live"]
