"""Test reads from databases, gateways, files and upstream job outputs, without opening any ports."""

import base64
import io
import json
import os
import uuid
from datetime import date, datetime
from decimal import Decimal
from urllib.error import HTTPError, URLError

import pytest
from pyspark.sql import functions as F

from estate_analytics import entities
from estate_analytics.entities import (
    CUSTOMERS,
    FEEDBACK,
    LANDED_FILES,
    LISTINGS,
    REVIEWS,
)
from estate_analytics.plans import gateway_ingest, snapshot, snapshot_sql
from estate_analytics.reports import documents, olap, olap_sql
from estate_analytics.sinks.documents import export_documents
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources import gateway
from estate_analytics.sources.database import Database, read_remote_table
from estate_analytics.sources.files import LandingFolder, read_csv, read_documents
from estate_analytics.sources.gateway import (
    Gateway,
    IncompleteReadError,
    PagedGateway,
    PageFetcher,
)
from estate_analytics.sources.tables import (
    SchemaMismatchError,
    check_schemas,
    read_landed,
    read_table,
    override_tables,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    document_id,
    make_landed_file,
    collect_rows,
    get_file_scans,
)

# Dummy test credentials.
USER, PASSWORD = "agent", "pässword-0"


@pytest.fixture(scope="module")
def database(spark, sample_folder, tmp_path_factory):
    """Load the sample listing store into Derby, which ships with Spark and runs in its JVM."""
    log_file = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_file))
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    credentials = {"user": USER, "password": PASSWORD}
    for entity in entities.LISTING_STORE:
        df = read_table(spark, sample_folder, entity).toDF(
            *map(str.upper, entity.columns)
        )
        df.write.jdbc(url, entity.name, properties=credentials)
    return Database(url, credentials, schema=USER, connections=3)


def test_database_snapshot_matches_folder_source(
    spark, database, sample_folder, tmp_path
):
    summary_df = snapshot.listing_store_snapshot(spark, database, tmp_path)
    assert_matches_sql(summary_df, sample_folder, snapshot_sql.LISTING_STORE_SNAPSHOT)
    for entity in entities.LISTING_STORE:
        view_df = spark.table(entity.view_name)
        assert view_df.schema.simpleString() == entity.schema.simpleString()
        assert_matches_sql(view_df, sample_folder, f"select * from {entity.name}")


def test_jdbc_read_is_partitioned_pushes_down_filters_and_hides_credentials(
    spark, database, capsys
):
    listings_df = read_table(spark, database, LISTINGS).filter(F.col("beds") > 2)
    listings_df.explain(extended=True)
    plan = capsys.readouterr().out
    assert listings_df.rdd.getNumPartitions() == 3
    assert "GreaterThan(BEDS,2)" in plan
    assert PASSWORD not in plan + repr(database)


@pytest.mark.parametrize(
    ("rows", "sizes"), [(0, []), (2, [1, 1]), (41, [11, 11, 11, 8])]
)
def test_outlier_key_does_not_skew_jdbc_partitions(spark, database, rows, sizes):
    keys_df = spark.range(rows).select(F.expr(f"if(id = 1, {2**40}, id - 5) AS ID"))
    keys_df.write.jdbc(database.url, f"keys_{rows}", properties=database.options)
    jdbc_df = read_remote_table(
        spark, database.url, f"keys_{rows}", "id", 4, database.options
    )
    assert_same_rows(collect_rows(jdbc_df), collect_rows(keys_df))
    assert sorted(
        collect_rows(jdbc_df.groupBy(F.spark_partition_id()).count())
    ) == list(enumerate(sizes))


def test_report_combines_database_and_gateway_sources(
    spark, database, sample_folder, tmp_path
):
    reviews = [
        {**row.asDict(), "_id": {"$oid": row.mongo_id}, "comment": row.comment_text}
        for row in read_table(spark, sample_folder, REVIEWS).collect()
    ]
    for page in (1, 2, 3):
        (tmp_path / f"{page}.json").write_text(json.dumps(reviews[page - 1 :: 3]))
    (tmp_path / "4.json").write_text("[]")
    paged_gateway = PagedGateway(
        {REVIEWS.name: tmp_path.as_uri() + "/{page}.json"}, connections=2
    )
    source = override_tables(database, {REVIEWS.name: paged_gateway})
    report_df = olap.olap_monthly_city_reviews_view(spark, source)
    assert_matches_sql(
        report_df, sample_folder, olap_sql.OLAP_MONTHLY_CITY_REVIEWS_VIEW
    )


def test_gateway_scan_continues_after_failed_page(spark, tmp_path):
    for page, body in {
        1: '[{"id": 7, "city": "Ké"}, {}]',
        2: "[]",
        4: '{"status": 503}',
    }.items():
        (tmp_path / f"{page}.json").write_text(body, encoding="utf-8")
    page_rows = [
        (page, CUSTOMERS.name, f"{tmp_path.as_uri()}/{page}.json")
        for page in (1, 2, 3, 4)
    ]
    pages_df = spark.createDataFrame(
        page_rows, "file_id long, entity string, address string"
    )
    source = Gateway(pages_df, PageFetcher(USER, PASSWORD, attempts=1), connections=2)
    scan_df = gateway_ingest.gateway_page_scan(spark, source, tmp_path / "out")
    assert_same_rows(
        collect_rows(scan_df, "file_id", "status", "records"),
        [(1, "ok", 2), (2, "empty", 0), (3, "missing", 0), (4, "invalid", 0)],
    )
    records_df = Warehouse.at(spark, tmp_path / "out").table("gateway_records").read()
    assert collect_rows(
        records_df.orderBy("position"), "file_id", "position", "record"
    ) == [
        (1, 1, '{"id":7,"city":"Ké"}'),
        (1, 2, "{}"),
    ]
    with pytest.raises(
        IncompleteReadError, match="page 3 is unreachable.*page 4 is unreadable"
    ):
        read_table(spark, source, CUSTOMERS)
    lenient_source = Gateway(pages_df, allow_gaps=True, connections=1)
    assert collect_rows(read_table(spark, lenient_source, CUSTOMERS), "id") == [(7,)]


@pytest.mark.parametrize(
    ("failures", "requests", "body"),
    [
        ([503, 429], 3, "[]"),
        ([None], 2, "[]"),
        ([401], 1, None),
        ([500, 500, 500], 3, None),
    ],
)
def test_transient_failures_are_retried(monkeypatch, caplog, failures, requests, body):
    url = f"https://gateway.example/customers?token={USER}"
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if len(sent_requests) > len(failures):
            return io.BytesIO(b"[]")
        status = failures[len(sent_requests) - 1]
        raise (
            HTTPError(url, status, PASSWORD, {}, None) if status else URLError(PASSWORD)
        )

    monkeypatch.setattr(gateway, "urlopen", fake_urlopen)
    fetcher = PageFetcher(USER, PASSWORD, first_pause_seconds=0)
    assert fetcher.fetch(1, url) == body
    assert len(sent_requests) == requests
    token = sent_requests[0].unredirected_hdrs["Authorization"].removeprefix("Basic ")
    assert base64.b64decode(token).decode() == f"{USER}:{PASSWORD}"
    assert not any(
        secret in caplog.text + repr(fetcher) for secret in (USER, PASSWORD, token)
    )


@pytest.mark.parametrize(
    "entity", [*entities.DEMAND_STORE, LISTINGS], ids=lambda e: e.name
)
def test_csv_round_trips_with_empty_strings_as_null(
    spark, odd_folder, tmp_path, entity
):
    df = read_table(spark, odd_folder, entity).replace("", None)
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(f"{tmp_path}/files", header=True, escape='"', **no_trim_options)
    assert_same_rows(
        collect_rows(read_csv(spark, f"{tmp_path}/files", entity)), collect_rows(df)
    )


def test_malformed_csv_values_become_null(spark, tmp_path):
    # The malformed values are synthetic.
    body = b"a,b,c,d,e\r\n1,1e2,2025-01-02,5,\r\n2,7,2025-02-30, 4,ok\r\n"
    (tmp_path / "f.csv").write_bytes(body)
    assert collect_rows(read_csv(spark, str(tmp_path), FEEDBACK)) == [
        (1, None, date(2025, 1, 2), 5, None),
        (2, 7, None, None, "ok"),
    ]


@pytest.mark.parametrize(
    "entity", entities.DOCUMENT_STORE, ids=lambda entity: entity.name
)
def test_exported_collections_round_trip(spark, odd_folder, tmp_path, entity):
    df = read_table(spark, odd_folder, entity)
    warehouse = Warehouse.at(spark, tmp_path)
    export_documents(df, warehouse, "all")
    (version,) = warehouse.export("all").versions()
    assert_same_rows(
        collect_rows(read_documents(spark, version.path, entity)), collect_rows(df)
    )


def test_reads_document_arrays_with_missing_ids(spark, tmp_path):
    (tmp_path / "d.json").write_text(
        '[\n {"new_price": 12345678.90},\n {"new_price": "ask"}\n]'
    )
    history_df = read_documents(
        spark, str(tmp_path), entities.PRICE_HISTORY, multiline=True
    )
    assert collect_rows(history_df, "mongo_id", "new_price") == [
        (None, Decimal("12345678.90")),
        (None, None),
    ]


def test_document_id_is_parsed_only_from_json_object(spark, tmp_path):
    ids = ['{"$oid": "ab"}', r'"{\"$oid\": \"cd\"}"', '"ef"', "7", "null"]
    (tmp_path / "d.json").write_text("\n".join(f'{{"_id": {value}}}' for value in ids))
    history_df = read_documents(spark, str(tmp_path), entities.PRICE_HISTORY)
    assert collect_rows(history_df, "mongo_id") == [("ab",), *[(None,)] * 4]


def test_landing_folder_assigns_file_ids_by_modification_time(spark, tmp_path):
    for name, mtime in {
        "dump/property_reviews/a.json": 120,
        "csv/customers/z é.csv": 60,
    }.items():
        file = tmp_path / name
        file.parent.mkdir(parents=True)
        file.write_text(f"é{mtime}", encoding="utf-8")
        os.utime(file, (mtime, mtime))
    assert collect_rows(
        read_table(spark, LandingFolder(tmp_path), LANDED_FILES).orderBy("file_id")
    ) == [
        (1, "csv", "customers", datetime(1970, 1, 1, 0, 1), "é60"),
        (2, "dump", "property_reviews", datetime(1970, 1, 1, 0, 2), "é120"),
    ]
    dumps_df = read_landed(
        spark, LandingFolder(tmp_path), "dump", REVIEWS, entities.ACTIVITY
    )
    assert collect_rows(dumps_df, "file_id", "body") == [(2, "é120")]
    assert [
        folder for folder, columns in get_file_scans(dumps_df) if "content" in columns
    ] == [f"file:{tmp_path}/dump/property_reviews"]
    assert read_landed(spark, LandingFolder(tmp_path), "gateway").isEmpty()


def test_reports_run_on_typed_ingest_output(spark, make_source, tmp_path):
    timestamps = ["2025-03-09T02:30:00", "2025-03-09T03:00:00", "soon"]
    page = [
        {"_id": {"$oid": document_id(n)}, "timestamp": ts}
        for n, ts in enumerate(timestamps)
    ]
    source = make_source(
        landed_files=[make_landed_file("gateway", "market_insights", page)]
    )
    gateway_ingest.gateway_market_ingest(spark, source, tmp_path)
    latest_df = documents.recent_insights(spark, Warehouse.at(spark, tmp_path))
    assert collect_rows(latest_df, "timestamp") == [
        (timestamps[1],),
        (timestamps[0],),
        (None,),
    ]


def test_schema_mismatches_are_reported_together(spark, sample_folder):
    customers_df = read_table(spark, sample_folder, CUSTOMERS).drop("email")
    source = override_tables(
        sample_folder, {CUSTOMERS.name: customers_df.withColumn("id", F.lit("1"))}
    )
    with pytest.raises(
        SchemaMismatchError, match="id is string, not bigint; .*email is missing"
    ):
        check_schemas(spark, source, entities.DEMAND_STORE)
