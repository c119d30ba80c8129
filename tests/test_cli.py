"""End-to-end tests for the command-line interface."""

import pytest

from estate_analytics import catalog
from estate_analytics.cli import main
from estate_analytics.entities import build_schema
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.streaming.prices import latest_price_table
from tests.helpers import collect_rows


def test_list_describes_every_job(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    assert all(f"  {name}: " in listing for name in catalog.get_all_jobs())


def test_imported_files_are_available_to_reports_and_sql(spark, tmp_path, capsys):
    csv_path = tmp_path / "landing" / "csv" / "customers" / "new.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("header\n1,,,,,2030-01-01,,Arn\n2,,,,,2030-01-09,,Arn\n")
    landing_dir, store_dir, reports_dir = (
        str(tmp_path / name) for name in ("landing", "store", "reports")
    )

    main(
        [
            "run",
            "customers_csv_import",
            "--source",
            f"landing:{landing_dir}",
            "--output",
            store_dir,
        ]
    )
    assert "|Arn |2 " in capsys.readouterr().out

    source_args = ["--source", "/nowhere", "--table", f"customers=output:{store_dir}"]
    option_args = ["--option", "today=2030-01-10", "--option", "days=3"]
    main(
        [
            "run",
            "v_recent_customers",
            *source_args,
            *option_args,
            "--output",
            reports_dir,
        ]
    )
    assert collect_rows(
        Warehouse.at(spark, reports_dir).table("v_recent_customers").read(), "id"
    ) == [(2,)]

    query = "SELECT sum(id * nr_clienti) n FROM customers JOIN customers_per_city USING (city)"
    main(["sql", query, *source_args])
    assert "|6  |" in capsys.readouterr().out


def test_sql_reads_streaming_table_with_upserts_applied(spark, tmp_path, capsys):
    prices_table = latest_price_table(Warehouse.at(spark, tmp_path))
    for batch_id in range(2):
        batch_df = spark.sql(f"SELECT 1 AS property_id, {70 + batch_id} AS changes")
        prices_table.upsert(batch_df.to(build_schema(prices_table.columns)), batch_id)
    query = "SELECT sum(changes) n FROM latest_prices"
    main(["sql", query, "--source", "/nowhere", "--output", str(tmp_path)])
    assert "|71 |" in capsys.readouterr().out


def test_obsolete_lists_only_superseded_and_abandoned_directories(
    spark, tmp_path, capsys
):
    warehouse = Warehouse.at(spark, tmp_path)
    tables = [warehouse.table("numbers"), warehouse.export("numbers")]
    for table in tables * 2:
        table.replace(spark.range(1))
    abandoned = "00000001-from-0-0"
    in_progress = "00000002-from-0-0"
    for name in (abandoned, in_progress, "notes"):
        (tmp_path / "numbers" / name).mkdir()

    main(["obsolete", str(tmp_path)])
    expected = {
        f"{tmp_path}/numbers/{abandoned}",
        *(table.versions()[0].path for table in tables),
    }
    assert set(capsys.readouterr().out.splitlines()) == expected


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["no_such_job"], "no job named no_such_job"),
        (
            ["recent_requests", "--option", "weeks=2"],
            "options of recent_requests are: today, days",
        ),
        (["recent_requests", "--table", "clients=/data"], "expected NAME=LOCATION"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--source", "/data"])
    assert message in capsys.readouterr().err


def test_report_joins_single_file_with_unpaginated_endpoint(spark, tmp_path, capsys):
    (tmp_path / "all.csv").write_text(
        "id,request_id,feedback_date,rating,comments\n1,7,,4,\n"
    )
    (tmp_path / "all.json").write_text('[{"request_id": 7, "property_type": "Loft"}]')
    feedback_args = ["--table", f"request_feedback=single:{tmp_path}/all.csv"]
    request_args = ["--table", f"property_requests=whole:{tmp_path.as_uri()}/all.json"]
    report_name = "view_analitic_olap_rating_per_property_type"
    main(["run", report_name, "--source", "/nowhere", *feedback_args, *request_args])
    assert "|Loft|1|4.00|" in capsys.readouterr().out.replace(" ", "")


def test_follow_ingests_paginated_gateway(spark, tmp_path, capsys):
    for page, body in enumerate(['[{"id": 1}, {"id": 2}]', "[]"], 1):
        (tmp_path / f"customers-{page}").write_text(body)
    url_template = tmp_path.as_uri() + "/{table}-{page}"
    main(["follow", url_template, "customers", "--output", f"{tmp_path}/out"])
    assert "|customers|2|" in capsys.readouterr().out.replace(" ", "")


def test_single_file_import_applies_validation_rules(
    spark, make_source, tmp_path, capsys
):
    path = tmp_path / "all.csv"
    source = make_source(property_requests=[{}])
    path.write_text(
        "id,request_id,feedback_date,rating,comments\n1,1,,4,\n2,1,,9,\n3,8,,4,\n"
    )
    main(
        [
            "import",
            f"request_feedback={path}",
            "--source",
            source,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "|request_feedback|1|2|" in capsys.readouterr().out.replace(" ", "")
