"""Parallel reads of a single file. The malformed and edge-case inputs are synthetic."""

import json
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from estate_analytics.entities import FEEDBACK, REVIEWS
from estate_analytics.plans.single_file_loads import import_single_csv, load_single_dump
from estate_analytics.session import run_in_parallel, is_broadcastable
from estate_analytics.sinks.filesystem import to_arrow_uri
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources.byte_ranges import CSV, JSON_ARRAY, read_record_chunks
from estate_analytics.sources.files import read_csv, read_documents
from estate_analytics.sources.single_files import (
    SingleFile,
    read_single_array,
    read_single_csv,
)
from estate_analytics.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    largest_partition_share,
    plan_of,
    collect_rows,
)

HEADER = "id,request_id,feedback_date,rating,comments"
TEXTS = [
    "",
    None,
    '"',
    f'\r\n{HEADER}\r\n9,9,,5,"x"\r\n',
    " é🏠\u2028\r",
    "\\",
    '\\\\"},{"_id":{"$oid":"x"}}],[',
    "\\" * 131 + '",\n',
    "\n",
]


def write_input_file(directory, text, name="file"):
    (directory / name).write_bytes(text.encode())
    return str(directory / name)


def run_cases_in_parallel(spark, check, cases):
    run_in_parallel(spark, [partial(check, *case) for case in enumerate(cases)])


def test_csv_records_are_independent_of_split_boundaries(spark, tmp_path):
    fields = [
        "" if text is None else '"' + text.replace('"', '""') + '"' for text in TEXTS
    ]
    lines = [HEADER, *(f"{n},,2024-02-29,-3,{field}" for n, field in enumerate(fields))]
    expected = [
        (n + 1, n, None, date(2024, 2, 29), -3, text) for n, text in enumerate(TEXTS)
    ]

    def check_case(index, case):
        text, range_bytes = case
        path = write_input_file(tmp_path, text, f"{index}")
        df = read_single_csv(spark, path, FEEDBACK, range_bytes=range_bytes)
        assert sorted(collect_rows(df)) == expected

    clean = "\r\n".join(lines) + "\r\n"
    messy = "\ufeff" + "\n\n\r\n".join(lines)
    run_cases_in_parallel(
        spark,
        check_case,
        [(clean, 1), (clean, 7), (clean, 10**6), (messy, 1), (messy, 50)],
    )


def test_json_documents_are_independent_of_split_boundaries(spark, tmp_path):
    documents = [
        {
            "_id": {"$oid": f"{n}"},
            "tags": [{}, [1, 2]],
            "review_date": "soon",
            "comment": text,
        }
        for n, text in enumerate(TEXTS)
    ]
    expected = [
        (n + 1, f"{n}", None, None, "soon", None, None, t) for n, t in enumerate(TEXTS)
    ]

    def check_case(index, case):
        text, range_bytes = case
        path = write_input_file(tmp_path, text, f"{index}")
        df = read_single_array(spark, path, REVIEWS, range_bytes=range_bytes)
        assert sorted(collect_rows(df)) == expected

    compact = json.dumps(documents, ensure_ascii=False, separators=",:")
    indented = (
        "\ufeff\r\n "
        + json.dumps(documents, indent="\t", separators=(" ,", " : "))
        + " \n"
    )
    run_cases_in_parallel(
        spark,
        check_case,
        [(compact, 1), (compact, 13), (indented, 2), (indented, 10**6)],
    )


def test_split_read_matches_unsplit_read(spark, tmp_path):
    texts = [f'line {n}\n"{n}", {"long " * (n == 77 and 9_000)}' for n in range(12_000)]
    lines = (
        f'{n},1,,5,"' + text.replace('"', '""') + '"' for n, text in enumerate(texts)
    )
    csv_path = write_input_file(tmp_path, "\n".join([HEADER, *lines]), "a b.csv")
    json_path = write_input_file(
        tmp_path, json.dumps([{"comment": text} for text in texts], indent=1)
    )
    for entity, path, read_unsplit in (
        (FEEDBACK, csv_path, read_csv),
        (REVIEWS, json_path, read_documents),
    ):
        split_df = read_table(spark, SingleFile(path), entity)
        assert largest_partition_share(split_df) < 0.25
        assert_same_rows(
            collect_rows(split_df),
            collect_rows(read_unsplit(spark, path, entity, multiline=True)),
        )


@pytest.mark.parametrize("dialect", [CSV, JSON_ARRAY], ids=["csv", "json"])
def test_large_byte_range_is_scanned_in_bounded_chunks(spark, tmp_path, dialect):
    def scan_with_size_limit(data, is_quoted):
        if len(data) > 2 << 20:
            raise MemoryError(f"{len(data)} bytes at once")
        return dialect.scan(data, is_quoted)

    texts = [(text or "") * (n % 50) for n in range(1_000) for text in TEXTS]
    texts[4_000] = '\\"},\n' * 200_000
    if dialect is CSV:
        chunks = ['1,"' + text.replace('"', '""') + '"\r\n' for text in texts]
    else:
        chunks = [
            "," + json.dumps({"a": [{"b": text}, 1], "c": 2}, indent=1)
            for text in texts
        ]
        chunks = ["[{}", *chunks, ",{}]"]
    path = write_input_file(tmp_path, "".join(chunks))
    chunks_df = read_record_chunks(
        spark, path, replace(dialect, scan=scan_with_size_limit), range_bytes=3 << 20
    )
    expected = [
        (n, chunk.encode(), n == len(chunks) - 1) for n, chunk in enumerate(chunks)
    ]
    assert sorted(collect_rows(chunks_df)) == expected


def test_large_file_is_not_broadcast(spark, tmp_path):
    path = write_input_file(
        tmp_path, f"{HEADER}\n" + f"1,1,,5,{'x' * 1_000}\n" * 30_000, "large.csv"
    )
    feedback_df = read_table(spark, SingleFile(path), FEEDBACK)
    requests_df = spark.range(10**12).toDF("request_id")
    assert "Broadcast" not in plan_of(feedback_df.join(requests_df, "request_id"))
    assert not is_broadcastable(feedback_df)


def test_files_without_records_return_no_rows(spark, tmp_path):
    assert import_single_csv(
        spark, write_input_file(tmp_path, HEADER + "\r\n"), FEEDBACK
    ).isEmpty()
    assert load_single_dump(
        spark, write_input_file(tmp_path, " [\n]"), REVIEWS, range_bytes=1
    ).isEmpty()


@pytest.mark.parametrize(
    ("load", "entity", "sound", "broken"),
    [
        (
            import_single_csv,
            FEEDBACK,
            f"{HEADER}\n1,,,,",
            [
                "",
                "a,b,c,d,e\n",
                f"{HEADER}\n1,2",
                f'{HEADER}\n1,,,,"cut',
                f'{HEADER}\n1,,,,5" x\n',
            ],
        ),
        (
            load_single_dump,
            REVIEWS,
            "[{}]",
            [
                "",
                '{"a":1,"b":2}',
                '[{}, {"a',
                "[{},{}",
                "[{},]",
                "[{}, 1]",
                "[{}], {}",
                "[{}{}]",
            ],
        ),
    ],
    ids=["csv", "json"],
)
def test_malformed_file_leaves_table_unchanged(
    spark, tmp_path, load, entity, sound, broken
):
    def assert_load_fails(index, text):
        with pytest.raises(
            Exception, match="header|record 1|not a JSON object|malformed"
        ):
            load(
                spark,
                write_input_file(tmp_path, text, f"{index}"),
                entity,
                output_dir,
                range_bytes=5,
            )

    output_dir = tmp_path / "out"
    load(spark, write_input_file(tmp_path, sound), entity, output_dir)
    run_cases_in_parallel(spark, assert_load_fails, broken)
    assert len(Warehouse.at(spark, output_dir).table(entity.name).versions()) == 1
    assert read_table(spark, Warehouse.at(spark, output_dir), entity).count() == 1


def test_unclosed_quote_fails_at_record_size_limit(spark, tmp_path):
    path = write_input_file(tmp_path, f'{HEADER}\n1,,,,"open\n' + "2,,,,x\n" * 20_000)
    with pytest.raises(Exception, match="too long"):
        read_record_chunks(spark, path, CSV, 10_000, longest_record=5_000).agg(
            F.max("piece")
        ).collect()


def test_paths_are_converted_to_arrow_uris(spark):
    assert to_arrow_uri(spark, "s3a://bucket/a b") == "s3://bucket/a%20b"
    assert to_arrow_uri(spark, "/data/file") == "file:///data/file"
    with pytest.raises(ValueError, match="ftp"):
        to_arrow_uri(spark, "ftp://host.example/file")
