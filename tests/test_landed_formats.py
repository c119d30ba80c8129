"""Test the JSON and CSV readers against the standard library. Malformed inputs are synthetic."""

import csv
import io
import json
import random
from decimal import Decimal
from functools import partial

from pyspark.sql import functions as F

from estate_analytics.entities import AMOUNT, ID, REVIEWS, TEXT
from estate_analytics.sources.csv_records import parse_csv_records
from estate_analytics.sources.json_pages import (
    parse_deliveries,
    explode_pages,
    parse_json_table,
    build_object_schema,
    parse_pages,
    get_rejected_records,
)
from tests.helpers import make_df, collect_rows


def make_files_df(spark, bodies):
    rows = [("any", file_id, body) for file_id, body in enumerate(bodies)]
    return make_df(spark, rows, "entity string, file_id long, body string")


def expected_status(body):
    def reject_constant(constant):
        raise ValueError(constant)

    if body is None:
        return "missing", 0
    try:
        page = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "invalid", 0
    if not isinstance(page, list) or not all(
        isinstance(element, dict) for element in page
    ):
        return "invalid", 0
    return "ok" if page else "empty", len(page)


def test_page_status_matches_strict_json_parser(spark):
    valid = (
        '[{"id": -1.5e3, "t": "a\\"7, ]\\\\", "n": [0, {"x": null}]}, {}, {"id": true}]'
    )
    bodies = [
        None,
        "",
        " \n",
        "[]",
        " [\r\n] ",
        "null",
        "{}",
        "[[]]",
        '["{}"]',
        "[{},null]",
        "[1]",
    ]
    bodies += [
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
        "[{}],null",
        "[{}],null]",
        "[{},]",
        "[{'id':1}]",
    ]
    bodies += [
        '[{"id":NaN}]',
        '[{"id":01}]',
        "[{1:2}]",
        '[{"id":"\t"}]',
        '[{"n":"\\x"}]',
    ]
    bodies += [valid[:pos] for pos in range(len(valid) + 1)]
    bodies += [valid[:pos] + valid[pos + 1 :] for pos in range(len(valid))]
    for char in '"],0-\\':
        bodies += [valid[:pos] + char + valid[pos:] for pos in range(len(valid))]

    expected = {body: expected_status(body) for body in bodies}
    for schema in (build_object_schema(["id", "t"]), None):
        pages = parse_pages(make_files_df(spark, bodies), schema).collect()
        assert {
            bodies[page.file_id]: (page.status, page.records) for page in pages
        } == expected


def test_json_numbers_are_parsed_from_their_literal_text(spark):
    literals = [
        "9007199254740993",
        "12345678.905",
        '"12.5"',
        "1e5",
        "7.0",
        "0.0001",
        "true",
        "[1]",
    ]
    body = (
        "["
        + ",".join(f'{{"id": {literal}, "price": {literal} }}' for literal in literals)
        + "]"
    )
    parsed_df = parse_json_table(
        make_files_df(spark, [body]), {"id": ID, "price": AMOUNT}
    ).orderBy("position")
    assert collect_rows(parsed_df, "id", "price") == [
        (9007199254740993, None),
        (None, Decimal("12345678.91")),
        (None, Decimal("12.50")),
        (None, None),
        (None, 7),
        (None, 0),
        (None, None),
        (None, None),
    ]


def test_very_long_values_are_not_truncated(spark):
    text = 'line, "quoted" 12]\\\r\n🏠 ' * 40_000
    page = json.dumps([{"comment": text}])
    files_df = make_files_df(spark, [page, page[:-9]])
    parsed_df = parse_json_table(files_df, {"comment_text": TEXT}).orderBy("file_id")
    assert collect_rows(parsed_df, "status", "comment_text") == [
        ("ok", text),
        ("invalid", None),
    ]

    escaped = text.replace('"', '""')
    records_df = parse_csv_records(make_files_df(spark, [f'a,b\n1,"{escaped}"']))
    assert collect_rows(records_df, "fields") == [(["1", text],)]


def test_csv_records_match_stdlib_csv_reader(spark):
    rng = random.Random(3)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "🏠", " ", "\0"]
    bodies = [None, "", "\n\n", "a,b", "a,b\r\n\r\n", '\na\n""\n,\n \n']
    for _ in range(300):
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(num_fields)
            ]
            for num_fields in rng.choices(range(4), k=5)
        )
        bodies.append(buffer.getvalue().removesuffix(rng.choice(["", line_ending])))

    expected = []
    for file_id, body in enumerate(bodies):
        records = [
            record
            for record in csv.reader(io.StringIO(body or "", newline=""))
            if record
        ]
        expected += [
            (file_id, [field or None for field in record]) for record in records[1:]
        ]
    records_df = parse_csv_records(make_files_df(spark, bodies)).orderBy(
        "file_id", "position"
    )
    assert collect_rows(records_df, "file_id", "fields") == expected


def test_quote_in_unquoted_field_does_not_merge_records(spark):
    records_df = parse_csv_records(
        make_files_df(spark, ['a,b\n1,5" nail\n2,3" nail\n'])
    ).orderBy("position")
    assert collect_rows(records_df, "fields") == [
        (["1", '5" nail'],),
        (["2", '3" nail'],),
    ]


def test_raw_records_preserve_source_values(spark):
    body = r"""[ {"x": 5, "y": [1, "2", {"z": null}], "5": "5", "t": "a\n\"1\", \u00e9 $1 \\"},
        {"big": 123456789012345678901234567890.123456789, "e": -1.50E+400 , "ok": true}, {} ]"""
    pages_df = parse_pages(make_files_df(spark, [body]), verbatim=lambda _: F.lit(True))
    records = collect_rows(explode_pages(pages_df).orderBy("position"), "record")
    parse_lossless = partial(json.loads, parse_float=Decimal)
    assert [parse_lossless(record) for (record,) in records] == parse_lossless(body)


def test_stringified_object_id_is_rejected_as_key(spark):
    documents = [
        {"_id": {"$oid": "a"}},
        {"_id": ' {"$oid": "b"}', "extra": 1},
        {"_id": "c"},
    ]
    files_df = make_files_df(spark, [json.dumps(documents)]).withColumn(
        "fetched_at", F.lit(None)
    )
    deliveries_df = parse_deliveries(files_df, REVIEWS).orderBy("position")
    assert collect_rows(deliveries_df, "mongo_id") == [("a",), (None,), (None,)]
    assert [
        json.loads(row.record) for row in get_rejected_records(deliveries_df).collect()
    ] == documents[1:]
