"""Tests for the column expressions, using synthetic malformed values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estate_analytics.entities import AMOUNT, DATE, ID, INTEGER, TIME
from estate_analytics.functions.calendar import (
    to_epoch_seconds,
    format_iso_timestamp,
    truncate_to_hour,
    to_utc_timestamp_ntz,
)
from estate_analytics.functions.measures import amount_ratio, rounded_ratio
from estate_analytics.functions.parsing import (
    is_unsigned_amount,
    parse,
    parse_timestamp,
)


def evaluate(spark, expr_fn, inputs):
    df = spark.range(1).select(F.explode(F.lit(inputs)).alias("text"))
    return [value for (value,) in df.select(expr_fn(F.col("text"))).collect()]


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            ID,
            {"7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "+7", "7.0", "٧", "7L"],
        ),
        (INTEGER, {"-2147483648": -(2**31)}, ["2147483648", "1e3", "-"]),
        (
            AMOUNT,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "0" * 60 + "9": 0,
            },
            ["9999999999.995", "1e5", ".5", "5.", "1,5", "NaN"],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            ["2025-02-29", "2025-6-1", "2025-06", "0000-01-01", "2025-06-01T00:00:00"],
        ),
        (
            TIME,
            {"2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30)},
            [
                "2025-06-01T24:00:00",
                "2025-06-01T10:00:60",
                "2025-06-01 10:00:00",
                "2025-06-01",
            ],
        ),
    ],
)
def test_parse_accepts_only_one_format_per_type(spark, kind, accepted, refused):
    valid_text = next(iter(accepted))
    refused = [
        *refused,
        "",
        f" {valid_text}",
        f"{valid_text} ",
        f"{valid_text}\n",
        None,
    ]
    parsed = evaluate(spark, lambda col: parse(col, kind), [*accepted, *refused])
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_is_unsigned_amount_rejects_negative_zero(spark):
    results = evaluate(spark, is_unsigned_amount, ["0", "7.5", "-0", "7\n"])
    assert results == [True, True, False, False]


@pytest.mark.parametrize(
    ("total", "count", "expected"),
    [
        ("2.01", 2, Decimal("1.01")),
        ("-2.01", 2, Decimal("-1.01")),
        ("4999999999.99", 10**12, Decimal("0.00")),
        ("9999999999990000000000", 10**12, Decimal("9999999999.99")),
        ("0", 0, None),
    ],
)
def test_rounded_ratio_rounds_half_up_without_double_rounding(
    spark, total, count, expected
):
    def compute_ratio(col):
        return rounded_ratio(col.cast("decimal(38,2)"), F.lit(count).cast("long"))

    assert evaluate(spark, compute_ratio, [total]) == [expected]


def test_amount_ratio_is_identical_for_equivalent_fractions(spark):
    def compute_one_third(col):
        return amount_ratio(col.cast(AMOUNT), col.cast(AMOUNT) * 3)

    assert set(
        evaluate(spark, compute_one_third, ["0.10", "0.07", "1234.56", "19.99"])
    ) == {1 / 3}


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    def derive_time_fields(col):
        ts = parse_timestamp(col)
        return F.struct(
            truncate_to_hour(ts), to_epoch_seconds(ts) % 86400, format_iso_timestamp(ts)
        )

    assert evaluate(spark, derive_time_fields, ["2025-03-09T02:30:05"]) == [
        (datetime(2025, 3, 9, 2), 9005, "2025-03-09T02:30:05")
    ]


def test_to_utc_timestamp_ntz_returns_utc_wall_clock_time(spark):
    timestamps = evaluate(
        spark,
        lambda col: to_utc_timestamp_ntz(col.cast("timestamp")),
        ["2025-11-02T06:30:00Z"],
    )
    assert timestamps == [datetime(2025, 11, 2, 6, 30)]
