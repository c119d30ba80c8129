"""Test row-level table diffs and reconciliation."""

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from estate_analytics.entities import ACTIVITY, LISTING_STORE, LISTINGS
from estate_analytics.operators.differences import find_diff_candidates, diff_tables
from estate_analytics.plans.reconciliation import reconcile
from estate_analytics.plans.snapshot import (
    SnapshotMismatchError,
    listing_store_snapshot,
    save_tables,
)
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import Table, Warehouse
from estate_analytics.sources.tables import read_table, override_tables
from tests.helpers import assert_same_rows, make_df, collect_rows


@pytest.mark.parametrize("kind", ["long", "string"])
def test_table_diff_matches_dict_diff(spark, kind):
    rng = Random(5)
    values = [None, "", "a", "A", "a "]
    numbers = [-(2**63), 2**63 - 1, *range(-3_000, 3_000), *range(2**40, 2**40 + 3_000)]
    keys = [None, *(numbers if kind == "long" else map(str, numbers))]
    before = {key: (rng.choice(values), rng.choice(values)) for key in keys}
    before[None], after = ("a", None), {**before, None: (None, "a")}
    for key in [*keys[1:3], *rng.sample(keys[3:], 30)]:
        after[key] = (rng.choice(values), rng.choice(values))
        rng.choice([before, after, {}, {}]).pop(key, None)

    def expected_diff(key):
        if key not in before or key not in after:
            return key, "added" if key in after else "removed", None
        return (
            key,
            "changed",
            [
                name
                for name, old, new in zip("ab", before[key], after[key])
                if old != new
            ],
        )

    schema = f"row {kind}, a string, b string"
    dfs = [
        make_df(spark, [(key, *row) for key, row in rows_by_key.items()], schema)
        for rows_by_key in (before, after)
    ]
    with ScratchDir(spark) as scratch:
        diff_df = diff_tables(dfs[0], dfs[1].select("b", "a", "row"), ["row"], scratch)
        assert_same_rows(
            collect_rows(diff_df, "key.row", "outcome", "changed_columns"),
            [expected_diff(key) for key in keys if before.get(key) != after.get(key)],
        )


def test_only_mismatched_key_ranges_are_joined(spark):
    before_df = spark.range(1_000_000).withColumn("price", F.col("id") % 2)
    # Rows 10 and 11 swap prices, which row counts and sums alone would not detect.
    flipped_price = F.when(F.col("id").isin(10, 11, 777_777), 1 - F.col("price"))
    after_df = before_df.withColumn("price", F.coalesce(flipped_price, "price"))
    with ScratchDir(spark) as scratch:
        assert find_diff_candidates(before_df, after_df, ["id"], scratch).count() <= 100
        assert find_diff_candidates(before_df, before_df, ["id"], scratch).isEmpty()
        diff_df = diff_tables(before_df, after_df, ["id"], scratch)
        assert sorted(collect_rows(diff_df, "key.id")) == [(10,), (11,), (777_777,)]
        with pytest.raises(ValueError, match="price"):
            diff_tables(before_df, after_df.drop("price"), ["id"], scratch)


def test_reconcile_detects_source_price_change_since_snapshot(
    spark, odd_folder, tmp_path
):
    listing_store_snapshot(spark.newSession(), odd_folder, tmp_path)
    listings_df = read_table(spark, odd_folder, LISTINGS)
    snapshot = Warehouse.at(spark, tmp_path)
    updated_price = F.when(F.col("id") == 5, Decimal("7.77")).otherwise(F.col("price"))
    source = override_tables(
        odd_folder, {LISTINGS.name: listings_df.withColumn("price", updated_price)}
    )
    diff_df = reconcile(spark, snapshot, source, LISTING_STORE, tmp_path)
    assert collect_rows(diff_df) == [("real_estate", 5, "changed", "price")]
    saved_diff_df = snapshot.table("real_estate_differences").read()
    assert collect_rows(saved_diff_df, "before.price", "after.price") == [
        (listings_df.filter("id = 5").first().price, Decimal("7.77"))
    ]
    assert len(snapshot.table(LISTINGS.name).versions()) == 1


def test_reconcile_ignores_redelivered_events(spark, odd_folder):
    deduplicated_df = read_table(spark, odd_folder, ACTIVITY).distinct()
    assert reconcile(spark, odd_folder, deduplicated_df, [ACTIVITY]).isEmpty()


def test_snapshot_with_corrupted_prices_is_not_committed(
    spark, odd_folder, tmp_path, monkeypatch
):
    def corrupt_draft(table, df, version):
        return original_draft(table, df.withColumn("price", -F.col("price")), version)

    original_draft = Table.draft
    warehouse = Warehouse.at(spark, tmp_path)
    monkeypatch.setattr(Table, "draft", corrupt_draft)
    with pytest.raises(SnapshotMismatchError):
        save_tables(spark, odd_folder, warehouse, [LISTINGS])
    assert not warehouse.table(LISTINGS.name).versions()
