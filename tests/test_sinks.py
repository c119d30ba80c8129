"""Tests for output tables and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from estate_analytics.entities import FLAG, ID, TEXT, build_schema
from estate_analytics.sinks.keyed import DELETED, KeyedTable
from estate_analytics.sinks.scratch import ScratchDir, new_shared_temp_path
from estate_analytics.sinks.warehouse import Warehouse
from tests.helpers import assert_same_rows, make_df, collect_rows, count_scanned_rows


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse.at(spark, tmp_path / "odd [name] {1}*").table("numbers")


def test_failed_replace_preserves_previous_version(spark, table):
    table.replace(spark.range(3))
    fail_on_last_row = F.when(F.col("id") == 99, F.raise_error("stop")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100, numPartitions=4).select(fail_on_last_row.alias("id"))
        )
    assert table.read().count() == 3

    table.replace(spark.range(5))
    assert table.read().count() == 5


def test_replace_does_not_affect_existing_readers_or_unmanaged_files(spark, table):
    previous_df = table.replace(spark.range(3))
    unmanaged_file = Path(table.path, "notes.txt")
    unmanaged_file.write_text("keep me")
    table.replace(spark.range(5))
    assert previous_df.count() == 3
    assert unmanaged_file.exists()
    assert [version.number for version in table.current_versions()] == [1]


def test_partitioned_table_preserves_column_order_and_prunes_partitions(spark, table):
    df = spark.range(9, numPartitions=1).select((F.col("id") % 3).alias("part"), "id")
    filtered_df = table.replace(df, partition_by=["part"]).filter("part = 1")
    assert_same_rows(collect_rows(filtered_df), [(1, 1), (1, 4), (1, 7)])
    assert count_scanned_rows(filtered_df) == 3


def test_append_is_idempotent(spark, table):
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(collect_rows(table.read()), [(0,), (1,)])


def test_missing_table_reads_as_empty_with_schema_and_raises_without(table):
    assert collect_rows(table.read(build_schema({"id": ID}))) == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_appends_are_compacted_without_rewriting_older_versions(spark, table):
    for batch_id in range(17):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert_same_rows(
        collect_rows(table.read()), [(batch_id,) for batch_id in range(17)]
    )
    version_ranges = [
        (version.first, version.number) for version in table.current_versions()
    ]
    assert version_ranges == [(0, 7), (8, 15), (16, 16)]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, table):
    columns = {"key": ID, "text": TEXT}
    keyed_table = KeyedTable(table, columns, ["key"], place=F.col("key"))
    expected = {}
    batches = {
        0: [(1, "a", False), (2, "b", False), (None, "c", False)],
        1: [(1, None, False), (2, "b", True)],
        7: [],
        8: [(None, "c", True), (3, "d", False)],
        15: [(2, "back", False), (9, "never there", True)],
    }
    for batch_id, batch in batches.items():
        changes_df = make_df(
            spark, batch, build_schema({**columns, DELETED: FLAG}).toDDL()
        )
        keyed_table.upsert(changes_df, batch_id)
        keyed_table.upsert(changes_df.withColumn("text", F.lit("replayed")), batch_id)
        expected.update({key: (text, is_deleted) for key, text, is_deleted in batch})
        active_rows = [
            (key, text)
            for key, (text, is_deleted) in expected.items()
            if not is_deleted
        ]
        assert_same_rows(collect_rows(keyed_table.read()), active_rows)
    assert [version.number for version in table.current_versions()] == [7, 15]
    matched_df = keyed_table.read_touched(spark.range(1, 3).toDF("key"), "key")
    assert_same_rows(collect_rows(matched_df), [(1, None), (2, "back")])


@pytest.mark.parametrize("stride", [1, 7], ids=["one range", "too many ranges"])
def test_keyed_table_read_skips_pages_without_batch_keys(spark, table, stride):
    keyed_table = KeyedTable(table, {"id": ID}, ["id"], place=F.col("id"))
    keyed_table.upsert(spark.range(200_000, numPartitions=1), 0)
    batch_with_late_key_df = spark.range(190_000, 200_005, stride).union(
        spark.range(3, 4)
    )
    matched_df = keyed_table.read_touched(batch_with_late_key_df, "id")
    assert len(matched_df.collect()) == len(range(190_000, 200_000, stride)) + 1
    assert count_scanned_rows(matched_df) <= 40_000


def test_full_compaction_drops_tombstones(spark, table):
    keyed_table = KeyedTable(table, {"id": ID}, ["id"])
    keyed_table.upsert(spark.range(3), 0)
    keyed_table.upsert(spark.range(2).withColumn(DELETED, F.lit(True)), 7)
    assert collect_rows(table.read(), "id") == [(2,)]


def test_scratch_cleanup_removes_only_its_own_directory(spark):
    def get_scratch_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent.parent

    with ScratchDir(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with ScratchDir(spark) as inner:
            inner_dir = get_scratch_dir(inner.keep(spark.range(3)))
        assert inner_dir.parent == get_scratch_dir(outer_df).parent
        assert not inner_dir.exists()
        assert outer_df.count() == 3


def test_shared_temp_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    temp_path = new_shared_temp_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "job"
    )
    assert temp_path.startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_temp_path(make_cluster_session({}), "job")
