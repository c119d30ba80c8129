"""Test how the library configures and uses the caller's SparkSession."""

from functools import partial

import pytest

from estate_analytics.session import default_settings, run_in_parallel
from estate_analytics.sources.tables import read_landed
from tests.helpers import plan_of

CHOSEN = "spark.sql.files.minPartitionNum"
UNSET = "spark.sql.files.maxPartitionNum"


def test_default_settings_preserve_caller_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set(CHOSEN, "2")
    with pytest.raises(ZeroDivisionError), default_settings(
        session, {CHOSEN: "5", UNSET: "7"}
    ):
        assert (session.conf.get(CHOSEN), session.conf.get(UNSET)) == ("2", "7")
        raise ZeroDivisionError
    assert (session.conf.get(CHOSEN), session.conf.get(UNSET, None)) == ("2", None)


def test_parallel_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    try:
        actions = [partial(sc.getLocalProperty, "owner"), spark.range(3).count]
        assert run_in_parallel(spark, actions) == ["nightly", 3]
    finally:
        sc.setLocalProperty("owner", None)


@pytest.mark.parametrize("split_size", ["1k", "16k", "1g"])
def test_reading_landing_table_does_not_shuffle(spark, sample_folder, split_size):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    assert "Exchange" not in plan_of(read_landed(session, sample_folder, "csv"))
