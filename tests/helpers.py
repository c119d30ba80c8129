"""Helpers for building small test inputs and comparing results."""

import json
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from estate_analytics.entities import ENTITIES
from estate_analytics.sinks.warehouse import Table


def write_parquet_file(path, name, rows):
    """Write one Parquet file for a table. Missing keys are derived from the 1-based row number."""
    entity = ENTITIES[name]
    keyed_rows = [
        {
            entity.key: document_id(row_number) if entity.is_collection else row_number,
            **row,
        }
        for row_number, row in enumerate(rows, 1)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(keyed_rows, to_arrow_schema(entity.schema)), path
    )


def write_tables(folder, **tables):
    for name, rows in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def records(columns, *values):
    """Build row dicts from whitespace-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def document_id(number):
    return f"{number:024x}"


def make_landed_file(channel, entity, body, hour=0, **columns):
    """Build a landed file row. A list ``body`` is serialized as JSON."""
    return {
        "channel": channel,
        "entity": entity,
        "fetched_at": datetime(2025, 7, 1, hour),
        "body": json.dumps(body) if isinstance(body, list) else body,
        **columns,
    }


def make_df(spark, rows, ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema))


def collect_rows(frame, *columns):
    """Collect the rows as tuples, preserving their order."""
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def sort_rows(rows):
    def sort_key(value):
        return value is None, f"{value:.6e}" if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    assert_same_ordered_rows(sort_rows(actual), sort_rows(expected))


def assert_same_ordered_rows(actual, expected):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    assert actual == [tuple(map(approx_if_float, row)) for row in expected]


def run_sql(folder, query):
    """Run a DuckDB query against a source folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(frame, folder, query):
    columns, expected = run_sql(folder, query)
    assert frame.columns == columns
    assert_same_rows(collect_rows(frame), expected)


def read_exported_documents(output, name):
    """Read the documents of an export's current version, in file and line order."""
    folder = Path(output, "exports", name)
    files = sorted((folder / (folder / "_CURRENT").read_text()).glob("part-*.json"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def simulate_large_data(spark, partitions=16):
    """Return a new session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return session


def largest_partition_share(frame):
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size for _, size in collect_rows(frame.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def get_file_scans(frame):
    """Return the root paths and columns read by each file scan in the physical plan."""
    leaves = frame._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return [
        (
            scan.relation().location().rootPaths().mkString(","),
            scan.requiredSchema().fieldNames(),
        )
        for scan in scans
    ]


def count_scanned_rows(frame):
    """Count the rows output by the Parquet scans of an already collected DataFrame."""
    stack = [frame._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


class Stopped(Exception):
    """Raised to simulate a killed job."""


def fail_before_write(table_name):
    """Return a context manager that simulates a crash just before the table is written."""
    return _fail_on_write(table_name, lambda *args, **kwargs: None)


def fail_after_write(table_name):
    """Return a context manager that simulates a crash just after the table is written."""
    return _fail_on_write(table_name, Table.write)


def _fail_on_write(table_name, before_failure):
    original_write = Table.write

    def write_or_fail(table, *args, **kwargs):
        if Path(table.path).name != table_name:
            return original_write(table, *args, **kwargs)
        before_failure(table, *args, **kwargs)
        raise Stopped

    return mock.patch.object(Table, "write", write_or_fail)
