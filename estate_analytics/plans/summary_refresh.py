"""Incrementally maintain the request summary by customer city.

The summary aggregates a join, and a delivery (one batch of changes) can affect both sides. For a
changed request, the old row is retracted and the new row added, updating its customer's partial
aggregate. Each customer whose aggregate or row changed is then retracted from the old location and
added to the new one. Relocating a customer thus moves one aggregate row and reads no requests.

Gateway pages do not report deletes, and a page can be lost. A sync repairs both cases: it compares
the stored tables with full snapshots by row hash and applies the diff as an additional delivery.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.entities import (
    CUSTOMERS,
    ID,
    INTEGER,
    REQUESTS,
    TEXT,
    TIME,
    Entity,
    build_schema,
)
from estate_analytics.operators.differences import REMOVED, diff_tables
from estate_analytics.operators.tallies import (
    ROWS,
    mean_of,
    negate_aggregates,
    reaggregate,
    rollup,
    pre_aggregate,
    aggregate_column_types,
    total_rows,
)
from estate_analytics.plans.gateway_upserts import (
    get_merge_target,
    filter_newer_records,
)
from estate_analytics.session import run_in_parallel
from estate_analytics.sinks.keyed import KeyedTable, id_range_bucket
from estate_analytics.sinks.scratch import ScratchDir
from estate_analytics.sinks.warehouse import (
    DELETED,
    Output,
    Warehouse,
    quarantine_table_name,
)
from estate_analytics.sources.json_pages import (
    parse_deliveries,
    get_latest_records,
    get_rejected_records,
)
from estate_analytics.sources.tables import (
    Source,
    filter_by_channel,
    read_landed,
    read_table,
)

_SUMMARY = "request_summary"
_HOME = ["country", "city"]
_FILE = ["file_id", "fetched_at"]
_TALLY = aggregate_column_types("max_budget")
_SUMMARY_SCHEMA = build_schema(
    {"delivery": INTEGER, "level": TEXT, "country": TEXT, "city": TEXT, **_TALLY}
)
_DELIVERED_FILES = build_schema(
    {"file_id": ID, "fetched_at": TIME, "delivery": INTEGER}
)
_SYNCS = build_schema({"delivery": INTEGER, "as_of": TIME})


class UnsafeSyncError(RuntimeError):
    """Raised when a snapshot cannot be applied safely. The summary and its tables are unchanged."""


def request_summary_incremental_refresh(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Apply each day's new customer and request pages to the stored request summary.

    Delivery 0 is the initial load of the source tables, which only the first run reads. Pages that
    were already applied are skipped, and late-arriving pages for a past day form a separate
    delivery. Returns the state of the summary after each delivery.
    """
    summary = StoredSummary(Warehouse.at(spark, output))
    if not summary.next_delivery():
        summary.start(source)
    summary.finish_sync()
    with ScratchDir(spark) as scratch:
        files = read_landed(spark, source, "gateway", CUSTOMERS, REQUESTS)
        pages = scratch.keep(files.join(summary.enrol(files), _FILE), "delivery")
        for (number,) in sorted(pages.select("delivery").distinct().collect()):
            summary.apply(pages.filter(F.col("delivery") == number), number)
    return summary.history()


def request_summary_sync(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    as_of: datetime | str | None = None,
    max_removed_share: float = 0.5,
) -> DataFrame:
    """Reconcile the stored request summary with full snapshots, retracting rows missing from them.

    The source, such as a database or a gateway, holds all customers and requests at ``as_of``,
    which defaults to the fetch time of the latest applied page. Rows written by later pages are
    kept. Earlier pages that arrive after the sync are skipped, so they cannot restore deleted rows.

    A misconfigured source can look like a truncated table, so the sync is rejected if a table would
    lose more than ``max_removed_share`` of its rows. ``request_summary_<table>_corrections`` lists
    the latest sync's inserts, updates and deletes. For a new output, the snapshots become
    delivery 0. Returns the state of the summary after each delivery.
    """
    summary = StoredSummary(Warehouse.at(spark, output))
    as_of = None if as_of is None else datetime.fromisoformat(str(as_of))
    if summary.next_delivery():
        summary.finish_sync()
        summary.sync(source, as_of, max_removed_share)
    else:
        summary.start(source, as_of)
    return summary.history()


class StoredSummary:
    """Persisted state: the summary, merged customers and requests, and per-customer aggregates.

    Delivery ``n`` writes version ``n`` of every table. A table's delta depends only on itself and
    on tables that are written after it, so an interrupted delivery can safely be retried.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._files = warehouse.table(f"{_SUMMARY}_files")
        self._summary = warehouse.table(_SUMMARY)
        self._quarantine = warehouse.table(quarantine_table_name(_SUMMARY))
        agg_table = warehouse.table(f"{_SUMMARY}_by_customer")
        self._tallies = KeyedTable(
            agg_table, {"id": ID, **_TALLY}, ["id"], place=id_range_bucket("id")
        )
        self._merged = {
            entity: get_merge_target(warehouse, entity)
            for entity in (CUSTOMERS, REQUESTS)
        }
        self._syncs = warehouse.table(f"{_SUMMARY}_syncs")
        self._corrections = {
            entity: warehouse.table(f"{_SUMMARY}_{entity.name}_corrections")
            for entity in self._merged
        }

    def next_delivery(self) -> int:
        """Return the number of the first delivery that is not fully applied."""
        next_versions = [target.table.next_number() for target in self._merged.values()]
        if max(next_versions) > self._summary.next_number():
            raise FileExistsError(
                "another job has written customers or requests to this output"
            )
        return min(next_versions)

    def start(self, source: Source, as_of: datetime | None = None) -> None:
        """Write delivery 0 from full snapshots, which supersede pages fetched up to ``as_of``."""
        if as_of:
            self._log_sync(0, as_of)
        snapshots = {
            entity: read_table(self._spark, source, entity).to(
                build_schema(target.columns)
            )
            for entity, target in self._merged.items()
        }
        with ScratchDir(self._spark) as scratch:
            aggs = scratch.keep(_by_customer(snapshots[REQUESTS]))
            self._write(
                0, _join_customer_location(aggs, snapshots[CUSTOMERS]), aggs, snapshots
            )

    def enrol(self, files: DataFrame) -> DataFrame:
        """Assign new files to one ``delivery`` per day, and return all pending files.

        The assignment is persisted first, so new files cannot alter an interrupted delivery.
        """
        files = files.select(*_FILE)
        manifest = self._files.read(_DELIVERED_FILES)
        new_files = files.join(manifest, _FILE, "left_anti")
        day = F.col("fetched_at").cast("date")
        if days := new_files.agg(F.collect_set(F.unix_date(day))).first()[0]:
            last_delivery = max(
                _get_max_value(manifest, "delivery") or 0, self.next_delivery() - 1
            )
            number = last_delivery + F.array_position(
                F.lit(sorted(days)), F.unix_date(day)
            )
            assigned = new_files.withColumn("delivery", number.cast(INTEGER))
            self._files.append(assigned, self._files.next_number())
        is_pending = F.col("delivery") >= self.next_delivery()
        pending = self._files.read(_DELIVERED_FILES).filter(is_pending)
        if missing := pending.join(files, _FILE, "left_anti").first():
            raise LookupError(
                f"file {missing.file_id} of unfinished delivery {missing.delivery} is gone"
            )
        return pending

    def apply(self, pages: DataFrame, number: int) -> None:
        """Merge one delivery's pages, reading only the affected stored rows."""
        is_after_sync = _fetched_after(self._last_sync("as_of"))
        with ScratchDir(self._spark) as scratch:

            def parse_pages(entity: Entity) -> tuple[DataFrame, DataFrame]:
                parsed = scratch.keep(
                    parse_deliveries(
                        filter_by_channel(pages, "gateway", entity), entity
                    )
                )
                incoming = get_latest_records(parsed, entity).filter(is_after_sync)
                upserts = scratch.keep(
                    filter_newer_records(incoming, self._merged[entity])
                )
                return upserts.withColumn(DELETED, F.lit(False)), get_rejected_records(
                    parsed
                )

            (customers, rejected_customers), (requests, rejected_requests) = (
                run_in_parallel(
                    self._spark,
                    [partial(parse_pages, entity) for entity in (CUSTOMERS, REQUESTS)],
                )
            )
            self._quarantine.append(
                rejected_customers.unionByName(rejected_requests), number
            )
            self._change(number, customers, requests, scratch)

    def sync(
        self, source: Source, as_of: datetime | None, max_removed_share: float
    ) -> None:
        """Diff the stored tables against the source and apply the result as the next delivery.

        The diff is persisted first, so an interrupted sync resumes with the same rows.
        """
        number = self.next_delivery()
        manifest = self._files.read(_DELIVERED_FILES)
        last_delivery, last_fetch = manifest.agg(
            F.max("delivery"), F.max("fetched_at")
        ).first()
        if (last_delivery or 0) >= number:
            raise UnsafeSyncError(
                f"delivery {number} is unfinished; run the refresh first"
            )
        synced_at = self._last_sync("as_of")
        as_of = as_of or max(filter(None, (last_fetch, synced_at)), default=None)
        if synced_at and as_of < synced_at:
            raise UnsafeSyncError(
                f"tables of {as_of} are older than the applied ones of {synced_at}"
            )

        with ScratchDir(self._spark) as scratch:

            def compute_diff(entity: Entity) -> DataFrame:
                stored = self._merged[entity].read()
                snapshot = scratch.keep(read_table(self._spark, source, entity))
                diff = scratch.keep(
                    _corrections(stored, snapshot, entity, as_of, scratch)
                )
                removed_count = diff.filter(F.col("outcome") == REMOVED).count()
                if removed_count and removed_count > max_removed_share * (
                    total := stored.count()
                ):
                    raise UnsafeSyncError(
                        f"{entity.name} would lose {removed_count} of {total} rows"
                    )
                return diff

            diffs = run_in_parallel(
                self._spark, [partial(compute_diff, entity) for entity in self._merged]
            )
            writes = zip(self._corrections.values(), diffs, strict=True)
            run_in_parallel(
                self._spark, [partial(table.replace, diff) for table, diff in writes]
            )
        self._log_sync(number, as_of)
        self.finish_sync()

    def finish_sync(self) -> None:
        """Apply the stored corrections if their delivery is still pending."""
        if (
            number := self._last_sync("delivery")
        ) is None or number < self.next_delivery():
            return
        customers, requests = (
            table.read(build_schema({**self._merged[entity].columns, "outcome": TEXT}))
            .withColumn(DELETED, F.col("outcome") == REMOVED)
            .drop("outcome")
            for entity, table in self._corrections.items()
        )
        with ScratchDir(self._spark) as scratch:
            self._change(number, customers, requests, scratch)

    def history(self) -> DataFrame:
        """Return the summary after each ``delivery``, at city, country and overall ``level``."""
        return (
            self._summary.read(_SUMMARY_SCHEMA)
            .groupBy("delivery", "level", *_HOME)
            .agg(total_rows("total_requests"), mean_of("max_budget", "avg_max_budget"))
        )

    def _log_sync(self, number: int, as_of: datetime | None) -> None:
        entry = {"delivery": F.lit(number), "as_of": _timestamp_literal(as_of)}
        entry_df = self._spark.range(0, 1, 1, 1).withColumns(entry).to(_SYNCS)
        self._syncs.append(entry_df, self._syncs.next_number())

    def _last_sync(self, column: str) -> int | datetime | None:
        return (
            _get_max_value(self._syncs.read(_SYNCS), column)
            if self._syncs.next_number()
            else None
        )

    def _change(
        self,
        number: int,
        customers: DataFrame,
        requests: DataFrame,
        scratch: ScratchDir,
    ) -> None:
        """Apply customer and request changes as delivery ``number``.

        A deleted customer's aggregate is kept, since the requests count again if the id reappears.
        """
        old_requests = self._merged[REQUESTS].read_touched(requests, REQUESTS.key)
        agg_deltas = _by_customer(_drop_deleted(requests)).unionByName(
            negate_aggregates(_by_customer(old_requests))
        )
        affected = scratch.keep(agg_deltas.unionByName(customers.select("id"), True))
        old_aggs, old_customers = scratch.keep_all(
            table.read_touched(affected, "id")
            for table in (self._tallies, self._merged[CUSTOMERS])
        )
        new_aggs = reaggregate(old_aggs.unionByName(affected), ["id"])
        new_customers = old_customers.join(customers, "id", "left_anti").unionByName(
            _drop_deleted(customers)
        )
        delta = _join_customer_location(new_aggs, new_customers).unionByName(
            negate_aggregates(_join_customer_location(old_aggs, old_customers))
        )
        self._write(number, delta, new_aggs, {CUSTOMERS: customers, REQUESTS: requests})

    def _write(
        self,
        number: int,
        delta: DataFrame,
        aggs: DataFrame,
        rows: Mapping[Entity, DataFrame],
    ) -> None:
        level = F.lit(["city", "country", "all"])[F.bit_count("grouping_id")]
        delta_rollup = rollup(
            delta, _HOME, [F.sum(name).alias(name) for name in _TALLY], True
        )
        previous = self._summary.read(_SUMMARY_SCHEMA).filter(
            F.col("delivery") == number - 1
        )
        combined = previous.unionByName(
            delta_rollup.withColumn("level", level), allowMissingColumns=True
        )
        updated = reaggregate(combined, ["level", *_HOME]).withColumn(
            "delivery", F.lit(number)
        )
        self._summary.append(
            updated.filter(F.col(ROWS) > 0).to(_SUMMARY_SCHEMA), number
        )
        self._tallies.upsert(aggs.to(build_schema(self._tallies.columns)), number)
        upserts = [
            partial(self._merged[entity].upsert, rows[entity], number)
            for entity in rows
        ]
        run_in_parallel(self._spark, upserts)


def _corrections(
    stored: DataFrame,
    snapshot: DataFrame,
    entity: Entity,
    as_of: datetime | None,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each differing row with its ``outcome`` and new values, or old values if removed."""
    differences = diff_tables(
        stored.select(*entity.columns), snapshot, [entity.key], scratch
    )
    rows = differences.withColumn("row", F.coalesce("after", "before")).select(
        "row.*", "outcome"
    )
    newer_keys = stored.filter(F.col("fetched_at") > _timestamp_literal(as_of)).select(
        entity.key
    )
    return rows.join(newer_keys, entity.key, "left_anti")


def _timestamp_literal(value: datetime | None) -> Column:
    """Cast from a string, since Spark would apply the session time zone to a datetime literal."""
    return F.lit(value and value.isoformat()).cast(TIME)


def _fetched_after(as_of: datetime | None) -> Column:
    return F.col("fetched_at") > _timestamp_literal(as_of) if as_of else F.lit(True)


def _get_max_value(rows: DataFrame, column: str) -> int | datetime | None:
    return rows.agg(F.max(column)).first()[0]


def _drop_deleted(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(DELETED)).drop(DELETED)


def _by_customer(requests: DataFrame) -> DataFrame:
    valid_requests = requests.filter(F.col("max_budget") >= 0).dropna(
        subset="customer_id"
    )
    return pre_aggregate(
        valid_requests, [F.col("customer_id").alias("id")], "max_budget"
    )


def _join_customer_location(aggs: DataFrame, customers: DataFrame) -> DataFrame:
    return aggs.join(customers.select("id", *_HOME), "id")
