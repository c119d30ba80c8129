"""Fetch pages from a REST gateway in parallel on the executors."""

from __future__ import annotations

import base64
import logging
import time
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from http import HTTPStatus
from http.client import HTTPException
from itertools import takewhile
from typing import BinaryIO, TypeVar
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from estate_analytics.entities import LANDED_FILES, Entity
from estate_analytics.operators.joins import union_all
from estate_analytics.sinks.warehouse import Warehouse
from estate_analytics.sources.json_pages import (
    parse_latest_records,
    page_error_reason,
    parse_pages,
)
from estate_analytics.sources.tables import filter_by_channel

log = logging.getLogger(__name__)

Answer = TypeVar("Answer")

# An endpoint that returns records for this page is ignoring the page number.
IMPOSSIBLE_PAGE = 2**31 - 1
# Batch size doubles up to this many pages per connection, which bounds requests past the last page.
_LARGEST_WAVE = 64
_PAGES_NAMED = 20


class IncompleteReadError(RuntimeError):
    """Raised when pages of a collection cannot be fetched or parsed."""

    def __init__(self, entity: str, pages: list[Row]):
        reasons = {"missing": "unreachable or refused", "invalid": "unreadable"}
        messages = [
            f"page {page.page} is {reasons[page.status]}"
            for page in pages[:_PAGES_NAMED]
        ]
        super().__init__(
            f"{entity}: {', '.join(messages)}"
            + ", and more" * (len(pages) > len(messages))
        )


@dataclass(frozen=True)
class PageFetcher:
    """Fetches pages with retries. Credentials are sent only in a header, and never on redirects."""

    user: str | None = field(default=None, repr=False)
    password: str = field(default="", repr=False)
    timeout_seconds: float = 30.0
    attempts: int = 3
    first_pause_seconds: float = 0.5

    def fetch(self, page: int, address: str) -> str | None:
        """Return the response body, or None on failure. Logs the page number, never the URL."""

        def read_body() -> str:
            with urlopen(
                self._request(address), timeout=self.timeout_seconds
            ) as response:
                return response.read().decode("utf-8-sig")

        return self._with_retries(page, read_body)

    def open(self, page: int, address: str) -> BinaryIO | None:
        """Like ``fetch``, but return the response as a stream."""
        timeout = self.timeout_seconds
        return self._with_retries(
            page, lambda: urlopen(self._request(address), timeout=timeout)
        )

    def _with_retries(
        self, page: int, send_request: Callable[[], Answer]
    ) -> Answer | None:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                return send_request()
            except HTTPError as error:
                # A 404 is common past the last page of a collection, so it is not logged.
                if error.code != HTTPStatus.NOT_FOUND:
                    log.warning("page %d: HTTP status %d", page, error.code)
                if error.code < 500 and error.code != HTTPStatus.TOO_MANY_REQUESTS:
                    break
            except (OSError, HTTPException, ValueError) as error:
                if isinstance(getattr(error, "reason", None), FileNotFoundError):
                    break
                log.warning("page %d: %s", page, type(error).__name__)
        return None

    def _request(self, address: str) -> Request:
        request = Request(address, headers={"Accept": "application/json"})
        if self.user is not None:
            token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode(
                "ascii"
            )
            request.add_unredirected_header("Authorization", f"Basic {token}")
        return request


@dataclass(frozen=True)
class Gateway:
    """Reads a fixed list of pages as ``landed_files``, or as an entity's latest records.

    ``pages`` has the columns ``file_id``, ``entity`` and ``address``. Pages are fetched once, on
    first use, and persisted to shared storage because a repeated request may return different data.
    """

    pages: DataFrame
    fetcher: PageFetcher = PageFetcher()
    connections: int = 16
    allow_gaps: bool = False

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Return the raw pages, including failed ones, or the typed records of one entity.

        A failed page would silently drop records, so it raises unless ``allow_gaps`` is set.
        """
        if entity is LANDED_FILES:
            return self._landed
        files = filter_by_channel(self._landed, "gateway", entity)
        if not self.allow_gaps:
            if files.isEmpty():
                raise LookupError(f"the gateway lists no page of {entity.name}")
            failed_df = parse_pages(files).where(page_error_reason().isNotNull())
            status_df = failed_df.select(
                F.col("file_id").alias("page"), "status"
            ).orderBy("page")
            if failed_pages := status_df.take(_PAGES_NAMED + 1):
                raise IncompleteReadError(entity.name, failed_pages)
        return parse_latest_records(files, entity)

    @cached_property
    def _landed(self) -> DataFrame:
        responses = read_rest_json(self.pages, self.fetcher, self.connections)
        table = Warehouse.at(self.pages.sparkSession, None).table(LANDED_FILES.name)
        return table.replace(responses, partition_by=["entity"])


class PagedGateway:
    """Reads paginated collections of unknown length, each from its own endpoint.

    ``addresses`` maps table names to URLs. The 1-based page number replaces ``{page}`` in the URL,
    or is otherwise added as the ``page`` query parameter. Only an empty array ends a collection.
    Pages are fetched once, on first use, in batches of parallel requests.
    """

    def __init__(
        self,
        addresses: Mapping[str, str],
        fetcher: PageFetcher = PageFetcher(),
        connections: int = 16,
    ):
        self.addresses = {
            name: ensure_page_placeholder(address)
            for name, address in addresses.items()
        }
        self._fetcher = fetcher
        self._connections = connections
        self._pages: DataFrame | None = None

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Return the pages as ``landed_files``, or the latest version of each entity record."""
        if entity is LANDED_FILES:
            return self.pages(spark)
        if entity.name not in self.addresses:
            raise LookupError(f"the gateway has no address for {entity.name}")
        return parse_latest_records(
            filter_by_channel(self.pages(spark), "gateway", entity), entity
        )

    def pages(self, spark: SparkSession) -> DataFrame:
        """Return every ``page`` before its collection's end, or raise ``IncompleteReadError``."""
        if self._pages is None:
            self._pages = self._fetch_all(spark)
        return self._pages

    def _fetch_all(self, spark: SparkSession) -> DataFrame:
        table = Warehouse.at(spark, None).table(LANDED_FILES.name)
        started_at = _utc_now()
        end_pages, numbers = {}, range(1, self._connections + 1)
        while unfinished := [name for name in self.addresses if name not in end_pages]:
            requests = union_all(
                self._listed(spark, name, numbers) for name in unfinished
            )
            fetched = read_rest_json(
                requests, self._fetcher, self._connections, started_at
            )
            batch_id = table.next_number()
            written = table.write(fetched, batch_id, first=batch_id).withColumn(
                "page", self._page()
            )
            parsed = parse_pages(written.withColumn("sum", F.crc32("body")))
            statuses = parsed.select("entity", "page", "status", "sum").collect()
            for name in unfinished:
                entity_pages = sorted(row for row in statuses if row.entity == name)
                if end_page := _find_first_empty_page(name, entity_pages):
                    end_pages[name] = end_page
                elif (
                    len(entity_pages) > 1
                    and len({page.sum for page in entity_pages}) == 1
                ):
                    self._check_paging(name, entity_pages[0].sum)
            batch_size = min(2 * len(numbers), _LARGEST_WAVE * self._connections)
            numbers = range(numbers.stop, numbers.stop + batch_size)
        end_page_map = F.map_from_arrays(
            F.lit(list(end_pages)), F.lit(list(end_pages.values()))
        )
        pages = table.read(LANDED_FILES.schema).withColumn("page", self._page())
        return pages.where(F.col("page") < end_page_map[F.col("entity")])

    def _check_paging(self, name: str, checksum: int) -> None:
        """Raise if the endpoint ignores the page number, which would make pagination loop forever.

        Identical pages may just be duplicates, so confirm by requesting an out-of-range page.
        """
        address = self.addresses[name].replace("{page}", str(IMPOSSIBLE_PAGE))
        if (
            zlib.crc32((self._fetcher.fetch(IMPOSSIBLE_PAGE, address) or "").encode())
            == checksum
        ):
            raise ValueError(
                f"the address of {name} ignores the page number; read it unpaged"
            )

    def _listed(self, spark: SparkSession, name: str, numbers: range) -> DataFrame:
        """Build page requests. File ids increase by page and are interleaved across collections."""
        page = F.col("id")
        entity_index = list(self.addresses).index(name)
        address = F.replace(
            F.lit(self.addresses[name]), F.lit("{page}"), page.cast("string")
        )
        return spark.range(numbers.start, numbers.stop, numPartitions=1).select(
            (page * len(self.addresses) + entity_index).alias("file_id"),
            F.lit(name).alias("entity"),
            address.alias("address"),
        )

    def _page(self) -> Column:
        return F.floor(F.col("file_id") / len(self.addresses))


def ensure_page_placeholder(address: str) -> str:
    """Return the URL, adding a ``page`` query parameter if it has no ``{page}`` placeholder."""
    if "{page}" in address:
        return address
    return address + ("&" if "?" in address else "?") + "page={page}"


def _find_first_empty_page(entity: str, pages: list[Row]) -> int | None:
    """Return the number of a batch's first empty page, if any. Failures after it are ignored."""
    preceding = list(takewhile(lambda page: page.status != "empty", pages))
    if failed_pages := [page for page in preceding if page.status != "ok"]:
        raise IncompleteReadError(entity, failed_pages)
    return pages[len(preceding)].page if len(preceding) < len(pages) else None


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def read_rest_json(
    pages: DataFrame,
    fetcher: PageFetcher,
    connections: int,
    started_at: datetime | None = None,
) -> DataFrame:
    """Fetch page URLs into ``landed_files`` rows. Failed pages get a null body.

    All pages of a scan share one ``fetched_at``, so results do not depend on request order.
    """
    schema = to_arrow_schema(LANDED_FILES.schema)
    metadata = {"channel": "gateway", "fetched_at": started_at or _utc_now()}

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                body = fetcher.fetch(page["file_id"], page["address"])
                yield pa.RecordBatch.from_pylist(
                    [{**page, **metadata, "body": body}], schema
                )

    addresses = pages.select("file_id", "entity", "address").repartition(
        connections, "file_id"
    )
    return addresses.mapInArrow(fetch_partition, LANDED_FILES.schema)
