"""Spark data source for a REST gateway collection, supporting batch, streaming and catalog reads.

    register_gateway_format(spark)
    spark.readStream.format("rest_gateway").option("address", "https://gateway.example/a").load()

Each row is one JSON object: its ``page``, its ``position`` on that page, and its JSON text as
``record``. Every query calls the gateway again. Executors fetch the pages and parse them
incrementally, so even a response containing the entire collection need not fit in memory.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from http.client import HTTPException
from io import TextIOWrapper
from pathlib import Path
from typing import TextIO
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from estate_analytics.entities import Entity
from estate_analytics.operators.picking import latest_per_key
from estate_analytics.sources.gateway import (
    IMPOSSIBLE_PAGE,
    PageFetcher,
    ensure_page_placeholder,
)
from estate_analytics.sources.json_pages import record_columns_sql, record_object_sql

FORMAT = "rest_gateway"
RECORD_FIELDS = "page long, position long, record string"

_RECORDS_PER_BATCH = 2_000
_CHARACTERS_PER_BATCH = 1 << 22
# Launching a task and writing its output file can cost more than reading hundreds of small pages.
_WANTED_TASKS = 16
_FEWEST_PAGES_PER_TASK = 16
_MOST_PAGES_PER_TASK = 1_024
_CHARACTERS_PER_READ = 1 << 16
_LONGEST_RECORD = 1 << 26
_BLANKS = r"[ \t\r\n]*"
_FIRST = re.compile(rf"{_BLANKS}\[{_BLANKS}(?:(?=\{{)|(?P<end>\]{_BLANKS}\Z))")
_NEXT = re.compile(rf"{_BLANKS}(?:,{_BLANKS}(?=\{{)|(?P<end>\]{_BLANKS}\Z))")


class PageReadError(RuntimeError):
    """A page could not be fetched or parsed. The message has the page number but never the URL."""


@dataclass(frozen=True)
class Collection:
    """Connection and pagination settings for a collection. Each field is a data source option.

    The 1-based page number replaces ``{page}`` in ``address``, or is otherwise appended as a query
    parameter. An empty array marks the end. If ``paged`` is false, the URL is requested once.

    ``credentials_file`` must contain ``user:password`` on every cluster node, e.g. as a mounted
    secret. This keeps the credentials out of query plans, catalog entries and checkpoints.

    Reading starts after ``after_page``. A stream can only set ``pages_per_batch`` together with
    ``after_page``, because Spark does not pass the last offset to a restarted source.

    Unless ``pages_per_task`` is set, each task reads 16 to 1,024 pages, scaling with the total
    page count.
    """

    address: str
    paged: bool = True
    credentials_file: str | None = None
    after_page: int | None = None
    pages_per_batch: int | None = None
    pages_per_task: int | None = None

    def __post_init__(self) -> None:
        if "@" in urlsplit(self.address).netloc:
            raise ValueError(
                "credentials belong in credentials_file, not in the address"
            )
        if self.pages_per_batch and self.after_page is None:
            raise ValueError("pages_per_batch needs after_page")

    @classmethod
    def from_options(cls, options: Mapping[str, str]) -> Collection:
        """Build an instance from reader or catalog table options."""
        int_options = ("after_page", "pages_per_batch", "pages_per_task")
        return cls(
            options["address"],
            options.get("paged", "true").lower() == "true",
            options.get("credentials_file"),
            **{name: int(options[name]) for name in int_options if name in options},
        )

    def options(self) -> dict[str, str]:
        """Return the non-null fields as data source options."""
        return {
            name: str(value)
            for name, value in asdict(self).items()
            if value is not None
        }

    def read(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Return the latest record for each key of the entity. Implements ``Store``."""
        register_gateway_format(spark)
        typed_df = (
            spark.read.load(format=FORMAT, **self.options())
            .selectExpr("page", "position", record_object_sql(entity.columns))
            .selectExpr("page", "position", *record_columns_sql(entity.columns))
        )
        latest_df = latest_per_key(typed_df, [entity.key], ["page", "position"])
        return latest_df.dropna(subset=entity.key).drop("page", "position")

    def records(self, page: int) -> Iterator[str]:
        """Yield the JSON text of each object on a page, using a single request."""
        url = self.address
        if self.paged:
            url = ensure_page_placeholder(url).replace("{page}", str(page))
        response = self._fetcher().open(page, url)
        if response is None:
            raise PageReadError(f"page {page} is unreachable or refused")
        try:
            with TextIOWrapper(response, "utf-8-sig", newline="") as stream:
                yield from iter_json_objects(stream)
        except (OSError, HTTPException, ValueError):
            raise PageReadError(f"page {page} is unreadable") from None

    def last_page(self, known_page: int) -> int:
        """Find the last non-empty page, at most ``pages_per_batch`` pages past ``known_page``.

        Uses exponential then binary search, reading only the first bytes of each probed page.
        """
        max_page = known_page + (self.pages_per_batch or IMPOSSIBLE_PAGE)
        errors: dict[int, PageReadError] = {}

        def is_past_end(page: int) -> bool:
            try:
                return page > max_page or next(self.records(page), None) is None
            except PageReadError as error:
                errors[page] = error
                return True

        step = 1
        while not is_past_end(known_page + step):
            known_page, step = known_page + step, 2 * step
        known_page += bisect_left(
            range(known_page + 1, known_page + step), True, key=is_past_end
        )
        if known_page + 1 in errors:
            raise errors[known_page + 1]
        if known_page == max_page and self._serves(IMPOSSIBLE_PAGE):
            raise ValueError(
                "the address ignores the page number; read it with paged=false"
            )
        return known_page

    def _serves(self, page: int) -> bool:
        try:
            return next(self.records(page), None) is not None
        except PageReadError:
            return False

    def _fetcher(self) -> PageFetcher:
        if self.credentials_file is None:
            return PageFetcher()
        credentials = (
            Path(self.credentials_file).read_text(encoding="utf-8").rstrip("\r\n")
        )
        user, _, password = credentials.partition(":")
        return PageFetcher(user, password)


class GatewaySource(DataSource):
    """The ``rest_gateway`` data source. See ``Collection`` for the supported options."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return RECORD_FIELDS

    def reader(self, schema: object) -> DataSourceReader:
        return _BatchReader(Collection.from_options(self.options))

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _StreamReader(Collection.from_options(self.options))


def register_gateway_format(spark: SparkSession) -> None:
    """Register the data source so the session can read it and any tables or views built on it."""
    if spark._jsparkSession.sessionState().dataSourceManager().dataSourceExists(FORMAT):
        return
    # Spark reports a name conflict if the thread's active session already has the format.
    jvm_session_class = spark._jvm.org.apache.spark.sql.SparkSession
    previous_session = jvm_session_class.getActiveSession()
    jvm_session_class.setActiveSession(spark._jsparkSession)
    try:
        spark.dataSource.register(GatewaySource)
    finally:
        jvm_session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def iter_json_objects(stream: TextIO) -> Iterator[str]:
    """Yield the text of each object in a JSON array. Raise ``ValueError`` on any other content."""
    # Numbers are validated but not converted. NaN and Infinity are not valid JSON and fail in int().
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
    buffer, offset, delimiter = "", 0, _FIRST
    while True:
        match = delimiter.match(buffer, offset)
        if match and not match["end"]:
            try:
                _, offset = decoder.raw_decode(buffer, match.end())
            except json.JSONDecodeError:
                pass
            else:
                delimiter = _NEXT
                yield buffer[match.end() : offset]
                continue
        remaining = len(buffer) - offset
        chunk = (
            stream.read(max(_CHARACTERS_PER_READ, remaining))
            if remaining < _LONGEST_RECORD
            else ""
        )
        if not chunk:
            break
        buffer, offset = buffer[offset:] + chunk, 0
    if not (match and match["end"]):
        raise ValueError("not a complete JSON array of objects")


class _PageReader:
    def __init__(self, collection: Collection):
        self._collection = collection
        self._known = collection.after_page or 0

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        def build_batch() -> pa.RecordBatch:
            columns = map(pa.array, zip(*rows, strict=True))
            return pa.record_batch(list(columns), ["page", "position", "record"])

        rows, char_count = [], 0
        for page in partition.value:
            position = 0
            for position, record in enumerate(self._collection.records(page), 1):
                rows.append((page, position, record))
                char_count += len(record)
                if (
                    len(rows) == _RECORDS_PER_BATCH
                    or char_count >= _CHARACTERS_PER_BATCH
                ):
                    yield build_batch()
                    rows, char_count = [], 0
            if self._collection.paged and not position:
                raise PageReadError(f"page {page} is empty, but a later one is not")
        if rows:
            yield build_batch()

    def _tasks(self, after: int, last_page: int) -> list[InputPartition]:
        pages = range(after + 1, last_page + 1)
        target_size = max(_FEWEST_PAGES_PER_TASK, math.ceil(len(pages) / _WANTED_TASKS))
        size = self._collection.pages_per_task or min(target_size, _MOST_PAGES_PER_TASK)
        return [
            InputPartition(pages[i : i + size])
            for i in range(0, max(1, len(pages)), size)
        ]


class _BatchReader(_PageReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        if not self._collection.paged:
            return self._tasks(0, 1)
        return self._tasks(self._known, self._collection.last_page(self._known))


class _StreamReader(_PageReader, DataSourceStreamReader):
    """Stream reader whose offset is the last page read. Non-empty pages must be immutable."""

    def initialOffset(self) -> dict:
        return {"page": self._collection.after_page or 0}

    def latestOffset(self) -> dict:
        if not self._collection.paged:
            raise ValueError("only an address with pages can be followed as a stream")
        self._known = self._collection.last_page(self._known)
        return {"page": self._known}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._known = max(self._known, end["page"])
        # After a restart, Spark replans any batch that was written but not yet committed.
        return self._tasks(
            max(start["page"], self._collection.after_page or 0), end["page"]
        )
