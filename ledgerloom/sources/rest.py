"""The paged transactions API as a Spark data source (Python data source API).

Each request (a run or a date window) becomes one input partition, so
requests are fetched in parallel on executors while the pages of one request
are followed in order.  Paging stops after a page whose ``links.next`` is
NULL; when ``links`` is absent, after page ``pagination.total_pages``; when
both are absent, after the first page holding fewer than ``page_size``
elements.  No page past the stop is requested.

The page fetcher is injected: ``fetch(request, page, page_size, headers) ->
body text``.  Timeouts and connection errors are retried (4 attempts by
default); any other error, unparsable JSON or a body without ``data`` fails
the read at once.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.plans.schema import TRANSACTION_COLUMNS

RAW_ROW_SCHEMA = StructType(
    [StructField("request", StringType())] + [StructField(c, StringType()) for c in TRANSACTION_COLUMNS]
)


class PageFetchError(RuntimeError):
    """A page could not be fetched or parsed."""


RETRYABLE = (TimeoutError, ConnectionError)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def fetch_with_retry(fetch: Callable, request: str, page: int, page_size: int, headers: dict,
                     attempts: int = 4, backoff: float = 0.0) -> dict:
    """One page as a parsed body, retrying only timeouts and connection errors."""
    for attempt in range(1, attempts + 1):
        try:
            body = fetch(request, page, page_size, headers)
            break
        except RETRYABLE:
            if attempt == attempts:
                raise
            time.sleep(backoff * attempt)
    try:
        parsed = json.loads(body)
    except (TypeError, ValueError) as e:
        raise PageFetchError(f"{request} page {page}: body is not JSON") from e
    if not isinstance(parsed, dict) or not isinstance(parsed.get("data"), list):
        raise PageFetchError(f"{request} page {page}: body has no data array")
    return parsed


def page_ends(body: dict, page: int, page_size: int) -> bool:
    """Whether this page is the last of its sequence."""
    if "links" in body and body["links"] is not None:
        return body["links"].get("next") is None
    pag = body.get("pagination")
    if pag is not None and pag.get("total_pages") is not None:
        return page >= int(pag["total_pages"])
    return len(body["data"]) < page_size


def read_request(fetch: Callable, request: str, page_size: int, headers: dict,
                 attempts: int = 4, backoff: float = 0.0) -> Iterator[tuple]:
    """Rows of every page of one request, in page order."""
    page = 1
    while True:
        body = fetch_with_retry(fetch, request, page, page_size, headers, attempts, backoff)
        for item in body["data"]:
            item = item or {}
            yield (request, *[_text(item.get(c)) for c in TRANSACTION_COLUMNS])
        if page_ends(body, page, page_size):
            return
        page += 1


class _RequestPartition(InputPartition):
    def __init__(self, request: str):
        super().__init__(request)
        self.request = request


class _PagedRequests:
    """Reads whole requests; shared by the batch and the streaming reader."""

    def __init__(self, fetch: Callable, options: dict):
        self.fetch = fetch
        self.options = options
        self.page_size = int(options.get("page_size", "200"))
        self.attempts = int(options.get("attempts", "4"))
        self.backoff = float(options.get("backoff", "1"))
        self.headers = {"X-API-Key": options.get("api_key", "")}

    def read(self, partition: _RequestPartition) -> Iterator[tuple]:
        yield from read_request(self.fetch, partition.request, self.page_size, self.headers, self.attempts, self.backoff)


class _PagedReader(_PagedRequests, DataSourceReader):
    def partitions(self) -> Sequence[InputPartition]:
        return [_RequestPartition(r) for r in self.options.get("requests", "").split(",") if r]


class _DayReader(_PagedRequests, DataSourceStreamReader):
    """One request for each day that is over, from ``first_day`` on and up to ``last_day`` if there is one."""

    def initialOffset(self) -> dict:
        return {"next_day": dt.date.fromisoformat(self.options["first_day"]).isoformat()}

    def latestOffset(self) -> dict:
        today = dt.datetime.now(dt.timezone.utc).date()
        last = self.options.get("last_day")
        next_day = min(today, dt.date.fromisoformat(last) + dt.timedelta(days=1)) if last else today
        return {"next_day": max(next_day.isoformat(), self.options["first_day"])}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        first, stop = (dt.date.fromisoformat(offset["next_day"]) for offset in (start, end))
        days = range(max(0, (stop - first).days))
        return [_RequestPartition((first + dt.timedelta(days=i)).isoformat()) for i in days]

    def commit(self, end: dict) -> None:
        """Nothing to release: the query's checkpoint holds the offset."""


def paged_source(fetch: Callable, name: str = "ledgerloom_paged_api") -> type[DataSource]:
    """A data source class bound to ``fetch``; register it with ``spark.dataSource.register``.

    Options: ``requests`` (comma-separated request ids), ``page_size``,
    ``attempts``, ``backoff`` (seconds), ``api_key`` (sent as ``X-API-Key``); for
    streams ``first_day`` and ``last_day`` (ISO dates, the second one optional and
    never moved back) instead of ``requests``.  Rows are the request
    id and the 15 transaction fields as text.  This module is shipped to the
    Python workers by value, so executors need no installed copy of it.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    class PagedApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return RAW_ROW_SCHEMA

        def reader(self, schema):
            return _PagedReader(fetch, self.options)

        def streamReader(self, schema):
            return _DayReader(fetch, self.options)

    return PagedApiSource


def store_pages(pages: DataFrame, path: str, request_column: str = "run_id") -> None:
    """Write landed API responses in the order in which requests ask for them.

    Every file then holds the pages of few requests in row groups of a few megabytes, and a
    page is found by their statistics.  ``pages`` is read from Parquet files; of responses
    landed for the same page the first in file order comes first.
    """
    columns = (request_column, "page", "body")
    rows = pages.select(*columns, "_metadata.file_path", "_metadata.row_index")
    rows = rows.orderBy(request_column, "page", "file_path", "row_index").select(*columns)
    rows.write.option("parquet.block.size", 8 << 20).parquet(path)


class LandedPageFetcher:
    """Serves pages from landed API responses that ``store_pages`` wrote, one page per call.

    Stands in for the HTTP endpoint: the body returned is the landed page ``n`` whose
    ``request_column`` equals the request, a run id by default.  With ``date_from`` requests
    are days, and a day without landed pages has no transactions.  Pages are asked for in
    order, so the next ones are read along with each.
    """

    AHEAD = 64

    def __init__(self, path: str, request_column: str = "run_id"):
        self.path = path
        self.request_column = request_column
        self._stored = None
        self._bodies: dict[tuple[str, int], str] = {}

    def _read_from(self, request: str, page: int) -> None:
        import pyarrow.dataset as ds

        if self._stored is None:
            self._stored = ds.dataset(self.path)
        number = ds.field("page")
        wanted = (ds.field(self.request_column) == request) & (number >= page) & (number < page + self.AHEAD)
        found = self._stored.to_table(columns=["page", "body"], filter=wanted)
        self._bodies = {}
        for n, body in zip(found.column("page").to_pylist(), found.column("body").to_pylist(), strict=True):
            self._bodies.setdefault((request, n), body)

    def __call__(self, request: str, page: int, page_size: int, headers: dict) -> str:
        if (request, page) not in self._bodies:
            self._read_from(request, page)
        if (request, page) in self._bodies:
            return self._bodies[request, page]
        if self.request_column == "date_from" and page == 1:
            return '{"data": []}'
        raise PageFetchError(f"{request} page {page}: not found")
