import datetime as dt
import json
import pathlib

import pytest

from ledgerloom.jobs import streams
from ledgerloom.sources.rest import LandedPageFetcher, PageFetchError, paged_source, read_request, store_pages
from ledgerloom.streaming.api_days import start_day_stream


def _rows(n, start=0):
    return [{"transaction_id": f"t{i}", "amount": 1.5} for i in range(start, start + n)]


def _fetcher(pages, calls):
    def fetch(request, page, page_size, headers):
        calls.append((request, page, headers.get("X-API-Key")))
        return json.dumps(pages[page - 1])
    return fetch


@pytest.mark.parametrize("style", ["links", "pagination", "short"])
def test_three_pagination_rules(style):
    if style == "links":
        pages = [{"data": _rows(2), "links": {"next": "p2"}}, {"data": _rows(1, 2), "links": {"next": None}}]
    elif style == "pagination":
        pages = [{"data": _rows(2), "pagination": {"page": 1, "total_pages": 2}},
                 {"data": _rows(1, 2), "pagination": {"page": 2, "total_pages": 2}}]
    else:
        pages = [{"data": _rows(2)}, {"data": _rows(1, 2)}]
    calls = []
    rows = list(read_request(_fetcher(pages, calls), "r1", 2, {"X-API-Key": "k"}))
    assert [r[1] for r in rows] == ["t0", "t1", "t2"]
    assert len(calls) == 2 and calls[0][2] == "k"


def test_full_page_then_empty_page():
    calls = []
    rows = list(read_request(_fetcher([{"data": _rows(2)}, {"data": []}], calls), "r", 2, {}))
    assert len(rows) == 2 and len(calls) == 2


def test_retries_connection_errors_four_times_then_fails():
    calls = []

    def refuse(request, page, page_size, headers):
        calls.append(page)
        raise ConnectionError("refused")

    with pytest.raises(ConnectionError):
        list(read_request(refuse, "r", 2, {}))
    assert len(calls) == 4


def test_bad_json_and_missing_data_fail_at_once():
    with pytest.raises(PageFetchError):
        list(read_request(lambda *a: "not json", "r", 2, {}))
    with pytest.raises(PageFetchError):
        list(read_request(lambda *a: json.dumps({"items": []}), "r", 2, {}))


def test_data_source_reads_requests_in_parallel(spark):
    pages = {"r1": [{"data": _rows(2), "links": {"next": "x"}}, {"data": _rows(1, 2), "links": {"next": None}}],
             "r2": [{"data": _rows(1, 10)}]}

    def fetch(request, page, page_size, headers):
        return json.dumps(pages[request][page - 1])

    src = paged_source(fetch, name="test_paged_api")
    spark.dataSource.register(src)
    df = spark.read.format("test_paged_api").option("requests", "r1,r2").option("page_size", "2").load()
    got = sorted((r.request, r.transaction_id, r.amount) for r in df.collect())
    assert got == [("r1", "t0", "1.5"), ("r1", "t1", "1.5"), ("r1", "t2", "1.5"), ("r2", "t10", "1.5")]


def test_restarted_stream_goes_on_after_the_last_committed_day(spark, tmp_path):
    asked = str(tmp_path / "asked")
    pathlib.Path(asked).mkdir()

    def fetch(request, page, page_size, headers):  # made-up days with as many transactions as their number
        with open(f"{asked}/{request}-{page}", "a") as log:
            log.write("x")
        left = int(request[-2:]) - page_size * (page - 1)
        return json.dumps({"data": [{"transaction_id": f"{request}/{page}/{i}"} for i in range(min(left, page_size))]})

    spark.dataSource.register(paged_source(fetch, name="test_api_days"))
    for last, days in (("2024-01-02", 2), ("2024-01-04", 4), ("2024-01-04", 4)):
        options = {"first_day": "2024-01-01", "last_day": last, "page_size": "3"}
        start_day_stream(spark, "test_api_days", options, f"{tmp_path}/out", f"{tmp_path}/offsets").awaitTermination()
        rows = spark.read.parquet(f"{tmp_path}/out").groupBy("day").count().collect()
        assert {r.day: r["count"] for r in rows} == {f"2024-01-0{d}": d for d in range(1, days + 1)}
    calls = {p.name: len(p.read_text()) for p in pathlib.Path(asked).iterdir()}
    assert calls == {f"2024-01-0{d}-{p}": 1 for d, p in ((1, 1), (2, 1), (3, 1), (3, 2), (4, 1), (4, 2))}


def _land_pages(spark, root, days, count):
    """Made-up landed responses: ``count`` pages of one transaction for each day, the last pages landed first."""
    landed = dt.datetime(2024, 3, 1)
    rows = [
        (f"{day}/{page}", f"run-{day}", day, day, page, 1, landed, 200, json.dumps({
            "data": [{"transaction_id": f"{day}/{page}", "transaction_timestamp": f"{day}T{page % 24:02d}:00:00Z"}],
            "links": {"next": None if page == count else "more"}}))
        for page in range(count, 0, -1) for day in days
    ]
    schema = ("fetch_id string, run_id string, date_from string, date_to string, page int, page_size int, "
              "fetched_at timestamp, http_status int, body string")
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/api_pages.parquet")


def test_pages_of_a_request_are_read_in_few_passes(spark, tmp_path):
    _land_pages(spark, tmp_path, ["2024-02-01", "2024-02-02"], 150)
    store_pages(spark.read.parquet(f"{tmp_path}/api_pages.parquet"), f"{tmp_path}/served")
    passes = []

    class Counting(LandedPageFetcher):
        def _read_from(self, request, page):
            passes.append(page)
            super()._read_from(request, page)

    rows = list(read_request(Counting(f"{tmp_path}/served"), "run-2024-02-02", 1, {}))
    assert [r[1] for r in rows] == [f"2024-02-02/{page}" for page in range(1, 151)]
    assert passes == [1, 65, 129]


def test_day_stream_lands_every_page_of_each_day(spark, tmp_path):
    _land_pages(spark, tmp_path, ["2024-02-01", "2024-02-03"], 70)
    rows = streams.api_days_stream(spark, str(tmp_path)).collect()
    assert sorted((r.day, r.transaction_id) for r in rows) == sorted(
        (day, f"{day}/{page}") for day in ("2024-02-01", "2024-02-03") for page in range(1, 71))
