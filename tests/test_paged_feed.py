"""Tests for the paginated feed reader, using fake services and credentials with no network access."""

import base64
import io
import json
import os
import urllib.error
import urllib.response
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from geopanel import Study
from geopanel.jobs import extract
from geopanel.sources.page_requests import Endpoint, FeedError, http_get
from geopanel.sources.paged_feed import PaginationConfig, paginate_table, fetch_feed
from tests import cities
from tests.support import create_df, to_sorted_tuples


def make_endpoint(transport, **options):
    return Endpoint(
        "https://feeds.invalid/data/", "rows", transport=transport, pause=0, **options
    )


def make_fake_transport(records):
    def transport(url, params, headers):
        offset = int(params["$offset"])
        return 200, json.dumps(records[offset : offset + int(params["$limit"])])

    return transport


def make_numbered_transport(count):
    return make_fake_transport([{"n": n} for n in range(count)])


@pytest.mark.parametrize("count", [0, 5, 6, 500])
def test_fetches_each_record_exactly_once(spark, count):
    df = fetch_feed(
        spark,
        make_endpoint(make_numbered_transport(count)),
        "n int",
        PaginationConfig(page_size=3),
        lanes=2,
    )
    assert to_sorted_tuples(df) == [(n, n) for n in range(count)]


@pytest.mark.parametrize(
    "paging, expected",
    [
        (PaginationConfig(3, 3, 2), range(3, 6)),
        (PaginationConfig(3, 2, 2), range(2, 8)),
        (PaginationConfig(3, 7, 2), []),
    ],
)
def test_page_limit_counts_from_start_of_feed(spark, paging, expected):
    fetched_df = fetch_feed(
        spark, make_endpoint(make_numbered_transport(20)), "n int", paging
    )
    assert [row[0] for row in to_sorted_tuples(fetched_df)] == [*expected]
    assert [
        row[0]
        for row in to_sorted_tuples(paginate_table(spark.range(20), "id", paging))
    ] == [*expected]


@pytest.mark.parametrize("max_pages", [None, 10**9])
def test_paginate_table_numbers_rows_with_large_or_no_page_limit(spark, max_pages):
    feed_df = create_df(spark, zip([30, 10, 20, 20, 40]), "id bigint")
    paginated_df = paginate_table(feed_df, "id", PaginationConfig(2, 1, max_pages))
    assert to_sorted_tuples(paginated_df) == [
        (1, 1, 20),
        (2, 1, 20),
        (3, 3, 30),
        (4, 3, 40),
    ]


def test_enforces_declared_schema(spark):
    transport = make_fake_transport([{"a": " é\t"}, {"b": "late", "extra": [1]}])
    df = fetch_feed(
        spark,
        make_endpoint(transport),
        "a string, b string",
        PaginationConfig(page_size=1),
    )
    assert to_sorted_tuples(df) == [(0, " é\t", None), (1, None, "late")]
    with pytest.raises(PySparkException, match="does not fit"):
        fetch_feed(spark, make_endpoint(transport), "a int").collect()


def test_page_retries_do_not_duplicate_records(spark, tmp_path):
    base_transport = make_numbered_transport(10)
    marker_dir = str(tmp_path)

    def fail_once_per_page(url, params, headers):
        marker = Path(marker_dir, params["$offset"])
        if marker.exists():
            return base_transport(url, params, headers)
        marker.touch()
        return 503, ""

    df = fetch_feed(
        spark, make_endpoint(fail_once_per_page), "n int", PaginationConfig(page_size=4)
    )
    assert to_sorted_tuples(df.select("n")) == list(zip(range(10)))


def test_task_retry_after_crash_does_not_duplicate_records(spark):
    base_transport = make_numbered_transport(40)

    def crash_on_first_attempt(url, params, headers):
        if params["$offset"] == "24" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return base_transport(url, params, headers)

    df = fetch_feed(
        spark,
        make_endpoint(crash_on_first_attempt),
        "n int",
        PaginationConfig(page_size=4),
        lanes=2,
    )
    assert to_sorted_tuples(df.select("n")) == list(zip(range(40)))


def test_persistent_error_fails_fetch(spark):
    base_transport = make_numbered_transport(10)

    def fail_on_second_page(url, params, headers):
        return (
            (500, "")
            if params["$offset"] == "4"
            else base_transport(url, params, headers)
        )

    with pytest.raises(PySparkException, match="offset 4: HTTP 500"):
        fetch_feed(
            spark,
            make_endpoint(fail_on_second_page),
            "n int",
            PaginationConfig(page_size=4),
            lanes=1,
        )


def test_retries_only_transient_failures():
    responses = [
        TimeoutError(),
        (429, ""),
        (200, '[{"cut'),
        (200, "[{}]"),
        (403, ""),
        (200, "[]"),
    ]

    def replay_responses(url, params, headers):
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return response

    assert make_endpoint(replay_responses).fetch(0, 5) == (1, "[{}]")
    with pytest.raises(FeedError, match="403"):
        make_endpoint(replay_responses).fetch(0, 5)
    assert len(responses) == 1


def test_request_url_params_and_headers():
    def capture_request(**options):
        echo_endpoint = make_endpoint(
            lambda *request: (200, json.dumps(request)), **options
        )
        assert "hush" not in repr(echo_endpoint)
        return json.loads(echo_endpoint.fetch(20, 10)[1])

    # The key, secret and token are dummy test values.
    url, params, headers = capture_request(
        columns=["a", "b"], where="a > 1", headers={"X-App": "hush"}, key="me"
    )
    assert url == "https://feeds.invalid/data/rows.json"
    pagination_params = {"$order": ":id", "$offset": "20", "$limit": "10"}
    assert params == {**pagination_params, "$select": "a, b", "$where": "a > 1"}
    assert headers == {"X-App": "hush"}
    basic_auth = f"Basic {base64.b64encode(b'me:hush').decode()}"
    assert capture_request(key="me", secret="hush")[1:] == [
        pagination_params,
        {"Authorization": basic_auth},
    ]
    with pytest.raises(ValueError, match="same page"):
        capture_request(params={"$offset": "0"})


def test_http_get_encodes_request_and_returns_status_and_body(monkeypatch):
    def fake_urlopen(request, timeout):
        if (
            request.full_url
            != "https://feeds.invalid/rows.json?%24where=a+%3E+%27%C3%A9%27"
        ):
            raise urllib.error.HTTPError(request.full_url, 404, "missing", None, None)
        assert not request.headers, "headers would follow a redirect"
        body = io.BytesIO(f'["{request.get_header("Authorization")} é"]'.encode())
        return urllib.response.addinfourl(body, {}, request.full_url, 200)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    url = "https://feeds.invalid/rows.json"
    headers = {"Authorization": "made-up"}
    assert http_get(url, {"$where": "a > 'é'"}, headers) == (200, '["made-up é"]')
    assert http_get(url, {}, headers) == (404, "")


def test_remote_feed_is_filtered_server_side_and_staged(spark, tmp_path):
    base_transport = make_fake_transport(cities.tiny_city()["service_requests"])

    def require_agency_filter(url, params, headers):
        has_filter = "agency IN ('O''Hare', 'NYPD')" in params["$where"]
        return base_transport(url, params, headers) if has_filter else (400, "")

    study = Study("2023-08-01", "2023-08-01", agencies=["O'Hare", "NYPD"])
    feed = extract.remote_case_feed(spark, make_endpoint(require_agency_filter), study)
    staged_df = extract.stage_cases(spark, feed, str(tmp_path), study).read("rows")
    expected = [(0, "c1"), (4, "c5"), (7, "c8"), (10, "c11")]
    assert to_sorted_tuples(staged_df.select("row_id", "unique_key")) == expected


def test_changed_request_params_invalidate_staged_data(spark, tmp_path):
    rows = cities.tiny_city()["service_requests"][:3]
    filtered_transport = make_fake_transport(rows[:1])
    full_transport = make_fake_transport(rows)

    def transport(url, params, headers):
        return (filtered_transport if "borough" in params else full_transport)(
            url, params, headers
        )

    def stage_feed(**params):
        feed = extract.remote_case_feed(
            spark, make_endpoint(transport, params=params), Study(), lanes=1
        )
        return extract.stage_cases(spark, feed, str(tmp_path), Study())

    assert stage_feed(borough="North", token="made-up").read("rows").count() == 1
    store = stage_feed(token="made-up")
    assert store.read("rows").count() == 3 and "made-up" not in store.note("settings")
