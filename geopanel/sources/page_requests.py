"""HTTP client for fetching single pages of an open-data JSON feed. Runs inside Spark tasks."""

import base64
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIMEOUT_SECONDS = 60
RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)

# Takes a URL, query parameters and headers; returns the HTTP status and response body.
Transport = Callable[[str, Mapping[str, str], Mapping[str, str]], tuple[int, str]]


class FeedError(RuntimeError):
    """A page could not be fetched, even after the allowed retries."""


def http_get(
    url: str, params: Mapping[str, str], headers: Mapping[str, str]
) -> tuple[int, str]:
    """Send a GET request. This is the default `Transport`.

    Headers may contain secrets, so they are not forwarded on redirects.
    """
    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}")
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode()
    except urllib.error.HTTPError as error:
        return error.code, ""


@dataclass(frozen=True)
class Endpoint:
    """An open-data API resource and its request configuration.

    Attributes:
        columns, where: The projection and filter to apply server-side.
        params: Extra query parameters. They may override the sort order, but not pagination.
        key, secret: HTTP Basic auth credentials, sent only if both are set.
        attempts, pause: Maximum attempts per page, and the initial backoff in seconds, which
            doubles with each retry.
    """

    base_url: str
    resource: str
    columns: Sequence[str] = ()
    where: str | None = None
    params: Mapping[str, str] = field(default_factory=dict, repr=False)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    key: str | None = field(default=None, repr=False)
    secret: str | None = field(default=None, repr=False)
    attempts: int = 5
    pause: float = 1.0
    transport: Transport = field(default=http_get, repr=False)

    def __post_init__(self) -> None:
        if reserved_params := sorted({"$limit", "$offset"} & set(self.params)):
            raise ValueError(
                f"{reserved_params} would make every request ask for the same page"
            )

    @property
    def url(self) -> str:
        """The full URL of the resource."""
        return f"{self.base_url.rstrip('/')}/{self.resource}.json"

    def fetch(self, offset: int, limit: int) -> tuple[int, str]:
        """Fetch a page and return its record count and JSON body, retrying transient failures."""
        params = self._params(offset, limit)
        headers = self._headers()
        last_error = "no attempt was allowed"
        for attempt in range(self.attempts):
            time.sleep(self.pause * 2 ** (attempt - 1) if attempt else 0)
            try:
                status, body = self.transport(self.url, params, headers)
                if status == 200 and isinstance(records := json.loads(body), list):
                    return len(records), body
            except (OSError, HTTPException, json.JSONDecodeError) as error:
                last_error = repr(error)
                continue
            last_error = "not a JSON array" if status == 200 else f"HTTP {status}"
            if status not in RETRYABLE_STATUSES:
                break
        raise FeedError(f"{self.url} at offset {offset}: {last_error}")

    def _params(self, offset: int, limit: int) -> dict[str, str]:
        clauses = {
            "$order": ":id",
            "$select": ", ".join(self.columns),
            "$where": self.where,
        }
        base_params = {name: clause for name, clause in clauses.items() if clause}
        return {
            **base_params,
            **self.params,
            "$offset": str(offset),
            "$limit": str(limit),
        }

    def _headers(self) -> dict[str, str]:
        if self.key is None or self.secret is None:
            return dict(self.headers)
        token = base64.b64encode(f"{self.key}:{self.secret}".encode()).decode()
        return {**self.headers, "Authorization": f"Basic {token}"}
