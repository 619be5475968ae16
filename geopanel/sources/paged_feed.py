"""Read a paginated JSON feed in parallel, or apply the same pagination to a table of its rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, posexplode

from geopanel.functions.parsing import parse_json_strict
from geopanel.operators.running import with_row_index
from geopanel.session import fan_out, materialize
from geopanel.sources.page_requests import Endpoint

MAX_CONCURRENT_REQUESTS = 8

_PAGE_SCHEMA = "start bigint, records bigint, body string"
_FIRST_PAGES_PER_TASK = 32
_MOST_PAGES_PER_TASK = 4096
_MAX_TOP_K = 100_000


@dataclass(frozen=True)
class PaginationConfig:
    """The page size and range of pages to read.

    ``max_pages`` counts from the start of the feed, not from ``page_offset``: a page is read only
    if its start offset divided by ``page_size`` is less than ``max_pages``.
    """

    page_size: int = 1000
    page_offset: int = 0
    max_pages: int | None = None

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.page_offset < 0:
            raise ValueError("pages need a positive size and an offset of at least 0")

    @property
    def end(self) -> int | None:
        """The exclusive end offset of the last allowed page, or None if there is no limit."""
        if self.max_pages is None:
            return None
        page_count = max(self.max_pages - self.page_offset // self.page_size, 0)
        return self.page_offset + page_count * self.page_size


def fetch_feed(
    spark: SparkSession,
    endpoint: Endpoint,
    schema: str,
    pagination: PaginationConfig = PaginationConfig(),
    lanes: int = MAX_CONCURRENT_REQUESTS,
) -> DataFrame:
    """Fetch records with their ``feed_offset``, up to and including the first partial page.

    Pages are assigned round-robin to ``lanes`` tasks, so this also sets the request concurrency.
    The feed length is unknown, so pages are fetched in batches of increasing size. Each batch is
    materialized in the shared workspace, so losing an executor refetches only its own pages and
    later reads make no requests.
    """
    page_size = pagination.page_size
    end = pagination.end
    start = pagination.page_offset
    pages_per_task = _FIRST_PAGES_PER_TASK
    pages_df = None
    while True:
        stop = start + lanes * pages_per_task * page_size
        offsets = range(start, stop if end is None else min(stop, end), page_size)
        batch_df = materialize(_fetch_pages(spark, endpoint, offsets, lanes))
        pages_df = batch_df if pages_df is None else pages_df.union(batch_df)
        last_offset = (
            batch_df.where(f"records < {page_size}").agg(F.min("start")).first()[0]
        )
        if last_offset is not None or offsets.stop == end:
            selected_df = (
                pages_df
                if last_offset is None
                else pages_df.where(f"start <= {last_offset}")
            )
            needs_repartition = lanes < spark.sparkContext.defaultParallelism
            return _extract_records(
                fan_out(selected_df) if needs_repartition else selected_df, schema
            )
        start = stop
        pages_per_task = min(2 * pages_per_task, _MOST_PAGES_PER_TASK)


def paginate_table(
    feed_df: DataFrame, order_col: str, pagination: PaginationConfig
) -> DataFrame:
    """Select the table rows in the configured pages, adding ``feed_offset`` and ``page_start``."""
    start = pagination.page_offset
    end = pagination.end
    if end is not None and end <= _MAX_TOP_K:
        # Take the top K rows per partition first, so the global window sees at most `end` rows.
        offset_expr = f"row_number() OVER (ORDER BY {order_col}) - 1L AS feed_offset"
        numbered_df = feed_df.orderBy(order_col).limit(end).selectExpr(offset_expr, "*")
    else:
        numbered_df = with_row_index(feed_df, order_col, "feed_offset")
    if end is not None:
        numbered_df = numbered_df.where(f"feed_offset < {end}")
    page_start_expr = (
        f"feed_offset - (feed_offset - {start}) % {pagination.page_size} AS page_start"
    )
    return numbered_df.where(f"feed_offset >= {start}").selectExpr(
        "feed_offset", page_start_expr, *feed_df.columns
    )


def _fetch_pages(
    spark: SparkSession, endpoint: Endpoint, offsets: range, lanes: int
) -> DataFrame:
    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task_index in (int(value) for batch in batches for value in batch["id"]):
            for offset in offsets[task_index::lanes]:
                record_count, body = endpoint.fetch(offset, offsets.step)
                yield pd.DataFrame(
                    {"start": [offset], "records": [record_count], "body": [body]}
                )
                if record_count < offsets.step:
                    break

    return spark.range(0, lanes, 1, lanes).mapInPandas(fetch_partition, _PAGE_SCHEMA)


def _extract_records(pages_df: DataFrame, schema: str) -> DataFrame:
    schema_error = expr(
        "raise_error(concat('the page at ', start, ' does not fit the schema'))"
    )
    records = coalesce(
        parse_json_strict("body", f"array<struct<{schema}>>"), schema_error
    )
    return pages_df.select("start", posexplode(records)).selectExpr(
        "start + pos AS feed_offset", "col.*"
    )
