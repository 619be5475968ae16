"""Extract the feeds into staging tables that later runs can reuse."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from geopanel.operators.keyed import skew_join
from geopanel.plans import cases, faults, permits, pulls
from geopanel.session import materialize
from geopanel.sources.page_requests import Endpoint
from geopanel.sources.paged_feed import (
    MAX_CONCURRENT_REQUESTS,
    PaginationConfig,
    fetch_feed,
)
from geopanel.sources.store import Store, stage_tables
from geopanel.sources.tables import (
    CASE_FIELDS,
    PERMIT_FIELDS,
    RawTables,
    build_string_schema,
)
from geopanel.study import Study

CASE_PAGE_SIZE = 8000
PERMIT_PAGE_SIZE = 1000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """A lazy source of feed records. ``read`` is called only when a stage needs to be built."""

    origin: str
    read: Callable[[], DataFrame]


def table_feed(tables: RawTables, name: str) -> Feed:
    """Create a feed backed by an existing raw table."""
    return Feed(f"{tables.folder}/{name}", lambda: tables.read(name))


def remote_case_feed(
    spark: SparkSession,
    endpoint: Endpoint,
    study: Study,
    lanes: int = MAX_CONCURRENT_REQUESTS,
) -> Feed:
    """Create a remote complaint feed with the study's filters pushed down to the API."""
    predicates = [
        f"created_date >= '{study.start}'",
        f"created_date < '{study.day_after}'",
    ]
    if study.agencies:
        predicates.append(f"agency IN ({_format_sql_strings(study.agencies)})")
    if study.excluded_types:
        predicates.append(
            f"complaint_type NOT IN ({_format_sql_strings(study.excluded_types)})"
        )
    return _build_remote_feed(
        spark, endpoint, CASE_FIELDS, predicates, CASE_PAGE_SIZE, lanes
    )


def remote_permit_feed(
    spark: SparkSession,
    endpoint: Endpoint,
    study: Study,
    lanes: int = MAX_CONCURRENT_REQUESTS,
) -> Feed:
    """Create a remote permit feed with the study's date range pushed down to the API."""
    predicates = [
        f"startdatetime >= '{study.start}'",
        f"enddatetime < '{study.day_after}'",
    ]
    return _build_remote_feed(
        spark, endpoint, PERMIT_FIELDS, predicates, PERMIT_PAGE_SIZE, lanes
    )


def stage_cases(
    spark: SparkSession, feed: Feed, workspace: str, study: Study, refresh: bool = False
) -> Store:
    """Stage the study's complaints as ``rows`` and those with invalid timestamps as ``quarantine``."""

    def build() -> dict[str, DataFrame]:
        df = feed.read()
        return {
            "rows": cases.filter_to_study(df, study),
            "quarantine": faults.find_invalid_case_times(df),
        }

    settings = _build_stage_settings(
        feed,
        study,
        agencies=sorted(study.agencies),
        excluded=sorted(study.excluded_types),
    )
    return stage_tables(
        spark, f"{workspace}/cases", build, settings=settings, refresh=refresh
    )


def stage_permits(
    spark: SparkSession, feed: Feed, workspace: str, study: Study, refresh: bool = False
) -> Store:
    """Stage the study's permits as ``rows`` and those with invalid timestamps as ``quarantine``."""

    def build() -> dict[str, DataFrame]:
        df = feed.read()
        return {
            "rows": permits.in_study(df, study),
            "quarantine": faults.find_invalid_permit_times(df),
        }

    settings = _build_stage_settings(feed, study)
    return stage_tables(
        spark, f"{workspace}/permits", build, settings=settings, refresh=refresh
    )


def append_batch(
    store: Store, table: str, batch: DataFrame, transform: Transform | None = None
) -> None:
    """Append a feed batch to a staging table, applying ``transform`` first if given.

    The transform may drop rows and change columns, as long as all batches share an output schema.
    """
    store.commit(append={table: batch.transform(transform) if transform else batch})


def pandas_transform(
    func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> Transform:
    """Create a transform for `append_batch` that applies a pandas function to each chunk of rows."""

    def map_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(func, chunks)

    return lambda batch: batch.mapInPandas(map_chunks, schema)


def ingest_pages(store: Store, fetches: DataFrame, resource: str) -> DataFrame:
    """Append records from a resource's completed pulls to ``records`` and return that table.

    Ingestion is idempotent per pull. ``quarantine`` is overwritten with the currently unusable
    fetches, so a pull is removed from it once its missing pages have been fetched.
    """
    fetches = fetches.where(fetches["resource"] == resource)
    outcomes = materialize(pulls.get_fetch_outcomes(fetches))
    pages = pulls.trace_pagination(outcomes)
    new_pages = pages
    pull_key = ["pull_id", "page_size"]
    if store.has("records"):
        ingested_pulls = store.read("records").select(*pull_key).distinct()
        new_pages = skew_join(pages, ingested_pulls, pull_key, "left_anti")
    records = pulls.extract_records(
        pulls.get_completed_fetches(fetches, new_pages), pulls.DECLARED_FIELDS[resource]
    )
    store.commit(
        append={"records": records},
        replace={"quarantine": pulls.get_unusable_fetches(outcomes, pages)},
    )
    return store.read("records")


def _build_stage_settings(
    feed: Feed, study: Study, **filters: Any
) -> Mapping[str, Any]:
    return {"origin": feed.origin, "start": study.start, "end": study.end, **filters}


def _build_remote_feed(
    spark: SparkSession,
    endpoint: Endpoint,
    fields: tuple[str, ...],
    predicates: list[str],
    page_size: int,
    lanes: int,
) -> Feed:
    base_predicates = [f"({endpoint.where})"] if endpoint.where else []
    filtered_endpoint = replace(
        endpoint, columns=fields, where=" AND ".join([*base_predicates, *predicates])
    )

    def read() -> DataFrame:
        records = fetch_feed(
            spark,
            filtered_endpoint,
            build_string_schema(fields),
            PaginationConfig(page_size=page_size),
            lanes,
        )
        return records.withColumnRenamed("feed_offset", "row_id")

    # Hash the parameters: they can filter the feed, but may hold a token that must not be persisted.
    digest = hashlib.sha256(
        json.dumps(sorted(filtered_endpoint.params.items())).encode()
    ).hexdigest()
    return Feed(
        f"{filtered_endpoint.url} where {filtered_endpoint.where} with parameters {digest}",
        read,
    )


def _format_sql_strings(values: tuple[str, ...]) -> str:
    return ", ".join("'" + value.replace("'", "''") + "'" for value in values)
