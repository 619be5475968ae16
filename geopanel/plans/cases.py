"""Filter complaints to a study and parse their timestamps and coordinates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct

from geopanel.functions.columns import evaluate_once
from geopanel.functions.parsing import decimal_number, finite_or_null, wall_clock
from geopanel.operators.keyed import get_latest_records
from geopanel.study import Study

COORDINATE_COLUMNS = ("x_coordinate_state_plane", "y_coordinate_state_plane")
HAS_LOCATION = "x IS NOT NULL AND y IS NOT NULL"


def has_valid_created_time() -> Column:
    """Return a predicate that is true when ``created_date`` parses as a timestamp."""
    return isnotnull(wall_clock("created_date"))


def build_study_filters(study: Study) -> dict[str, Column]:
    """Return the ordered predicates that a feed row must satisfy, keyed by rejection reason.

    A valid timestamp starts with its date, so the date range filter compares raw strings and can be
    pushed down to the scan.
    """
    complaint_type = col("complaint_type")
    return {
        "bad_time": has_valid_created_time(),
        "outside_window": expr(
            f"created_date >= '{study.start}' AND created_date < '{study.day_after}'"
        ),
        "other_agency": col("agency").isin(list(study.agencies)),
        "excluded_type": isnotnull(complaint_type)
        & ~complaint_type.isin(list(study.excluded_types)),
    }


def filter_to_study(feed: DataFrame, study: Study) -> DataFrame:
    """Filter raw feed rows to the study's dates, agencies and types, keeping duplicates."""
    for predicate in reversed(build_study_filters(study).values()):
        feed = feed.filter(predicate)
    return feed


def add_typed_columns(cases: DataFrame) -> DataFrame:
    """Add ``created_time``, ``date``, ``x`` and ``y``, each null where parsing fails."""
    x, y = map(decimal_number, COORDINATE_COLUMNS)
    parsed_values = struct(
        wall_clock("created_date").alias("time"), x.alias("x"), y.alias("y")
    )
    columns = {
        "created_time": expr("_read.time"),
        "date": expr("to_date(_read.time)"),
        "x": finite_or_null("_read.x"),
        "y": finite_or_null("_read.y"),
    }
    return (
        cases.withColumn("_read", evaluate_once(parsed_values))
        .withColumns(columns)
        .drop("_read")
    )


def get_case_points(cases: DataFrame) -> DataFrame:
    """Return typed cases with valid ``x`` and ``y``, with no fallback to latitude and longitude."""
    return add_typed_columns(cases).filter(HAS_LOCATION)


def get_latest_case_points(feed: DataFrame, study: Study) -> DataFrame:
    """Return ``x``, ``y`` and ``date`` of each case's latest record, if it is in the study."""
    filter_cols = ["created_date", "agency", "complaint_type", *COORDINATE_COLUMNS]
    latest_records = get_latest_records(
        feed.select("unique_key", "row_id", *filter_cols), "unique_key", "row_id"
    )
    return get_case_points(filter_to_study(latest_records, study)).select(
        "x", "y", "date"
    )


def deduplicate_cases(case_points: DataFrame, *columns: str) -> DataFrame:
    """Select ``row_id`` and ``columns``, dropping duplicate deliveries of the same row."""
    return case_points.select("row_id", *columns).distinct()
