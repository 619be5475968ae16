"""Invalid feed rows and segments, in a schema shared by all quarantine tables.

A fault record has a ``feed``, the ``row_id``, a ``segment_no`` for segment-level faults, a
``reason`` and the offending ``raw_values`` as JSON.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from geopanel.plans import cases, geocoding, permits

PARSE_ERROR_REASONS = ("bad_time", "bad_location", "no_text", "bad_segment", "bad_file")


class MalformedInputError(ValueError):
    """Raised in strict mode when a timestamp, number, segment or map file cannot be parsed."""


def find_invalid_case_times(feed: DataFrame) -> DataFrame:
    """Return fault records for complaints without a valid creation timestamp."""
    return _build_fault_records(
        feed.filter(~cases.has_valid_created_time()),
        "cases",
        "bad_time",
        "created_date",
    )


def find_invalid_locations(typed_cases: DataFrame) -> DataFrame:
    """Return fault records for complaints with a missing or invalid coordinate."""
    invalid_cases = typed_cases.filter(f"NOT ({cases.HAS_LOCATION})")
    return _build_fault_records(
        invalid_cases, "cases", "bad_location", *cases.COORDINATE_COLUMNS
    )


def find_invalid_permit_times(feed: DataFrame) -> DataFrame:
    """Return fault records for permits whose start or end timestamp cannot be parsed."""
    invalid_permits = feed.filter(~permits.has_valid_times())
    return _build_fault_records(
        invalid_permits, "permits", "bad_time", "startdatetime", "enddatetime"
    )


def find_missing_street_texts(staged_permits: DataFrame) -> DataFrame:
    """Return fault records for permits whose street list (``parkingheld``) is null."""
    return _build_fault_records(
        staged_permits.filter("parkingheld IS NULL"),
        "permits",
        "no_text",
        "parkingheld",
    )


def find_malformed_segments(segments: DataFrame) -> DataFrame:
    """Return fault records for segments that do not match ``MAIN between FROM and TO``."""
    return _build_fault_records(
        segments.filter("NOT parsed"), "permits", "bad_segment", "segment"
    )


def find_unlocated_segments(midpoints: DataFrame) -> DataFrame:
    """Return fault records for segments with an endpoint that is not on the basemap."""
    unmatched_segments = midpoints.filter(f"NOT ({geocoding.IS_GEOCODED})")
    return _build_fault_records(unmatched_segments, "permits", "not_located", "segment")


def report_rejected_map_files(map_name: str, rejected_files: DataFrame) -> DataFrame:
    """Return fault records for rejected files, with the map as ``feed`` and file as ``row_id``."""
    return _build_fault_records(
        rejected_files.withColumnRenamed("file_id", "row_id"),
        map_name,
        "bad_file",
        "reason",
    )


def union_faults(*faults: DataFrame) -> DataFrame:
    """Union several DataFrames of fault records."""
    return reduce(DataFrame.union, faults)


def raise_on_parse_errors(faults: DataFrame) -> None:
    """Raise `MalformedInputError` if there is any fault other than an unknown intersection."""
    first_error = faults.filter(f"reason IN {PARSE_ERROR_REASONS}").first()
    if first_error:
        raise MalformedInputError(
            f"{first_error.reason} in row {first_error.row_id} of {first_error.feed}: {first_error.raw_values}"
        )


def _build_fault_records(
    df: DataFrame, feed_name: str, reason: str, *raw_cols: str
) -> DataFrame:
    return df.selectExpr(
        f"'{feed_name}' AS feed",
        "row_id",
        "segment_no" if "segment" in raw_cols else "int(NULL) AS segment_no",
        f"'{reason}' AS reason",
        f"to_json(struct({', '.join(raw_cols)}), map('ignoreNullFields', 'false')) AS raw_values",
    )
