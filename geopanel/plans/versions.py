"""Record versioning: change detection for complaints and version history for permits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.operators.keyed import distinct_join_keys, get_latest_records
from geopanel.operators.running import with_preceding, with_range_buckets
from geopanel.session import materialize
from geopanel.sources.tables import CASE_FIELDS

TRACKED_FIELDS = ("startdatetime", "enddatetime", "parkingheld")


def detect_case_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify the latest incoming record per ``unique_key`` as inserted, updated or unchanged.

    The result has the fields as structs ``old`` (null for a new key) and ``new``, the record's
    ``fetch_id`` and ``record_no``, and the ``action``. Records older than the stored version are
    dropped, so batches can be merged in any order.
    """
    fields_struct = f"struct({', '.join(CASE_FIELDS)})"
    latest_records = get_latest_records(
        incoming, "unique_key", "fetch_id", "record_no"
    ).selectExpr("unique_key", f"{fields_struct} AS new", "fetch_id", "record_no")
    # Semi-join on the incoming keys first to keep unaffected wide rows out of the outer join.
    incoming_keys = distinct_join_keys(incoming, "unique_key")
    affected_records = stored.join(incoming_keys, "unique_key", "left_semi").selectExpr(
        "unique_key",
        f"{fields_struct} AS old",
        "struct(fetch_id, record_no) AS _stored_as",
    )
    action = "if(old IS NULL, 'inserted', if(old = new, 'unchanged', 'updated'))"
    return (
        latest_records.join(affected_records, "unique_key", "left")
        .filter("old IS NULL OR struct(fetch_id, record_no) >= _stored_as")
        .selectExpr("old", "new", "fetch_id", "record_no", f"{action} AS action")
    )


def get_permit_snapshots(feed: DataFrame) -> DataFrame:
    """Return the `TRACKED_FIELDS` of each feed row with an ``eventid``, once per ``row_id``."""
    return (
        feed.filter("eventid IS NOT NULL")
        .select("eventid", "row_id", *TRACKED_FIELDS)
        .distinct()
    )


def build_permit_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from `get_permit_snapshots`, with ``row_id`` validity ranges."""
    snapshots = with_range_buckets(materialize(snapshots), "row_id")
    fields_struct = f"struct({', '.join(TRACKED_FIELDS)})"
    with_previous = with_preceding(
        snapshots,
        ["eventid"],
        ["row_id"],
        before=("max", f"struct(row_id, {fields_struct} AS fields)"),
    )
    changes = materialize(
        with_previous.filter(f"NOT before.fields <=> {fields_struct}").drop("before")
    )
    numbered = with_preceding(changes, ["eventid"], ["row_id"], earlier=("sum", "1"))
    version_starts = numbered.selectExpr("*", "int(earlier + 1) AS version_no")
    version_ends = numbered.selectExpr(
        "eventid", "int(earlier) AS version_no", "row_id AS to_row_id"
    )
    return version_starts.join(
        version_ends, ["eventid", "version_no"], "left"
    ).selectExpr(
        "eventid",
        "version_no",
        "row_id AS from_row_id",
        "to_row_id",
        "to_row_id IS NULL AS is_current",
        *TRACKED_FIELDS,
    )
