"""Streaming jobs over the permit feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from geopanel.functions.columns import named_exprs
from geopanel.operators.keyed import get_latest_records
from geopanel.plans import geocoding, permits, pulls
from geopanel.session import materialize
from geopanel.sources.store import Store
from geopanel.sources.tables import PERMIT_FIELDS
from geopanel.streaming.job import TableSpec, StreamJob
from geopanel.study import Study


class PermitPagesJob(StreamJob):
    """Stages the study's permits from saved pages in ``records``; bad fetches go to ``quarantine``."""

    def __init__(self, store: Store, study: Study) -> None:
        super().__init__(store)
        self._study = study

    def rows(self, fetches_df: DataFrame) -> DataFrame:
        return fetches_df.filter("resource = 'permits'")

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        records_df = pulls.extract_records(batch_df, PERMIT_FIELDS).drop("page_size")
        invalid_df = (
            pulls.validate_fetches(batch_df)
            .filter("reason IS NOT NULL")
            .drop("records")
        )
        return {
            "records": permits.in_study(records_df, self._study),
            "quarantine": invalid_df,
        }


class PermitCalendarJob(StreamJob):
    """Maintains the filming locations of each permit's latest version.

    The ``calendar`` table has one row per permit with an array of its sites, so an amendment
    replaces them all in a single upsert, even if the new version has no sites.
    """

    keyed = {
        "calendar": TableSpec(
            "eventid", fold=lambda df: get_latest_records(df, "eventid", "row_id")
        )
    }

    def __init__(self, store: Store, street_index: DataFrame, study: Study) -> None:
        super().__init__(store)
        self._street_index = street_index
        self._study = study

    def rows(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.select(
            "eventid", "row_id", "startdatetime", "enddatetime", "parkingheld"
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        latest_df = materialize(get_latest_records(batch_df, "eventid", "row_id"))
        permits_df = permits.in_study(latest_df, self._study)
        street_index = self._street_index
        if self.past_backlog:
            street_index = geocoding.prune_street_index(permits_df, street_index)
        geocoded_df = geocoding.geocode_permits(
            permits_df, street_index, self._study.min_segments
        )
        # The collected list is bounded because a permit's sites are all parsed from one feed row.
        sites_df = geocoded_df.groupBy("eventid").agg(
            *named_exprs(
                sites="collect_list(struct(segment_no, x, y, start_time, end_time))"
            )
        )
        updates_df = latest_df.select("eventid", "row_id").join(
            sites_df, "eventid", "left"
        )
        return {"calendar": materialize(updates_df)}

    def shooting_days(self) -> DataFrame:
        """Return one row per current permit, segment and day."""
        sites_df = self.store.read("calendar").selectExpr(
            "eventid", "row_id", "inline(sites)"
        )
        days_df = permits.shooting_days(sites_df, self._study)
        return days_df.select("eventid", "segment_no", "date", "row_id", "x", "y")
