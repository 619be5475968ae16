"""Streaming jobs over the complaint and permit feeds. Either may lag the other by any amount."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from geopanel.functions.columns import double_literal, named_exprs
from geopanel.operators import grid
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans import cases, geocoding, panel, permits, shoots
from geopanel.plans.blocks import BLOCK
from geopanel.plans.panel import BLOCK_DAY_KEYS
from geopanel.session import materialize, run_concurrently
from geopanel.sources.store import Store
from geopanel.streaming.job import TableSpec, StreamJob
from geopanel.study import Study

_PERMIT_COLUMNS = ["row_id", "startdatetime", "enddatetime", "parkingheld"]


class _CombinedFeedJob(StreamJob):
    """Reads complaints and permits in one query, so that one commit covers both."""

    _case_columns: tuple[str, ...] = ("x", "y", "date")

    def __init__(self, store: Store, street_index_df: DataFrame, study: Study) -> None:
        super().__init__(store)
        self._street_index = street_index_df
        self._study = study

    def rows(self, case_feed_df: DataFrame, permit_feed_df: DataFrame) -> DataFrame:
        cases_df = cases.get_case_points(
            cases.filter_to_study(case_feed_df, self._study)
        )
        permits_df = permits.in_study(permit_feed_df, self._study)
        return cases_df.selectExpr("true AS is_case", *self._case_columns).unionByName(
            permits_df.selectExpr("false AS is_case", *_PERMIT_COLUMNS),
            allowMissingColumns=True,
        )

    def _split(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a micro-batch into complaints and geocoded permit sites, one row per site-day."""
        batch_df = materialize(batch_df)
        permits_df = batch_df.filter("NOT is_case").select(*_PERMIT_COLUMNS)
        street_index_df = self._street_index
        if self.past_backlog:
            street_index_df = geocoding.prune_street_index(permits_df, street_index_df)
        geocoded_df = geocoding.geocode_permits(
            permits_df, street_index_df, self._study.min_segments
        )
        sites_df = geocoded_df.select("row_id", "x", "y", "start_time", "end_time")
        cases_df = batch_df.filter("is_case").select(*self._case_columns)
        return cases_df, permits.shooting_days(sites_df, self._study)


def _sum_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = named_exprs(permits="sum(permits)", cases_311="sum(cases_311)")
    return counts.groupBy(*BLOCK_DAY_KEYS, "boro_cd").agg(*sum_exprs)


class ActivityCountsJob(_CombinedFeedJob):
    """Maintains the panel's non-zero rows in the ``counts`` table. Input is not deduplicated."""

    keyed = {"counts": TableSpec("boro, block", "date", _sum_counts)}

    def __init__(
        self,
        store: Store,
        street_index_df: DataFrame,
        features: ShapeIndex,
        blocks: DataFrame,
        study: Study,
    ) -> None:
        super().__init__(store, street_index_df, study)
        self._features = features
        self._blocks = blocks

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        cases_df, site_days_df = self._split(batch_df)
        shape_index = self._features
        if self.past_backlog:
            site_days_df = materialize(site_days_df.select(*cases_df.columns))
            shape_index = shape_index.around(cases_df.union(site_days_df))
        panel_df = panel.count_activity(shape_index, site_days_df, cases_df).join(
            self._blocks, BLOCK
        )
        counts_df = panel_df.select(*BLOCK_DAY_KEYS, "boro_cd", "permits", "cases_311")
        return {"counts": materialize(counts_df)}


class ShootComplaintsJob(_CombinedFeedJob):
    """Appends to ``alerts`` each complaint made near a film shoot while its permit was active.

    New complaints are joined to all sites, and new sites to previously stored complaints, so each
    pair is emitted exactly once: in the micro-batch where the later record arrives. Both are stored
    by date and map tile, so a micro-batch reads only the stored rows near its own.
    """

    _case_columns = ("row_id", "x", "y", "date", "created_time", "complaint_type")

    def __init__(self, store: Store, street_index_df: DataFrame, study: Study) -> None:
        super().__init__(store, street_index_df, study)
        tile_key = ", ".join(
            grid.cell_index(axis, double_literal(10 * study.radius + 1))
            for axis in "xy"
        )
        self.keyed = dict.fromkeys(["cases", "sites"], TableSpec(tile_key, "date"))

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        cases_df, site_days_df = self._split(batch_df)
        new_cases_df, new_sites_df = run_concurrently(
            batch_df.sparkSession,
            lambda: self.unseen("cases", cases_df),
            lambda: self.unseen("sites", site_days_df),
        )
        alerts_df = self._pairs(new_sites_df, new_cases_df)
        if self.past_backlog:
            stored_sites_df = self.stored_around(
                "sites", self._surroundings(new_cases_df)
            )
            stored_cases_df = self.stored_around(
                "cases", self._surroundings(new_sites_df)
            )
            alerts_df = self._pairs(
                new_sites_df.unionByName(stored_sites_df), new_cases_df
            ).union(self._pairs(new_sites_df, stored_cases_df))
        return {"cases": new_cases_df, "sites": new_sites_df, "alerts": alerts_df}

    def _surroundings(self, df: DataFrame) -> DataFrame:
        """Return each row's search bounding box corners, which cover every tile in its radius."""
        half_width = grid.reach(self._study.radius)
        corners = ", ".join(
            f"x {x_sign} {half_width}, y {y_sign} {half_width}"
            for x_sign in "+-"
            for y_sign in "+-"
        )
        return df.selectExpr("date", f"stack(4, {corners}) AS (x, y)")

    def _pairs(self, site_days_df: DataFrame, cases_df: DataFrame) -> DataFrame:
        return shoots.match_complaints_to_active_permits(
            site_days_df, cases_df, self._study.radius
        )
