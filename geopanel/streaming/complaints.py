"""Streaming jobs over the complaint feed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from geopanel.functions.clock import time_bucket_start
from geopanel.functions.columns import named_exprs
from geopanel.functions.parsing import wall_clock
from geopanel.operators.keyed import skew_join, distinct_join_keys, get_latest_records
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans import cases
from geopanel.plans.blocks import BLOCK
from geopanel.session import materialize
from geopanel.sources.store import Store
from geopanel.streaming.job import TableSpec, StreamJob
from geopanel.study import Study

_BURST_KEYS = ["x", "y", "complaint_type"]
_WINDOW_KEYS = [*BLOCK, "window_start"]
_SPAN_AGGREGATES = {
    "lowest_row_id": "min(lowest_row_id)",
    "first_time": "min(first_time)",
    "last_time": "max(last_time)",
    "cases": "sum(cases)",
}
_SEEN_TABLE_SPEC = TableSpec("row_id", "date")


class OpenCasesJob(StreamJob):
    """Upserts the latest version of each complaint into the ``cases`` table."""

    keyed = {
        "cases": TableSpec(
            "unique_key", fold=lambda df: get_latest_records(df, "unique_key", "row_id")
        )
    }

    def rows(self, feed_df: DataFrame) -> DataFrame:
        return feed_df.select(
            "unique_key",
            "row_id",
            "agency",
            wall_clock("created_date").cast("date").alias("date"),
            wall_clock("closed_date").isNull().alias("is_open"),
        )

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {"cases": materialize(self.keyed["cases"].fold(batch_df))}

    def backlog(self) -> DataFrame:
        """Count total and open complaints by agency and creation date."""
        dated_df = self.store.read("cases").filter("date IS NOT NULL")
        counts = named_exprs(cases="count(*)", open_cases="count_if(is_open)")
        return dated_df.groupBy("agency", "date").agg(*counts)


def _merge_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy(*_BURST_KEYS, "slot").agg(*named_exprs(**_SPAN_AGGREGATES))


def _drop_superseded_bursts(bursts: DataFrame) -> DataFrame:
    """Drop bursts contained in another burst. Bursts only grow or merge, so these are stale."""
    covered_until = """max(last_time) OVER (
        PARTITION BY x, y, complaint_type ORDER BY first_time, last_time DESC, cases DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until"""
    return bursts.selectExpr("*", covered_until).filter(
        "coalesce(last_time > covered_until, true)"
    )


class ComplaintBurstsJob(StreamJob):
    """Sessionizes complaints by location and type into the ``bursts`` table.

    Complaints are pre-aggregated into time buckets (``slots``) no longer than the session gap, so
    a bucket never spans two bursts. The number of buckets per location is bounded by the study
    window, regardless of complaint volume.
    """

    keyed = {
        "seen": _SEEN_TABLE_SPEC,
        "slots": TableSpec(", ".join(_BURST_KEYS), fold=_merge_slots),
        "bursts": TableSpec(", ".join(_BURST_KEYS), fold=_drop_superseded_bursts),
    }

    def __init__(
        self, store: Store, study: Study, gap_hours: int = 2, min_cases: int = 3
    ) -> None:
        super().__init__(store)
        self._study = study
        self._gap_hours = int(gap_hours)
        self._min_cases = int(min_cases)

    def rows(self, feed_df: DataFrame) -> DataFrame:
        points_df = cases.get_case_points(cases.filter_to_study(feed_df, self._study))
        return points_df.select("row_id", *_BURST_KEYS, "created_time", "date")

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        new_df = self.unseen("seen", batch_df)
        slot_exprs = named_exprs(
            slot=time_bucket_start("created_time", self._gap_hours),
            lowest_row_id="row_id",
            first_time="created_time",
            last_time="created_time",
            cases="1L",
        )
        slots = affected_df = materialize(
            _merge_slots(new_df.select(*_BURST_KEYS, *slot_exprs))
        )
        if self.store.has("slots"):
            batch_keys_df = distinct_join_keys(slots, *_BURST_KEYS)
            existing_df = skew_join(
                self.stored_around("slots", slots),
                batch_keys_df,
                _BURST_KEYS,
                "left_semi",
            )
            affected_df = _merge_slots(slots.unionByName(existing_df))
        bursts = materialize(self._bursts(affected_df))
        return {
            "seen": new_df.select("row_id", "date"),
            "slots": slots,
            "bursts": bursts,
        }

    def _bursts(self, slots: DataFrame) -> DataFrame:
        over_clause = "OVER (PARTITION BY x, y, complaint_type ORDER BY slot)"
        gap_expr = f"first_time - lag(last_time) {over_clause}"
        return (
            slots.selectExpr(
                "*", f"{gap_expr} > INTERVAL {self._gap_hours} HOURS AS opens"
            )
            .selectExpr("*", f"count_if(opens) {over_clause} AS burst")
            .groupBy(*_BURST_KEYS, "burst")
            .agg(*named_exprs(**_SPAN_AGGREGATES))
            .filter(f"cases >= {self._min_cases}")
            .select("lowest_row_id", *_BURST_KEYS, "first_time", "last_time", "cases")
        )


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WINDOW_KEYS, "date").agg(*named_exprs(cases="sum(cases)"))


def _get_max_window_counts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*_WINDOW_KEYS).agg(*named_exprs(cases="max(cases)"))


class BlockSurgesJob(StreamJob):
    """Maintains ``alerts`` for sliding windows with at least ``min_cases`` complaints near a block."""

    keyed = {
        "seen": _SEEN_TABLE_SPEC,
        "counts": TableSpec("boro, block", "date", _sum_window_counts),
        "alerts": TableSpec(
            "boro, block", "to_date(window_start)", _get_max_window_counts
        ),
    }

    def __init__(
        self,
        store: Store,
        block_index: ShapeIndex,
        study: Study,
        window_hours: int = 6,
        step_hours: int = 2,
        min_cases: int = 5,
    ) -> None:
        if 24 % step_hours or window_hours % step_hours:
            raise ValueError("the step must divide both a day and the window")
        super().__init__(store)
        self._ground = block_index
        self._study = study
        self._lags = range(0, window_hours, step_hours)
        self._min_cases = int(min_cases)

    def rows(self, feed_df: DataFrame) -> DataFrame:
        slot_expr = f"{time_bucket_start('created_time', self._lags.step)} AS slot"
        points_df = cases.get_case_points(cases.filter_to_study(feed_df, self._study))
        return points_df.selectExpr("row_id", "x", "y", slot_expr, "date")

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        new_df = self.unseen("seen", batch_df)
        window_starts = ", ".join(
            f"slot - INTERVAL {hours} HOURS" for hours in self._lags
        )
        block_index = self._ground.around(new_df) if self.past_backlog else self._ground
        windows_df = (
            block_index.sums_near(
                new_df.select("x", "y", "slot"), BLOCK, ["slot"], cases="points"
            )
            .selectExpr(
                *BLOCK, f"explode(array({window_starts})) AS window_start", "cases"
            )
            .selectExpr("*", "to_date(window_start) AS date")
        )
        batch_counts_df = totals_df = materialize(_sum_window_counts(windows_df))
        if self.store.has("counts"):
            batch_keys_df = distinct_join_keys(batch_counts_df, *_WINDOW_KEYS)
            existing_df = self.stored_around("counts", batch_counts_df).join(
                batch_keys_df, _WINDOW_KEYS, "left_semi"
            )
            totals_df = _sum_window_counts(batch_counts_df.unionByName(existing_df))
        alerts = materialize(
            totals_df.filter(f"cases >= {self._min_cases}").drop("date")
        )
        return {
            "seen": new_df.select("row_id", "date"),
            "counts": batch_counts_df,
            "alerts": alerts,
        }
