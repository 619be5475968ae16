"""Maintain the latest version of each complaint through incremental upserts from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopanel.functions.columns import named_exprs
from geopanel.operators.keyed import skew_join, distinct_join_keys, get_latest_records
from geopanel.operators.shape_index import ShapeIndex
from geopanel.plans import cases, panel, versions
from geopanel.plans.blocks import BLOCK
from geopanel.plans.panel import BLOCK_DAY_KEYS
from geopanel.session import materialize
from geopanel.sources.store import Store
from geopanel.sources.tables import CASE_FIELDS
from geopanel.study import Study

_PULL_KEY = ["pull_id", "page_size"]
# Metadata key recording which study, if any, the stored counts are valid for.
_COUNTED_FOR_KEY = "counted_for"
_STORED_COLUMNS = [*CASE_FIELDS, "fetch_id", "record_no"]


class CaseStore:
    """Merge-on-read store with one row per ``unique_key``: a large ``base`` plus ``revised`` rows.

    A merge rewrites only the small revised table. Each change is a single commit, so an
    interrupted merge leaves the previous state readable.
    """

    def __init__(self, store: Store) -> None:
        self.store = store

    def load(self, feed: DataFrame) -> None:
        """Initialize an empty store with the last delivered record for each case."""
        if self.store.has("base"):
            raise ValueError(
                f"{self.store.path} is already loaded; merge later pulls into it"
            )
        latest = get_latest_records(feed, "unique_key", "row_id")
        base = latest.selectExpr(
            *CASE_FIELDS, "bigint(NULL) AS fetch_id", "int(NULL) AS record_no"
        )
        self.store.commit(replace={"base": base})

    def current(self) -> DataFrame:
        """Return the current version of each case with the ``action`` from the last merge."""
        base = self.store.read("base").selectExpr("*", "'kept' AS action")
        if not self.store.has("revised"):
            return base
        revised = self.store.read("revised")
        unrevised = base.join(
            distinct_join_keys(revised, "unique_key"), "unique_key", "left_anti"
        )
        return unrevised.unionByName(revised)

    def merge(self, records: DataFrame) -> None:
        """Upsert pulled records by ``unique_key``. Records with a null key are quarantined."""
        revisions = versions.detect_case_changes(self.current(), records)
        self.store.commit(
            replace=self._revised_tables(records, revisions),
            notes={_COUNTED_FOR_KEY: None},
        )

    def compact(self) -> None:
        """Compact revised rows into the base table. Run once they are a sizable fraction of it."""
        snapshot = self.current()
        self.store.commit(
            replace={"base": snapshot.drop("action"), "revised": snapshot.limit(0)}
        )

    def _revised_tables(
        self, records: DataFrame, revisions: DataFrame
    ) -> dict[str, DataFrame]:
        revised = revisions.select("new.*", "fetch_id", "record_no", "action")
        quarantine = records.filter("unique_key IS NULL").selectExpr(
            "*", "'no_key' AS reason"
        )
        if self.store.has("revised"):
            unmatched = self.store.read("revised").join(
                revised, "unique_key", "left_anti"
            )
            revised = revised.union(unmatched.selectExpr(*_STORED_COLUMNS, "'kept'"))
        if self.store.has("quarantine"):
            quarantine = quarantine.unionByName(
                self.store.read("quarantine")
            ).distinct()
        return {"revised": revised, "quarantine": quarantine}


class CountedCaseStore(CaseStore):
    """A `CaseStore` that incrementally maintains complaint counts by block and day.

    A merge spatially joins only the changed cases and appends the deltas to ``counts``. The
    cases, counts and ``applied_pulls`` are committed atomically.
    """

    def __init__(
        self, store: Store, features: ShapeIndex, blocks: DataFrame, study: Study
    ) -> None:
        super().__init__(store)
        self._features = features
        self._blocks = blocks
        self._study = study

    def counts(self) -> DataFrame:
        """Return the number of ``cases`` per block and day, omitting zero counts."""
        totals = (
            self._saved_counts()
            .groupBy(*BLOCK_DAY_KEYS)
            .agg(*named_exprs(cases="sum(cases)"))
        )
        return totals.filter("cases != 0")

    def changes(self) -> DataFrame:
        """Return the block-days changed by the last merge, with their counts before and after."""
        return self.store.read("changes")

    def merge(self, records: DataFrame) -> None:
        """Upsert cases and update their counts, skipping pulls that were already applied."""
        stored_counts = self._saved_counts()
        if self.store.has("applied_pulls"):
            records = skew_join(
                records, self.store.read("applied_pulls"), _PULL_KEY, "left_anti"
            )
        revisions = materialize(versions.detect_case_changes(self.current(), records))
        signed_versions = revisions.filter("action != 'unchanged'").selectExpr(
            "stack(2, new, 1, old, -1) AS (version, sign)"
        )
        deltas = materialize(self._count(signed_versions.select("version.*", "sign")))
        prior_counts = stored_counts.join(
            distinct_join_keys(deltas, *BLOCK_DAY_KEYS), BLOCK_DAY_KEYS, "left_semi"
        )
        changes = (
            prior_counts.selectExpr("*", "cases AS before")
            .union(deltas.selectExpr("*", "0L"))
            .groupBy(*BLOCK_DAY_KEYS)
            .agg(*named_exprs(cases_before="sum(before)", cases_after="sum(cases)"))
        )
        self.store.commit(
            replace={**self._revised_tables(records, revisions), "changes": changes},
            append={
                "counts": deltas,
                "applied_pulls": records.select(*_PULL_KEY).distinct(),
            },
        )

    def _saved_counts(self) -> DataFrame:
        if self.store.note(_COUNTED_FOR_KEY) != repr(self._study):
            counts = self._count(self.current().selectExpr("*", "1 AS sign"))
            self.store.commit(
                replace={"counts": counts}, notes={_COUNTED_FOR_KEY: repr(self._study)}
            )
        return self.store.read("counts")

    def _count(self, signed_cases: DataFrame) -> DataFrame:
        points = cases.get_case_points(cases.filter_to_study(signed_cases, self._study))
        totals = panel.compute_weighted_counts(
            self._features, points, {"cases": points["sign"]}
        )
        return totals.filter("cases != 0").join(self._blocks, BLOCK, "left_semi")
