"""Base class for streaming jobs that apply each micro-batch to a store exactly once.

Rows can arrive weeks late and must not be dropped, so a watermark could never evict operator state.
State is kept in tables instead, which contain only current rows after each batch. A keyed table
(see `TableSpec`) has partitions of bounded size, and a batch reads and rewrites only the partitions
containing its keys. All other tables are append-only logs.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from geopanel.functions.columns import named_exprs
from geopanel.operators.keyed import distinct_join_keys
from geopanel.session import fan_out, materialize, run_concurrently
from geopanel.sources.store import Store

_DAYS_PER_PARTITION = (32, 16, 8, 4, 2)
# Each task sorts its entire output, so limit it to roughly this many full partitions of rows.
_PARTITIONS_PER_TASK = 5


@dataclass(frozen=True)
class TableSpec:
    """Partitioning scheme and merge logic for a keyed table.

    Attributes:
        key: Comma-separated SQL expressions that are hashed to assign each row to a bucket.
        date: Optional SQL expression for the partition date, roughly within the study window.
        fold: Reduces the union of existing rows and changes to the current rows.
    """

    key: str
    date: str | None = None
    fold: Callable[[DataFrame], DataFrame] = lambda df: df

    def period(self, days: int) -> str:
        """Return a SQL expression that labels a row's date bucket of ``days`` days."""
        if self.date is None:
            return "'any'"
        return f"string(date_sub({self.date}, pmod(unix_date({self.date}), {days})))"

    def part(self, days: int, num_buckets: int) -> str:
        """Return a SQL expression for a row's partition name."""
        return f"concat({self.period(days)}, '_', pmod(xxhash64({self.key}), {num_buckets}))"


class StreamJob(ABC):
    """A streaming query that incrementally updates the tables of one store.

    Table updates are committed atomically with the batch ID. On restart, Spark replays the
    unfinished batch, which is either skipped or applied to the same state as on the first attempt.
    """

    keyed: Mapping[str, TableSpec] = {}
    rows_per_part = 100_000
    merge_width = 16

    def __init__(self, store: Store) -> None:
        self.store = store

    @abstractmethod
    def rows(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's stateless transformations and return a single stream."""

    @abstractmethod
    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        """Return each table's changes for a micro-batch of `rows`.

        Changes to keyed tables must already be reduced (see `TableSpec.fold`) and materialized.
        """

    def start(
        self, *streams: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.rows(*streams)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.store.path}/_progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the `changes` of a batch, skipping it if it is already committed."""
        last_batch_id = self.store.note("batch_id", -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"got batch {batch_id}, but {self.store.path} is at batch {last_batch_id}"
            )
        append = dict(self.changes(batch_df))
        replace = {}
        metadata = {"batch_id": batch_id}
        merges = [
            partial(self._merged, table, append.pop(table)) for table in self.keyed
        ]
        if num_to_compact := self._folders_to_merge(batch_id + 1):
            for log_table, df in append.items():
                append[log_table] = self.store.read(
                    log_table, last=num_to_compact
                ).unionByName(df)
        for table, (df, layout) in zip(
            self.keyed, run_concurrently(self.store.spark, *merges)
        ):
            same_partitioning = layout["split"] == self._layout(table)["split"]
            (append if same_partitioning else replace)[table] = df
            metadata[f"layout of {table}"] = layout
        self.store.commit(
            append=append,
            replace=replace,
            notes=metadata,
            absorbing=num_to_compact,
            split_by=dict.fromkeys(self.keyed, "part"),
        )

    @property
    def past_backlog(self) -> bool:
        """Whether the first batch is committed. Later ones are small relative to the static maps."""
        return self.store.note("batch_id") is not None

    def stored_around(self, table: str, df: DataFrame) -> DataFrame:
        """Read only the partitions of a keyed table that the rows of ``df`` map to."""
        partition_expr = self.keyed[table].part(*self._layout(table)["split"])
        return self.store.read(
            table, parts=set(df.selectExpr(f"collect_set({partition_expr})").first()[0])
        )

    def unseen(self, table: str, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and drop rows whose ``row_id`` is already in the keyed table."""
        df = materialize(df.distinct())
        if not self.store.has(table):
            return df
        seen_df = self.stored_around(table, df).join(
            distinct_join_keys(df, "row_id"), "row_id", "left_semi"
        )
        return materialize(df.join(seen_df, "row_id", "left_anti").select(*df.columns))

    def _layout(self, table: str) -> dict[str, Any]:
        """Return the layout metadata of a keyed table.

        ``split`` is ``[days per partition, bucket count]`` and ``changes`` is the cumulative
        number of changed rows for each day.
        """
        return self.store.note(f"layout of {table}", {"split": None, "changes": {}})

    def _merged(
        self, table: str, changes_df: DataFrame
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Merge changes into the affected partitions and return their rows and the new layout.

        Low-volume days share a partition to avoid small files. When the busiest day may have
        outgrown its partitions, the whole table is rewritten with fewer days per partition or,
        failing that, twice as many buckets. The amortized cost is two extra writes per row.
        """
        spec = self.keyed[table]
        old_layout = self._layout(table)
        daily_counts = (
            changes_df.groupBy(*named_exprs(day=spec.period(1))).count().collect()
        )
        daily_totals = Counter(old_layout["changes"]) + Counter(dict(daily_counts))
        max_daily_rows = max(daily_totals.values(), default=0)
        days = next(
            (
                days
                for days in _DAYS_PER_PARTITION
                if days * max_daily_rows < self.rows_per_part
            ),
            1,
        )
        partitioning = [
            days if spec.date else 1,
            1 << (max_daily_rows // self.rows_per_part).bit_length(),
        ]

        merged_df = changes_df
        max_rows = daily_totals.total()
        if self.store.has(table):
            same_partitioning = partitioning == old_layout["split"]
            existing_df = (
                self.stored_around(table, changes_df)
                if same_partitioning
                else self.store.read(table)
            )
            merged_df = spec.fold(existing_df.unionByName(changes_df)).select(
                *changes_df.columns
            )
            if same_partitioning:
                max_rows = min(
                    max_rows,
                    sum(count for _, count in daily_counts) * self.rows_per_part,
                )
        num_tasks = max_rows // (_PARTITIONS_PER_TASK * self.rows_per_part)
        partitioned_df = fan_out(
            merged_df.select("*", *named_exprs(part=spec.part(*partitioning))),
            "part",
            min_tasks=num_tasks,
        )
        return partitioned_df, {"split": partitioning, "changes": daily_totals}

    def _folders_to_merge(self, num_batches: int) -> int:
        """Return how many of each log table's latest folders to compact in this batch.

        Compaction is tiered: ``merge_width`` folders of one tier merge into one of the next. Both
        the folder count and the write amplification grow logarithmically with the batch count.
        """
        num_folders = 0
        while num_batches % self.merge_width == 0:
            num_folders = num_folders + self.merge_width - 1
            num_batches = num_batches // self.merge_width
        return num_folders
