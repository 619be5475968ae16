"""Test that streaming jobs match their reference SQL regardless of batching, order and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from geopanel.operators import shape_index
from geopanel.plans.city import City
from geopanel.sources.store import Store
from geopanel.sources.tables import RawTables
from geopanel.streaming.activity import ActivityCountsJob, ShootComplaintsJob
from geopanel.streaming.complaints import (
    BlockSurgesJob,
    ComplaintBurstsJob,
    OpenCasesJob,
)
from geopanel.streaming.job import TableSpec, StreamJob
from geopanel.streaming.permits import PermitCalendarJob, PermitPagesJob
from tests.support import assert_same_rows, create_df

CASES = ["service_requests"]
PERMITS = ["film_permits"]
BOTH = ["service_requests", "film_permits"]


@pytest.fixture(scope="module")
def city(spark, folder_of):
    return City(spark, folder_of("awkward"))


@pytest.fixture
def feed(spark, city, tmp_path):
    """Stream tables to a job in three micro-batches, restarting with a new job instance for each.

    The second batch compacts the output of the first. It commits to the store and then fails, so
    Spark replays it on restart.
    """

    def run_job(job_factory, table_names):
        source_tables = RawTables(spark, str(tmp_path))
        for batch_id in range(3):
            for name in table_names:
                table = pq.read_table(f"{city.tables.folder}/{name}.parquet")
                (folder := tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
                pq.write_table(table[batch_id::3], folder / f"{batch_id}.parquet")
            job = job_factory(Store(spark, tmp_path / "store"))
            job.merge_width, job.rows_per_part = 2, 60
            streams = [
                source_tables.stream(name, files_per_batch=1) for name in table_names
            ]
            if batch_id == 1:
                inject_failure_after_commit(job)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    job.catch_up(*streams)
            else:
                job.catch_up(*streams)
        assert job.store.note("batch_id") == 2
        return job

    return run_job


def inject_failure_after_commit(job):
    original_apply = job.apply

    def apply_then_fail(batch, batch_id):
        original_apply(batch, batch_id)
        raise RuntimeError("power cut")

    job.apply = apply_then_fail


class PassthroughJob(StreamJob):
    def rows(self, stream):
        return stream

    def changes(self, batch):
        return {"log": batch}


def test_append_only_table_uses_tiered_compaction(spark, store):
    job, folder_counts = PassthroughJob(store), []
    job.merge_width = 3
    for batch_id in range(10):
        job.apply(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        folder_counts.append(len(store.folders("log")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(store.read("log"), zip(range(10)))
    with pytest.raises(RuntimeError, match="is at batch 9"):
        job.apply(store.read("log"), 0)


def test_rows_rewritten_by_small_batch_stay_bounded_as_table_grows(spark, store):
    job = OpenCasesJob(store)
    rewritten_row_counts = []
    job.rows_per_part = 10
    for batch_id in range(50):
        previous_folders = set(store.folders("cases"))
        keys = ["same", *(f"new {batch_id} {n}" for n in range(3))]
        job.apply(
            create_df(
                spark, [(k, batch_id) for k in keys], "unique_key string, row_id int"
            ),
            batch_id,
        )
        replaced_folders = previous_folders - set(store.folders("cases"))
        rewritten_row_counts.append(
            sum(pq.read_table(folder).num_rows for folder in replaced_folders)
        )
    # Only the five batches that doubled the bucket count may read beyond their own four partitions.
    assert (
        sorted(rewritten_row_counts)[-6] <= 40 and max(rewritten_row_counts[-9:]) <= 40
    )
    expected = [
        ("same", 49),
        *((f"new {batch} {n}", batch) for batch in range(50) for n in range(3)),
    ]
    assert_same_rows(Store(spark, store.path).read("cases"), expected)


class DailyLogJob(PassthroughJob):
    keyed = {"log": TableSpec("id", "date")}


def test_low_volume_dates_share_partition_until_daily_volume_spikes(spark, store):
    job = DailyLogJob(store)
    job.rows_per_part = 100
    low_volume_df = spark.range(64).selectExpr(
        "id", "date_from_unix_date(int(id)) AS date"
    )
    late_df = spark.range(64, 65).selectExpr("id", "date'1970-01-09' AS date")
    spike_df = spark.range(65, 85).selectExpr("id", "date'1970-02-20' AS date")
    folders_by_batch = []
    for batch_id, batch in enumerate([low_volume_df, late_df, spike_df]):
        job.apply(batch, batch_id)
        folders_by_batch.append(set(store.folders("log")))
    assert [len(folders) for folders in folders_by_batch] == [2, 2, 16]
    assert len(folders_by_batch[0] & folders_by_batch[1]) == 1
    assert_same_rows(
        store.read("log"), low_volume_df.union(late_df).union(spike_df).collect()
    )


def test_permit_pages(feed, city, sql_on):
    job = feed(lambda store: PermitPagesJob(store, city.study), ["feed_pages"])
    assert_same_rows(
        job.store.read("records"), sql_on("awkward").rows("stream_permit_pages")
    )
    assert_same_rows(
        job.store.read("quarantine").select("fetch_id", "reason"), [(17, "http_error")]
    )


def test_permit_calendar(feed, city, sql_on):
    job = feed(
        lambda store: PermitCalendarJob(store, city.street_index, city.study), PERMITS
    )
    assert_same_rows(
        job.shooting_days(), sql_on("awkward").rows("stream_permit_amendments")
    )


def test_open_cases(feed, sql_on):
    assert_same_rows(
        feed(OpenCasesJob, CASES).backlog(), sql_on("awkward").rows("stream_open_cases")
    )


def test_complaint_bursts(feed, city, sql_on):
    job = feed(lambda store: ComplaintBurstsJob(store, city.study), CASES)
    expected = sql_on("awkward").rows("stream_complaint_bursts")
    assert expected.num_rows > 10
    assert_same_rows(job.store.read("bursts"), expected)


def test_block_surges(feed, city, sql_on):
    job = feed(
        lambda store: BlockSurgesJob(store, city.ground_index, city.study), CASES
    )
    expected = sql_on("awkward").rows("stream_block_surges")
    assert expected.num_rows > 10
    assert_same_rows(job.store.read("alerts"), expected)


def test_window_count_parallelism_scales_with_batch_size(
    spark, city, store, monkeypatch
):
    monkeypatch.setattr(shape_index, "POINTS_PER_TASK", 10)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    time_exprs = ("timestamp_ntz'2023-08-01 10:00' AS slot", "date'2023-08-01' AS date")
    batch = spark.range(10 * num_tasks).selectExpr(
        "id AS row_id", "double(id) AS x", "0D AS y", *time_exprs
    )
    changes = BlockSurgesJob(store, city.ground_index, city.study).changes(batch)
    assert changes["counts"].rdd.getNumPartitions() == num_tasks


def test_write_parallelism_scales_with_table_size(spark, store, monkeypatch):
    job = DailyLogJob(store)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    written_tables = {}
    job.rows_per_part = 10
    monkeypatch.setattr(
        store, "commit", lambda replace, **_: written_tables.update(replace)
    )
    job.apply(
        spark.range(50 * num_tasks).selectExpr("id", "date'2023-08-01' AS date"), 0
    )
    assert written_tables["log"].rdd.getNumPartitions() == num_tasks


def test_activity_counts(feed, city, sql_on):
    spatial_lookups = (city.street_index, city.feature_index, city.panel_blocks)
    job = feed(
        lambda store: ActivityCountsJob(store, *spatial_lookups, city.study), BOTH
    )
    assert_same_rows(
        job.store.read("counts"), sql_on("awkward").rows("stream_activity_counts")
    )


def test_shoot_complaints(feed, city, sql_on):
    job = feed(
        lambda store: ShootComplaintsJob(store, city.street_index, city.study), BOTH
    )
    assert_same_rows(
        job.store.read("alerts"), sql_on("awkward").rows("stream_shoot_complaints")
    )
