"""Test that incremental jobs give the same result over multiple batches as over a single batch."""

import pytest

from geopanel.jobs import extract
from geopanel.jobs.case_store import CaseStore, CountedCaseStore
from geopanel.jobs.permit_history import merge_permit_batch
from geopanel.plans import cases, panel
from geopanel.plans.blocks import BLOCK
from geopanel.plans.city import City
from geopanel.sources.store import create_store
from geopanel.sources.tables import CASE_FIELDS
from tests.support import JOB_FAILURE_EXCEPTIONS, assert_same_rows, to_sorted_tuples


@pytest.fixture(scope="module")
def city(spark, folder_of):
    return City(spark, folder_of("awkward"))


@pytest.fixture(scope="module")
def records(spark, city):
    return extract.ingest_pages(
        create_store(spark), city.tables.read("feed_pages"), "cases"
    )


def test_batches_are_staged_with_and_without_transform(spark, store):
    double_positive_ids = extract.pandas_transform(
        lambda pdf: pdf[pdf["id"] > 0] * 2, "id bigint"
    )
    extract.append_batch(store, "rows", spark.range(2))
    extract.append_batch(store, "rows", spark.range(3), double_positive_ids)
    assert to_sorted_tuples(store.read("rows")) == [(0,), (1,), (2,), (4,)]


def test_ingestion_is_idempotent_and_quarantines_incomplete_pulls(city, store, sql_on):
    pages_df = city.tables.read("feed_pages")

    def get_incomplete_pull_ids():
        incomplete_df = store.read("quarantine").where("reason = 'incomplete_pull'")
        return {
            pull_id for (pull_id,) in to_sorted_tuples(incomplete_df.select("pull_id"))
        }

    assert (
        extract.ingest_pages(store, pages_df.where("page_offset != 4"), "cases").count()
        == 1
    )
    assert get_incomplete_pull_ids() == {1, 2, 3}
    for _ in range(2):
        staged_df = extract.ingest_pages(store, pages_df, "cases")
    assert get_incomplete_pull_ids() == {2, 3}
    assert_same_rows(
        staged_df.drop("page_size"), sql_on("awkward").rows("ingest_case_pages")
    )


def test_merge_handles_replayed_failed_and_out_of_order_batches(
    city, records, store, sql_on
):
    case_store = CaseStore(store)
    case_store.load(city.tables.read("service_requests"))
    case_store.merge(records.where("fetch_id > 1"))
    case_store.compact()
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="stopped"):
        case_store.merge(
            records.where("if(record_no < 2, true, raise_error('stopped'))")
        )
    case_store.merge(records.where("fetch_id <= 1"))
    expected = sql_on("awkward").rows("case_upsert").drop_columns("action")
    assert_same_rows(case_store.current().select(*CASE_FIELDS), expected)

    case_store.merge(records)
    assert_same_rows(case_store.current().select(*CASE_FIELDS), expected)
    assert to_sorted_tuples(case_store.current().select("action").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]
    assert (
        store.read("quarantine").count()
        == records.where("unique_key IS NULL").count()
        > 0
    )


def test_incremental_counts_match_full_rebuild(city, records, store):
    counted_store = CountedCaseStore(
        store, city.feature_index, city.panel_blocks, city.study
    )
    counted_store.load(city.tables.read("service_requests"))
    counted_store.merge(records.where("page_size = 5"))
    counted_store.merge(records)
    assert not counted_store.changes().isEmpty()
    counted_store.merge(records)
    assert counted_store.changes().isEmpty()
    assert to_sorted_tuples(store.read("applied_pulls")) == [(1, 2), (1, 5)]

    points_df = cases.get_case_points(
        cases.filter_to_study(counted_store.current(), city.study)
    )
    rebuilt_df = panel.count_activity(
        city.feature_index, points_df.limit(0), points_df
    ).drop("permits")
    assert to_sorted_tuples(counted_store.counts()) == to_sorted_tuples(
        rebuilt_df.join(city.panel_blocks, BLOCK, "left_semi")
    )


def test_stale_counts_are_rebuilt_after_direct_case_store_merge(
    city, records, store, sql_on
):
    counted_store = CountedCaseStore(
        store, city.feature_index, city.panel_blocks, city.study
    )
    counted_store.load(city.tables.read("service_requests"))
    initial_total = sum(row[-1] for row in to_sorted_tuples(counted_store.counts()))
    CaseStore(store).merge(records)
    changes = to_sorted_tuples(sql_on("awkward").rows("panel_incremental_update"))
    delta = sum(new - old for *_, old, new in changes)
    assert (
        sum(row[-1] for row in to_sorted_tuples(counted_store.counts()))
        == initial_total + delta
        != initial_total
    )


def test_permit_history_handles_overlapping_out_of_order_batches(city, store, sql_on):
    permits_df = city.tables.read("film_permits")
    for batch_filter in ("row_id % 2 = 0", "row_id > 200", "row_id < 300"):
        history_df = merge_permit_batch(store, permits_df.where(batch_filter))
    assert_same_rows(history_df, sql_on("awkward").rows("permit_version_history"))
