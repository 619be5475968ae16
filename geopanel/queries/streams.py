"""Queries that run each streaming job over all available input and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.plans.city import City
from geopanel.streaming.activity import ActivityCountsJob, ShootComplaintsJob
from geopanel.streaming.complaints import (
    BlockSurgesJob,
    ComplaintBurstsJob,
    OpenCasesJob,
)
from geopanel.streaming.permits import PermitCalendarJob, PermitPagesJob


def stream_permit_pages(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Stage the study's permits as saved feed pages arrive."""
    city = City(spark, data_dir, workspace=workspace)
    job = PermitPagesJob(city.store("stream_permit_pages"), city.study)
    job.catch_up(city.tables.stream("feed_pages"))
    return job.store.read("records")


def stream_permit_amendments(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain a calendar of filming locations, retracting rows superseded by amendments."""
    city = City(spark, data_dir, workspace=workspace)
    job = PermitCalendarJob(
        city.store("stream_permit_amendments"), city.street_index, city.study
    )
    job.catch_up(city.tables.stream("film_permits"))
    return job.shooting_days()


def stream_open_cases(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Track open complaints per agency and day, handling duplicates and updates."""
    city = City(spark, data_dir, workspace=workspace)
    job = OpenCasesJob(city.store("stream_open_cases"))
    job.catch_up(city.tables.stream("service_requests"))
    return job.backlog()


def stream_complaint_bursts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Detect bursts of complaints with the same type and location."""
    city = City(spark, data_dir, workspace=workspace)
    job = ComplaintBurstsJob(city.store("stream_complaint_bursts"), city.study)
    job.catch_up(city.tables.stream("service_requests"))
    return job.store.read("bursts")


def stream_block_surges(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Emit an alert when complaints near a block surge within a six-hour window."""
    city = City(spark, data_dir, workspace=workspace)
    job = BlockSurgesJob(
        city.store("stream_block_surges"), city.ground_index, city.study
    )
    job.catch_up(city.tables.stream("service_requests"))
    return job.store.read("alerts")


def stream_activity_counts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Incrementally update the panel counts from the permit and complaint streams."""
    city = City(spark, data_dir, workspace=workspace).prepare(
        "street_index", "feature_index"
    )
    static_inputs = (city.street_index, city.feature_index, city.panel_blocks)
    job = ActivityCountsJob(
        city.store("stream_activity_counts"), *static_inputs, city.study
    )
    job.catch_up(
        city.tables.stream("service_requests"), city.tables.stream("film_permits")
    )
    return job.store.read("counts")


def stream_shoot_complaints(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Emit an alert for each complaint made near a shoot while its permit is active."""
    city = City(spark, data_dir, workspace=workspace)
    job = ShootComplaintsJob(
        city.store("stream_shoot_complaints"), city.street_index, city.study
    )
    job.catch_up(
        city.tables.stream("service_requests"), city.tables.stream("film_permits")
    )
    return job.store.read("alerts")
