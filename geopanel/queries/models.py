"""Queries that fit and apply each model. Predictions are made on held-out dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geopanel.models import (
    case_rate,
    pooling,
    profiles,
    shoot_classifier,
    synthetic_control,
)
from geopanel.plans.city import City


def case_rate_model(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit expected complaints per block-day on data through September, and score October."""
    city = City(spark, data_dir, workspace=workspace)
    return case_rate.score_held_out(
        city.panel, city.store("case_rates"), until=date(2023, 9, 30)
    )


def district_case_forecast(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Forecast each district's daily complaints for the last two weeks of the study window."""
    city = City(spark, data_dir, workspace=workspace)
    return case_rate.forecast_districts(
        city.panel, city.store("district_case_forecast"), until=date(2023, 10, 17)
    )


def disruptive_shoot_classifier(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Predict whether each shoot from October onwards will have a nearby complaint."""
    city = City(spark, data_dir, workspace=workspace).prepare(
        "described_sites", "case_points"
    )
    features = shoot_classifier.build_shoot_features(
        city.described_sites, city.case_points, city.study
    )
    return shoot_classifier.score_held_out(
        features, city.store("disruptive_shoot_classifier"), split=date(2023, 10, 1)
    )


def block_complaint_profiles(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Cluster blocks into four profiles by their distribution of complaint types."""
    city = City(spark, data_dir, workspace=workspace).prepare(
        "ground_index", "case_points"
    )
    complaint_shares = profiles.compute_complaint_shares(
        city.ground_index, city.case_points
    )
    return profiles.profile_blocks(
        complaint_shares, city.store("block_complaint_profiles")
    )


def pooled_block_sensitivity(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate each block's filming sensitivity with partial pooling by district and borough."""
    return pooling.estimate_pooled_sensitivity(
        City(spark, data_dir, workspace=workspace).panel
    )


def synthetic_control_effects(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate each filming spell's effect against a synthetic control of unfilmed blocks."""
    return synthetic_control.estimate_spell_effects(
        City(spark, data_dir, workspace=workspace).panel
    )
