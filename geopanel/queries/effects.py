"""Panel analyses of how filming affects complaints across blocks and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopanel.plans import lift, neighbourhood, trends
from geopanel.plans.city import City


def block_filming_lift(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare each block's complaints on filming days with its non-filming days."""
    return lift.compute_block_lift(
        City(spark, data_dir, workspace=workspace).panel
    ).drop("quiet_days")


def area_filming_lift(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute the filming lift at district, borough and city level."""
    return lift.compute_area_lift(
        lift.compute_block_lift(City(spark, data_dir, workspace=workspace).panel)
    )


def most_sensitive_blocks(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Rank the top 20 blocks in each borough by excess complaints per filming day."""
    return lift.rank_most_sensitive_blocks(
        lift.compute_block_lift(City(spark, data_dir, workspace=workspace).panel)
    )


def lift_confidence_intervals(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each borough's lift by resampling its blocks."""
    return lift.bootstrap_lift_intervals(
        lift.compute_block_lift(City(spark, data_dir, workspace=workspace).panel)
    )


def filmed_vs_unfilmed_blocks(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare blocks with and without filming in the same district on the same day."""
    return lift.compare_filmed_to_unfilmed(
        City(spark, data_dir, workspace=workspace).panel
    )


def filming_dose_response(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Measure how complaints vary with the number of segments held near a block."""
    return lift.compute_dose_response(City(spark, data_dir, workspace=workspace).panel)


def repeat_shoot_lift(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Measure how the lift changes over successive filming spells on a block."""
    return lift.compute_lift_by_spell(City(spark, data_dir, workspace=workspace).panel)


def placebo_filming_lift(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run a placebo test on dates shifted by one and two weeks, where no lift is expected."""
    return trends.compute_placebo_lift(City(spark, data_dir, workspace=workspace).panel)


def complaint_type_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the filming lift for each complaint type."""
    city = City(spark, data_dir).prepare(
        "shooting_days", "feature_index", "case_points"
    )
    events = (city.shooting_days, city.case_points)
    return lift.compute_complaint_type_lift(
        city.panel_blocks, city.feature_index, *events, city.study
    )


def filming_fixed_effects(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate excess complaints per filming day by borough, with block and date fixed effects."""
    return lift.estimate_fixed_effects(City(spark, data_dir, workspace=workspace).panel)


def area_week_totals(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Roll the panel up to weekly totals for districts, boroughs and the city."""
    return trends.compute_weekly_totals(
        City(spark, data_dir, workspace=workspace).panel
    )


def filming_spells(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Find each block's runs of consecutive filming days and the gaps between them."""
    return trends.find_filming_spells(City(spark, data_dir, workspace=workspace).panel)


def matched_control_days(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare each filming day with the block's nearby non-filming days on the same weekday."""
    return trends.match_control_days(City(spark, data_dir, workspace=workspace).panel)


def filming_event_study(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Measure complaints from a week before to a week after filming starts on a block."""
    return trends.compute_event_study(City(spark, data_dir, workspace=workspace).panel)


def rolling_baseline_anomalies(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Flag block-days with complaint counts far above the trailing four-week baseline."""
    return trends.detect_anomalies(City(spark, data_dir, workspace=workspace).panel)


def sensitivity_hotspots(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Find clusters of neighbouring blocks with unusually high or low filming sensitivity."""
    city = City(spark, data_dir, workspace=workspace).prepare("panel", "neighbours")
    return neighbourhood.compute_hotspot_scores(
        lift.compute_block_lift(city.panel), city.neighbours
    )


def filming_zones(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Group neighbouring blocks that are filmed on the same day into connected zones."""
    city = City(spark, data_dir, workspace=workspace).prepare("panel", "neighbours")
    return neighbourhood.filming_zones(city.panel, city.neighbours)


def spillover_by_hops(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Measure how the filming effect decays with hop distance in the block adjacency graph."""
    city = City(spark, data_dir, workspace=workspace).prepare("panel", "neighbours")
    return neighbourhood.compute_spillover(city.panel, city.neighbours)
