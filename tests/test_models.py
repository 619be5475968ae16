"""Test holdout metrics on the sample city and recovery of known effects in a simulated panel."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from geopanel.models import (
    case_rate,
    pooling,
    profiles,
    quality,
    shoot_classifier,
    synthetic_control,
)
from geopanel.plans import shoots, trends
from geopanel.plans.blocks import BLOCK
from geopanel.plans.city import City
from geopanel.session import materialize
from geopanel.sources.store import create_store
from tests.support import create_df, to_sorted_tuples

BLOCKS, DAYS = 480, 92


@pytest.fixture(scope="module")
def city(spark, folder_of):
    return City(spark, folder_of("sf0.1"))


@pytest.fixture(scope="module")
def panel(city):
    return materialize(city.panel)


@pytest.fixture(scope="module")
def planted(spark):
    """Return a simulated panel with daily district-level shocks, and each block's true effect."""
    rng = np.random.default_rng(1)
    district = np.arange(BLOCKS) // 40
    true_effects = 1 + 0.5 * district + rng.normal(0, 0.3, BLOCKS)
    district_shocks = np.exp(rng.normal(0, 0.3, (12, DAYS)))[district]
    is_filming = rng.random((BLOCKS, DAYS)) < rng.choice([0, 0.02, 0.1], (BLOCKS, 1))
    panel_pdf = pd.DataFrame(
        {
            "boro": np.repeat(district // 4, DAYS).astype("int32"),
            "block": np.repeat(np.arange(BLOCKS), DAYS),
            "date": np.tile(pd.date_range("2023-08-01", periods=DAYS).date, BLOCKS),
            "boro_cd": np.repeat(district, DAYS),
            "permits": is_filming.ravel().astype("int64"),
            "cases_311": rng.poisson(
                10 * district_shocks + is_filming * true_effects[:, None]
            ).ravel(),
        }
    )
    schema = "boro int, block bigint, date date, boro_cd bigint, permits bigint, cases_311 bigint"
    return (
        materialize(create_df(spark, panel_pdf.itertuples(index=False), schema)),
        true_effects,
    )


def perturb_cases_after(panel_df, cutoff_date):
    perturbed_cases = F.expr(
        f"if(date > '{cutoff_date}', cases_311 * 3 + 1, cases_311)"
    )
    return panel_df.withColumn("cases_311", perturbed_cases).repartition(3)


def test_case_rate_model_beats_block_mean_without_holdout_leakage(spark, panel, store):
    train_end = date(2023, 9, 30)
    scored_df = case_rate.score_held_out(panel, store, train_end)
    metrics = store.note("quality")
    assert metrics["rows"] > 10_000
    assert metrics["deviance"] <= 0.98 * metrics["baseline_deviance"]
    valid_condition = "predicted_quiet > 0 AND if(permits = 0, predicted = predicted_quiet, predicted > 0)"
    assert scored_df.where(valid_condition).count() == metrics["rows"]

    perturbed_scored_df = case_rate.score_held_out(
        perturb_cases_after(panel, train_end), create_store(spark), train_end
    )
    assert (
        scored_df.drop("cases_311")
        .exceptAll(perturbed_scored_df.drop("cases_311"))
        .isEmpty()
    )


def test_filming_effect_is_robust_to_always_filmed_outlier_block(planted):
    panel_df, true_effects = planted
    outlier_exprs = {
        "permits": "if(block = 0, 1, permits)",
        "cases_311": "if(block = 0, 900, cases_311)",
    }
    perturbed_df = panel_df.withColumns(
        {name: F.expr(expr) for name, expr in outlier_exprs.items()}
    )
    model = case_rate.CaseRateModel.fit(perturbed_df, date(2023, 10, 31))
    assert model.extras[1] == pytest.approx(true_effects.mean(), rel=0.3)
    (outlier_prediction,) = (
        model.predict(perturbed_df.where("block = 0"))
        .selectExpr("avg(predicted)")
        .first()
    )
    assert outlier_prediction == pytest.approx(900, rel=0.05)


def test_district_forecast_beats_last_week_baseline_without_holdout_leakage(
    spark, panel, store
):
    train_end = date(2023, 10, 17)
    forecast_df = case_rate.forecast_districts(panel, store, train_end)
    metrics = store.note("quality")
    assert metrics["rows"] == 14 * panel.select("boro_cd").distinct().count()
    assert metrics["absolute_error"] <= 0.9 * metrics["baseline_absolute_error"]

    perturbed_df = perturb_cases_after(panel, train_end)
    perturbed_forecast_df = case_rate.forecast_districts(
        perturbed_df, create_store(spark), train_end
    )
    assert to_sorted_tuples(forecast_df.drop("actual")) == to_sorted_tuples(
        perturbed_forecast_df.drop("actual")
    )


def test_shoot_classifier(spark, city, store):
    split_date = date(2023, 10, 1)
    features_df = materialize(
        shoot_classifier.build_shoot_features(
            city.described_sites, city.case_points, city.study
        )
    )
    scored_rows = to_sorted_tuples(
        shoot_classifier.score_held_out(features_df, store, split_date)
    )
    assert len(scored_rows) >= 500 and store.note("quality")["area_under_roc"] >= 0.7

    case_counts_df = shoots.count_cases_during_permits(
        city.described_sites, city.case_points, city.study
    )
    labels_df = case_counts_df.where(f"start_time >= '{split_date}'").selectExpr(
        "row_id", "cases > 0"
    )
    assert [row[:2] for row in scored_rows] == to_sorted_tuples(labels_df)
    rescored_df = shoot_classifier.score_held_out(
        features_df.repartition(3), create_store(spark), split_date
    )
    assert to_sorted_tuples(rescored_df) == scored_rows

    unseen_categories_df = features_df.withColumns(
        {"category": lit("Opera"), "eventtype": F.expr("string(NULL)")}
    )
    predictions_df = shoot_classifier.predict(
        shoot_classifier.load(store), unseen_categories_df
    )
    assert (
        predictions_df.where("probability BETWEEN 0 AND 1").count()
        == features_df.count()
    )


def test_shoot_features_exclude_complaints_at_or_after_start_time(spark, folder_of):
    city = City(spark, folder_of("awkward"))
    cutoff = "TIMESTAMP_NTZ '2023-09-10 00:00:00'"

    def collect_features(points_df):
        features_df = shoot_classifier.build_shoot_features(
            city.described_sites, points_df, city.study
        )
        return to_sorted_tuples(
            features_df.where(f"start_time <= {cutoff}").drop("label")
        )

    prior_cases_df = city.case_points.where(f"created_time < {cutoff}")
    assert collect_features(city.case_points) == collect_features(prior_cases_df)


def test_area_under_roc_counts_ties_as_half(spark):
    scores = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)]
    scores_df = create_df(spark, scores, "label boolean, probability double")
    assert quality.area_under_roc(scores_df) == 3.5 / 4
    assert quality.area_under_roc(scores_df.where("label")) is None


def test_profile_clusters_are_compact_deterministic_and_saved(spark, city, store):
    shares_df = profiles.compute_complaint_shares(city.ground_index, city.case_points)
    actual = to_sorted_tuples(profiles.profile_blocks(shares_df, store))
    assert actual == to_sorted_tuples(
        profiles.profile_blocks(shares_df.repartition(3), create_store(spark))
    )

    pivoted_pdf = shares_df.toPandas().pivot(
        index=BLOCK, columns="complaint_type", values="share"
    )
    shares = pivoted_pdf.fillna(0).to_numpy()
    labels = np.array([row[3] for row in actual])
    centroids = np.array(
        [shares[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), labels]
    assert [row[4] for row in actual] == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.65 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    assert store.read("mean_mixes").count() == (centroids > 0).sum()


def test_each_complaint_type_is_a_separate_feature_dimension(spark, store):
    complaint_types = ["Type 33", "Type 1011", "Noise", "noise"]
    rows = [(1, block, complaint_types[block % 4], 20, 1.0) for block in range(400)]
    shares_df = create_df(
        spark,
        rows,
        "boro int, block bigint, complaint_type string, cases int, share double",
    )
    clusters_df = (
        profiles.profile_blocks(shares_df, store)
        .groupBy("profile")
        .agg(collect_set(col("block") % 4))
    )
    assert sorted(members for _, members in clusters_df.collect()) == [
        [0],
        [1],
        [2],
        [3],
    ]


def test_complaint_shares_count_distinct_cases(spark, folder_of, sql_on):
    city = City(spark, folder_of("awkward"))
    shares_df = profiles.compute_complaint_shares(city.ground_index, city.case_points)
    reference_sql = """SELECT boro, block, count(DISTINCT row_id) AS n
               FROM case_points JOIN near_blocks USING (x, y) GROUP BY ALL HAVING n >= 20"""
    expected = to_sorted_tuples(
        sql_on("awkward").query(reference_sql, "case_points", "near_blocks")
    )
    assert (
        to_sorted_tuples(shares_df.select("boro", "block", "cases").distinct())
        == expected
    )


def test_pooled_estimates_have_lower_error_than_raw_differences(planted):
    panel_df, true_effects = planted
    estimates_pdf = (
        pooling.estimate_pooled_sensitivity(panel_df).toPandas().sort_values("block")
    )
    is_filmed = estimates_pdf["filming_days"] > 0
    assert len(estimates_pdf) == BLOCKS and estimates_pdf["sensitivity"].notna().all()
    raw_sq_errors, pooled_sq_errors = (
        (estimates_pdf[name] - true_effects) ** 2
        for name in ("raw_sensitivity", "sensitivity")
    )
    assert pooled_sq_errors[is_filmed].mean() < 0.2 * raw_sq_errors.mean()
    assert pooled_sq_errors[~is_filmed].mean() < 0.3 * true_effects.var()
    assert (
        (estimates_pdf["sensitivity_low"] < true_effects)
        & (true_effects < estimates_pdf["sensitivity_high"])
    ).mean() > 0.85
    assert (estimates_pdf["own_weight"][~is_filmed] == 0).all()


def test_synthetic_control_adjusts_for_common_shocks(planted):
    panel_df, true_effects = planted
    effects_df = materialize(synthetic_control.estimate_spell_effects(panel_df))
    spell_cols = ["boro", "block", "first_date", "last_date", "days", "cases"]
    assert to_sorted_tuples(effects_df.select(*spell_cols)) == to_sorted_tuples(
        trends.find_filming_spells(panel_df).select(*spell_cols)
    )

    effects_pdf = effects_df.toPandas().sort_values(["block", "first_date"])
    assert (effects_pdf["effect"].isna() == (effects_pdf["history_days"] < 7)).all()
    true_spell_effects = true_effects[effects_pdf["block"]] * effects_pdf["days"]
    errors = effects_pdf["effect"] - true_spell_effects
    baseline_errors = (
        effects_pdf["cases"]
        - 10 * np.exp(0.3**2 / 2) * effects_pdf["days"]
        - true_spell_effects
    )
    assert abs(errors.mean()) < 0.3
    assert (errors**2).mean() < 0.8 * (baseline_errors**2).mean()

    # A sharded fit reaches the same MSE within tolerance, but its optimization path may differ.
    sharded_pdf = synthetic_control.estimate_spell_effects(
        panel_df.where("boro_cd < 2"), blocks_per_task=15
    ).toPandas()
    sharded_mse = sharded_pdf.sort_values(["block", "first_date"])["history_rmse"] ** 2
    unsharded_mse = effects_pdf[effects_pdf["boro_cd"] < 2]["history_rmse"] ** 2
    assert list(sharded_mse) == pytest.approx(
        list(unsharded_mse), abs=0.25, nan_ok=True
    )


@pytest.mark.parametrize("blocks", [8, 2000])
def test_synthetic_control_recovers_single_and_mixed_donors_for_any_pool_size(
    spark, blocks
):
    # Block 0 equals block 1, and block 2 is the mean of 3 and 4. All five spike in the last days.
    def build_noise_expr(block):
        return f"2 * pmod(hash(bigint({block}), day), 9)"

    cases_expr = f"""CASE block WHEN 0 THEN {build_noise_expr(1)} WHEN 2 THEN ({build_noise_expr(3)} + {build_noise_expr(4)}) DIV 2
                ELSE {build_noise_expr("block")} END + if(block < 5 AND day >= 88, 30, 0)"""
    panel_df = spark.range(blocks * DAYS).selectExpr(
        f"id DIV {DAYS} AS block", f"int(id % {DAYS}) AS day"
    )
    panel_df = panel_df.selectExpr(
        *(
            "1 AS boro",
            "block",
            "date_add(DATE '2023-08-01', day) AS date",
            "1L AS boro_cd",
        ),
        "bigint(block IN (0, 2) AND day >= 88) AS permits",
        f"bigint({cases_expr}) AS cases_311",
    )
    actual = to_sorted_tuples(
        synthetic_control.estimate_spell_effects(panel_df).select(
            "block", "effect", "history_rmse"
        )
    )
    assert [value for row in actual for value in row] == pytest.approx(
        [0, 0, 0, 2, 0, 0], abs=1e-3
    )
