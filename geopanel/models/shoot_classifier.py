"""Predict whether a shoot will have a complaint nearby, using only data available at its start."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from geopanel.functions.clock import date_literal, seconds_between
from geopanel.functions.columns import named_exprs
from geopanel.models import quality
from geopanel.plans.shoots import count_cases_in_periods
from geopanel.session import materialize, run_concurrently
from geopanel.sources.store import Store
from geopanel.study import Study

HISTORY_DAYS = 21

_CATEGORICAL_COLUMNS = ["eventtype", "category", "subcategoryname"]
_NUM_HASH_FEATURES = 1024
_NUMERIC_FEATURES = {
    "log_hours": "log1p(hours)",
    "no_hours": "double(hours = 0)",
    "log_sites": "ln(sites)",
    "log_usual_rate": "ln(usual_rate)",
    "log_usual_cases": "log1p(usual_rate * hours / 24)",
    "on_weekend": "double(weekday(start_time) >= 5)",
}


def build_shoot_features(
    sites: DataFrame, case_points: DataFrame, study: Study
) -> DataFrame:
    """Build one row per permit, with its ``label`` and features that use only earlier complaints."""
    periods = sites.selectExpr(
        "row_id",
        "x",
        "y",
        f"""stack(2, true, start_time, end_time,
                     false, start_time - INTERVAL {HISTORY_DAYS} DAYS,
                            start_time - INTERVAL 1 MICROSECOND) AS (during, since, until)""",
    )
    counts = (
        count_cases_in_periods(periods, case_points, study.radius)
        .groupBy("row_id")
        .agg(
            *named_exprs(
                drawn="sum(if(during, cases, 0))", earlier="sum(if(during, 0, cases))"
            )
        )
    )
    lookback_days = f"least(datediff(to_date(start_time), {date_literal(study.start)}), {HISTORY_DAYS})"
    permit_cols = ["row_id", "start_time", "end_time", *_CATEGORICAL_COLUMNS]
    return (
        sites.groupBy(*permit_cols)
        .agg(*named_exprs(sites="count(DISTINCT x, y)"))
        .join(counts, "row_id", "left")
        .selectExpr(
            "*",
            f"greatest(double({seconds_between('start_time', 'end_time')}) / 3600, 0) AS hours",
            f"(coalesce(earlier, 0) + 0.5 * sites) / ({lookback_days} + 3D) AS usual_rate",
        )
        .select(
            *permit_cols,
            *named_exprs(label="coalesce(drawn, 0) > 0", **_NUMERIC_FEATURES),
        )
    )


def fit(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on `build_shoot_features` output. Hashing handles null and unseen categories."""
    # One dummy row per class keeps the fit well defined when the training data lacks either class.
    dummy_rows = features.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS outcome", *(f"0D AS {name}" for name in _NUMERIC_FEATURES)
    )
    examples = features.selectExpr(
        "double(label) AS outcome", *_NUMERIC_FEATURES, *_CATEGORICAL_COLUMNS
    )
    stages = [
        FeatureHasher(
            inputCols=_CATEGORICAL_COLUMNS,
            outputCol="labels",
            numFeatures=_NUM_HASH_FEATURES,
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "labels"], outputCol="features"),
        LogisticRegression(labelCol="outcome", regParam=0.01, maxIter=50, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        examples.unionByName(dummy_rows, allowMissingColumns=True)
    )


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the ``probability`` of a complaint, rounded so that it is reproducible across fits."""
    probability = F.round(vector_to_array(col("probability"))[1], 6).alias(
        "probability"
    )
    return model.transform(features).select(*features.columns, probability)


def save(model: PipelineModel, store: Store) -> None:
    """Save the model for later scoring, replacing any previous one."""
    folder = store.new_folder("model")
    model.save(f"{store.path}/{folder}")
    store.commit(notes={"model": folder})


def load(store: Store) -> PipelineModel:
    """Load a model written by `save`."""
    return PipelineModel.load(f"{store.path}/{store.note('model')}")


def score_held_out(features: DataFrame, store: Store, split: date) -> DataFrame:
    """Fit and save a model on shoots that end before ``split``; score those starting on or after it."""
    features = materialize(features)
    cutoff = date_literal(split)
    model = fit(features.filter(f"to_date(greatest(start_time, end_time)) < {cutoff}"))
    scored = predict(model, features.filter(f"to_date(start_time) >= {cutoff}"))
    _, auc = run_concurrently(
        store.spark, lambda: save(model, store), lambda: quality.area_under_roc(scored)
    )
    quality.report_metrics(store, {"area_under_roc": auc})
    return scored.select("row_id", "label", "probability")
