"""Predict the probability of unserved demand per zone and hour, using a model trained on solved weather years."""

import math
from collections.abc import Mapping

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from gridframe.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    sql_literal,
    over,
)
from gridframe.functions.numeric import exceeds, positive_part
from gridframe.keys import HOUR_KEY, ZONE_KEY, ZONE_HOUR_KEY
from gridframe.sources.stored import StoredTable, publish_all
from gridframe.workspace import materialize


def _uncovered_ratio(shortfall: str, backup: str) -> str:
    """Build a SQL ratio that is 0 with no shortfall, 0.5 when the backup equals it, and 1 with no backup."""
    return f"if({shortfall} > 0, {shortfall} / ({shortfall} + {backup}), 0D)"


_RELATIVE_MARGIN_EXPR = "margin_mw / greatest(abs(demand_mw), 1)"
_AVAILABLE_IMPORTS_EXPR = "least(import_mw, case_spare_mw)"

# All features are derived from case inputs and scaled nonlinearly so that cases of any size can share one model.
FEATURES = {
    "margin": "asinh(margin_mw / 100)",
    "narrow_margin": f"tanh(20 * {_RELATIVE_MARGIN_EXPR})",
    "beyond_imports": _uncovered_ratio("shortfall_mw", _AVAILABLE_IMPORTS_EXPR),
    "beyond_imports_and_storage": _uncovered_ratio(
        "shortfall_mw", f"{_AVAILABLE_IMPORTS_EXPR} + storage_mw"
    ),
    "case_shortage": _uncovered_ratio("case_shortfall_mw", "case_spare_mw"),
}


def build_risk_features(
    margins_df: DataFrame, storage_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Compute ``FEATURES`` per zone and hour: the margin, and how much of a shortfall imports and storage can cover."""
    inbound_capacity_expr = "stack(2, to_zone, existing_mw * profile_forward, from_zone, existing_mw * profile_reverse)"
    backup_df = (
        lines_df.filter("from_zone <> to_zone")
        .selectExpr("case_id", f"{inbound_capacity_expr} AS (zone_no, inward_mw)")
        .unionByName(
            storage_df.filter("energy_mwh > 0").selectExpr(*ZONE_KEY, "capacity_mw"),
            allowMissingColumns=True,
        )
        .groupBy(*ZONE_KEY)
        .agg(*exprs("sum(inward_mw) AS inward_mw", "sum(capacity_mw) AS capacity_mw"))
    )
    return (
        margins_df.join(backup_df, ZONE_KEY, "left")
        .selectExpr(
            "*",
            f"{positive_part('inward_mw')} AS import_mw",
            f"{positive_part('capacity_mw')} AS storage_mw",
            f"sum({positive_part('margin_mw')}) {over(HOUR_KEY)} AS case_spare_mw",
            f"sum(shortfall_mw) {over(HOUR_KEY)} AS case_shortfall_mw",
        )
        .selectExpr(
            *ZONE_HOUR_KEY,
            *(f"{feature_expr} AS {name}" for name, feature_expr in FEATURES.items()),
        )
    )


def train_and_score_shortage_risk(
    features_df: DataFrame, unserved_df: DataFrame, out_dir: str
) -> DataFrame:
    """Train on the solved even weather years, test on the odd ones, and score every row of ``features_df``.

    Writes the ``coefficients`` and ``test_quality`` tables to ``out_dir``.
    """
    spark = features_df.sparkSession
    split_expr = "CASE WHEN is_short IS NULL THEN 'unsolved' WHEN weather_year % 2 = 0 THEN 'train' ELSE 'test' END"
    labels_df = unserved_df.selectExpr(
        *ZONE_HOUR_KEY, f"{exceeds('unserved_mw')} AS is_short"
    )
    examples_df = materialize(
        features_df.join(labels_df, ZONE_HOUR_KEY, "left").selectExpr(
            "*", f"{split_expr} AS data_role"
        )
    )

    coefficients = train_logistic_regression(examples_df.filter("data_role = 'train'"))
    scored_df = score(examples_df, coefficients)
    map_entries = ", ".join(
        f"{sql_literal(name)}, {weight}D" for name, weight in coefficients.items()
    )
    tables = {
        "coefficients": spark.sql(
            f"SELECT explode(map({map_entries})) AS (feature, coefficient)"
        ),
        "test_quality": evaluate_predictions(scored_df.filter("data_role = 'test'")),
    }
    publish_all(tables, out_dir)
    return scored_df.selectExpr(*ZONE_HOUR_KEY, "is_short", "data_role", "probability")


def train_logistic_regression(train_df: DataFrame) -> dict[str, float]:
    """Return the fitted ``intercept`` and weights, falling back to a smoothed base rate if either class is missing."""
    positive_count, negative_count = train_df.selectExpr(
        "count_if(is_short)", "count_if(NOT is_short)"
    ).first()
    if not (positive_count and negative_count):
        return {"intercept": math.log((positive_count + 0.5) / (negative_count + 0.5))}
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=1e-3
    )
    model = regression.fit(
        assembled_df.selectExpr("features", "double(is_short) AS label")
    )
    weights = {"intercept": model.intercept, **dict(zip(FEATURES, model.coefficients))}
    return {name: round(float(weight), 8) for name, weight in weights.items()}


def load_coefficients(spark: SparkSession, out_dir: str) -> dict[str, float]:
    """Load the coefficients written by ``train_and_score_shortage_risk``, for use with ``score`` on new cases."""
    return dict(StoredTable(spark, f"{out_dir}/coefficients").read().collect())


def score(features_df: DataFrame, coefficients: Mapping[str, float]) -> DataFrame:
    """Add ``log_odds`` and ``probability`` columns using native SQL expressions."""
    terms = (
        f"{weight}D" if name == "intercept" else f"{weight}D * {name}"
        for name, weight in coefficients.items()
    )
    return features_df.selectExpr(
        "*",
        f"{' + '.join(terms)} AS log_odds",
        "1 / (1 + exp(-log_odds)) AS probability",
    )


def evaluate_predictions(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and for a margin-only baseline.

    Scores are binned in steps of 0.001 so that the window runs over a histogram of bounded size. The AUC is therefore
    approximate: scores in the same bin are tied, and scores are clipped to [-50, 50]. The mean squared error is exact.
    """
    scorers_expr = "stack(2, 'model', log_odds, probability, 'margin', -margin, double(margin < 0))"
    return (
        scored_df.selectExpr("is_short", f"{scorers_expr} AS (scorer, score, chance)")
        .selectExpr("*", "rint(greatest(-50, least(50, score)) * 1000) AS step")
        .groupBy("scorer", "step")
        .agg(
            *exprs(
                "count_if(is_short) AS short",
                "count_if(NOT is_short) AS served",
                "sum(pow(chance - int(is_short), 2)) AS error",
            )
        )
        .selectExpr(
            "*",
            f"sum(served) {over(['scorer'], 'step', FRAME_THROUGH_CURRENT_ROW)} - served / 2 AS outranked",
        )
        .groupBy("scorer")
        .agg(
            *exprs(
                "sum(short) AS short_rows",
                "sum(served) AS served_rows",
                "try_divide(sum(short * outranked), double(sum(short)) * sum(served)) AS roc_area",
                "sum(error) / sum(short + served) AS mean_squared_error",
            )
        )
    )
