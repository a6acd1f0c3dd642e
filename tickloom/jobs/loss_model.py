"""Predict losing days from market conditions at entry, using a model trained on exported reports."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    when,
)

from tickloom.sources.reports import (
    parse_day_lines,
    parse_report_days,
    parse_report_settings,
)
from tickloom.storage.store import StoredTable
from tickloom.storage.workspace import materialize

log = logging.getLogger(__name__)

# The last digits of the weights depend on the summation order across tasks. Rounding makes training reproducible.
_WEIGHT_DECIMALS = 4
_INTERCEPT = "intercept"


def _leg_mean_sql(expression: str) -> str:
    return f"try_divide(aggregate(legs, 0D, (sum, leg) -> sum + coalesce({expression}, 0)), size(legs))"


# Features known at entry. Nulls are imputed with 0; gap and volatility also have missing-value indicators.
_CONDITION_FEATURES = {
    "gap": "abs(gap_pct)",
    "gap_root": "sqrt(abs(gap_pct))",
    "gap_unknown": "gap_pct IS NULL",
    "volatility": "vol_entry",
    "volatility_unknown": "vol_entry IS NULL",
    "broke_out": "breakout != 'none'",
    "single_leg": "size(legs) = 1",
    "stopped_share": _leg_mean_sql("int(leg.stop_pct IS NOT NULL)"),
    "stop_tightness": _leg_mean_sql("try_divide(10D, leg.stop_pct)"),
    "targeted_share": _leg_mean_sql("int(leg.target_pct IS NOT NULL)"),
    **{
        f"weekday_{weekday}": f"weekday(trade_date) = {weekday}"
        for weekday in range(1, 5)
    },
}

# Conditions affect option sellers and buyers in opposite ways, so each also gets an interaction term with direction.
_DIRECTION_SQL = _leg_mean_sql(
    "CASE leg.side WHEN 'SELL' THEN 1 WHEN 'BUY' THEN -1 END"
)

FEATURES = (
    "direction",
    *_CONDITION_FEATURES,
    *(f"{name}_for_seller" for name in _CONDITION_FEATURES),
)


def build_daily_features(reports_df: DataFrame) -> DataFrame:
    """Return one row per report and day, with the ``is_loss`` label and the ``FEATURES``."""
    days_df = parse_report_days(parse_day_lines(reports_df)).join(
        parse_report_settings(reports_df).select("report_id", "legs"), "report_id"
    )
    feature_sql = {"direction": _DIRECTION_SQL, **_CONDITION_FEATURES}
    base_exprs = (
        f"coalesce(double({expression}), 0) AS {name}"
        for name, expression in feature_sql.items()
    )
    interaction_exprs = (
        f"{name} * direction AS {name}_for_seller" for name in _CONDITION_FEATURES
    )
    return days_df.selectExpr(
        "report_id", "trade_date", "profit < 0 AS is_loss", *base_exprs
    ).selectExpr("*", *interaction_exprs)


def fit(train_df: DataFrame) -> DataFrame:
    """Fit a logistic regression and return its weights as a single row. All weights are 0 for empty input."""
    weights = dict.fromkeys((_INTERCEPT, *FEATURES), 0.0)
    if not train_df.isEmpty():
        assembled_df = VectorAssembler(
            inputCols=FEATURES, outputCol="features"
        ).transform(train_df)
        estimator = LogisticRegression(family="binomial", regParam=0.001, maxIter=20)
        model = estimator.fit(
            assembled_df.selectExpr("features", "double(is_loss) AS label")
        )
        weights = dict(
            zip(weights, [model.intercept, *model.coefficients.toArray().tolist()])
        )
    columns = [
        lit(round(weight, _WEIGHT_DECIMALS)).alias(name)
        for name, weight in weights.items()
    ]
    return train_df.sparkSession.range(1, numPartitions=1).select(columns)


def score(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict each row's ``loss_probability`` using a model from :func:`fit`."""
    weights = model_df.first()
    log_odds = sum(
        (col(name) * weights[name] for name in FEATURES), lit(weights[_INTERCEPT])
    )
    return features_df.select(
        "report_id",
        "trade_date",
        "is_loss",
        (1 / (1 + exp(-log_odds))).alias("loss_probability"),
    )


def evaluate_scores(scores_df: DataFrame) -> DataFrame:
    """Return one row of metrics: the counts of scored and losing days, the Brier score and the ROC AUC."""
    labelled_df = scores_df.withColumn("label", col("is_loss").cast("double"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="loss_probability", numBins=0
    ).evaluate(labelled_df)
    log.info("area under the ROC curve on the scored days: %.3f", auc)
    return labelled_df.agg(
        count("*").alias("days"),
        count_if("is_loss").alias("losing_days"),
        expr("avg(pow(loss_probability - label, 2))").alias("brier_score"),
        when(bool_or("is_loss") & ~bool_and("is_loss"), auc).alias("area_under_roc"),
    )


def score_losing_days(
    reports_df: DataFrame, first_scored_day: date, base_path: str
) -> DataFrame:
    """Train on the days before ``first_scored_day`` and return scores for that day and all later days.

    Writes the ``model``, ``scores`` and ``quality`` tables. Scoring uses the model as read back from storage.
    """
    spark = reports_df.sparkSession
    features_df = materialize(build_daily_features(reports_df), "loss-examples")
    is_holdout = col("trade_date") >= first_scored_day
    model_df = StoredTable(spark, f"{base_path}/model").replace(
        fit(features_df.filter(~is_holdout))
    )
    scores_df = StoredTable(spark, f"{base_path}/scores").replace(
        score(features_df.filter(is_holdout), model_df)
    )
    StoredTable(spark, f"{base_path}/quality").replace(evaluate_scores(scores_df))
    return scores_df
