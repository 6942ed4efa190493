"""Models that predict a video's next-day trending status and view gain.

Both are trained on dates before ``holdout_from``, then applied and evaluated on the remaining dates.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.models.features import build_snapshot_examples
from chartlake.models.outcome import TrainingResult
from chartlake.plans.silver import KEY
from chartlake.sources.scratch import materialize_with_metrics

# A gain cannot exceed a 64-bit count. This cap keeps forecasts finite for extreme inputs.
_MAX_LOG_GAIN = 63 * math.log(2)


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights keyed by feature name, applied as a native column expression."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls,
        estimator: LogisticRegression | LinearRegression,
        rows: DataFrame,
        feature_cols: list[str],
    ) -> "LinearModel":
        """Train on the ``label`` column and the named feature columns."""
        assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
        model = estimator.fit(assembler.transform(rows))
        return cls(
            dict(zip(feature_cols, model.coefficients.toArray().tolist())),
            model.intercept,
        )

    def margin(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def predict_still_trending(silver: DataFrame, holdout_from: str) -> TrainingResult:
    """Predict the probability that a video is in the next day's batch, using logistic regression.

    Snapshots whose next-day batch was never loaded cannot be labelled and are excluded.
    """
    examples, feature_cols = build_snapshot_examples(silver)
    prev_date = F.date_sub("_batch_date", 1).cast("string").alias("_batch_date")
    # Small enough to broadcast: at most one row per calendar date.
    eligible_dates = F.broadcast(
        silver.select("_batch_date").distinct().select(prev_date)
    )
    still_trending = F.isnotnull("next_day_gain")
    labelled = examples.join(eligible_dates, "_batch_date", "left_semi").withColumns(
        {"still_trending": still_trending, "label": still_trending.cast("double")}
    )
    training, holdout = _split_train_holdout(labelled, holdout_from)
    if training is None:
        return TrainingResult(
            holdout.select(*KEY, "still_trending", F.lit(0.5).alias("probability"))
        )

    model = LinearModel.fit(
        LogisticRegression(maxIter=20, regParam=0.001), training, feature_cols
    )
    scored = holdout.withColumn("probability", 1 / (1 + F.exp(-model.margin())))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored)
    predictions = scored.select(*KEY, "still_trending", "probability")
    return TrainingResult(predictions, {"area_under_roc": auc}, model)


def forecast_view_gain(silver: DataFrame, holdout_from: str) -> TrainingResult:
    """Forecast the next-day view gain for videos that stay on the chart.

    Gains span many orders of magnitude, so the linear model fits a log-transformed target. Its
    log-scale mean absolute error is reported alongside that of a constant median baseline.
    """
    examples, feature_cols = build_snapshot_examples(silver)
    gain = F.greatest("next_day_gain", F.lit(0))
    labelled = examples.dropna(subset="next_day_gain").withColumns(
        {"actual_gain": gain, "label": F.log1p(gain)}
    )
    training, holdout = _split_train_holdout(labelled, holdout_from)
    if training is None:
        return TrainingResult(
            holdout.select(*KEY, "actual_gain", F.lit(0.0).alias("predicted_gain"))
        )

    model = LinearModel.fit(
        LinearRegression(solver="normal", regParam=0.001), training, feature_cols
    )
    log_gain = F.least(F.greatest(model.margin(), F.lit(0)), F.lit(_MAX_LOG_GAIN))
    median_gain = training.agg(F.percentile_approx("actual_gain", 0.5)).first()[0]
    errors = holdout.agg(
        F.avg(F.abs(F.col("label") - log_gain)).alias("model_error"),
        F.avg(F.abs(F.col("label") - math.log1p(median_gain))).alias("constant_error"),
    )
    predictions = holdout.select(
        *KEY, "actual_gain", F.expm1(log_gain).alias("predicted_gain")
    )
    return TrainingResult(predictions, errors.first().asDict(), model)


def _split_train_holdout(
    examples: DataFrame, holdout_from: str
) -> tuple[DataFrame | None, DataFrame]:
    """Materialize the examples once and split by date into training (None if empty) and holdout."""
    is_training = F.col("_batch_date") < holdout_from
    materialized, metrics = materialize_with_metrics(
        examples, early=F.count_if(is_training)
    )
    return (
        materialized.filter(is_training) if metrics["early"] else None
    ), materialized.filter(~is_training)
