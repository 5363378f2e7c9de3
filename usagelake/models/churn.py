"""A churn model that predicts the probability that a user has no events in the 30 days from a cutoff date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    log1p,
    when,
)

from usagelake.functions.usage import sum_or_zero

HORIZON_DAYS = 30
FEATURES = (
    "log_idle",
    "log_days_in_week",
    "log_days_in_month",
    "log_events_in_month",
    "log_tenure",
)


@dataclass(frozen=True)
class EvaluationMetrics:
    """Evaluation metrics for the model and two baselines. Undefined metrics are ``None``.

    ``idle_auc`` ranks users by idle days alone; ``constant_error`` always predicts the training churn rate.
    """

    users: int
    churn_rate: float | None
    squared_error: float | None
    constant_error: float | None
    auc: float | None = None
    idle_auc: float | None = None


def build_labelled_examples(events: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build pre-cutoff features and the ``churned`` label for each cutoff and each user with an earlier event.

    Except for idle days, features use a lookback window of at most a month, so they are comparable across cutoffs
    regardless of how much history is available.
    """
    dated_events = events.dropna(subset=["event_date"])
    user_days = dated_events.groupBy("user_id", "event_date").agg(
        count("*").alias("events")
    )
    age_days = datediff("cutoff", "event_date")
    days_before_cutoff = when(age_days > 0, age_days)
    return (
        user_days.withColumn("cutoff", explode(lit(sorted(set(cutoffs)))))
        .groupBy("cutoff", "user_id")
        .agg(
            F.min(days_before_cutoff).alias("days_idle"),
            log1p(F.min(days_before_cutoff)).alias("log_idle"),
            log1p(count_if(days_before_cutoff <= 7)).alias("log_days_in_week"),
            log1p(count_if(days_before_cutoff <= 30)).alias("log_days_in_month"),
            log1p(sum_or_zero(when(days_before_cutoff <= 30, col("events")))).alias(
                "log_events_in_month"
            ),
            log1p(least(F.max(days_before_cutoff), lit(30))).alias("log_tenure"),
            (count_if(age_days.between(1 - HORIZON_DAYS, 0)) == 0).alias("churned"),
        )
        .dropna(subset=["days_idle"])
    )


def churn_rate(examples: DataFrame) -> float | None:
    return examples.agg(avg(_label())).first()[0]


def train(examples: DataFrame, model_path: str) -> PipelineModel:
    """Fit and save a lightly regularised logistic regression. Requires at least one example.

    The model is reloaded from storage before it is returned. A freshly fitted model references the session through its
    training summary, which can prevent it from being serialised to executors.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = LogisticRegression(
        regParam=0.02, maxIter=50, tol=1e-4, family="binomial"
    )
    Pipeline(stages=[assembler, classifier]).fit(
        examples.withColumn("label", _label())
    ).save(model_path)
    return PipelineModel.load(model_path)


def score(model: PipelineModel | None, users: DataFrame) -> DataFrame:
    """Add ``risk_score``, the predicted churn probability. Defaults to 0.5 for every user if there is no model."""
    if model is None:
        return users.withColumn("risk_score", lit(0.5))
    return model.transform(users).select(
        *users.columns, vector_to_array("probability")[1].alias("risk_score")
    )


def evaluate(predictions: DataFrame, training_rate: float | None) -> EvaluationMetrics:
    user_count, observed_rate, *errors = predictions.agg(
        count("*"),
        avg(_label()),
        avg((col("risk_score") - _label()) ** 2),
        avg((lit(training_rate) - _label()) ** 2),
    ).first()
    if observed_rate in (None, 0, 1):
        return EvaluationMetrics(user_count, observed_rate, *errors)

    def compute_auc(score_col: str) -> float:
        scores_and_labels = predictions.select(
            col(score_col).cast("double").alias("rawPrediction"),
            _label().alias("label"),
        )
        return BinaryClassificationEvaluator().evaluate(scores_and_labels)

    return EvaluationMetrics(
        user_count,
        observed_rate,
        *errors,
        compute_auc("risk_score"),
        compute_auc("days_idle"),
    )


def _label() -> Column:
    return col("churned").cast("double")
