"""Forecast customer churn, reactivation and transaction amounts.

Each forecast takes the output of ``build_behaviour_snapshots``. It trains on the earlier snapshots,
saves the model to a new folder, scores the cutoff snapshot with the saved model, and evaluates the
predictions against the actual outcomes.
"""

import json
import logging
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    transform,
    try_divide,
)

from churnlake.functions.metrics import CHURN_DAYS
from churnlake.models.features import amount_features, engagement_features
from churnlake.operators.ranking import with_row_number
from churnlake.session import materialize_with_metric, persisted
from churnlake.sources.files import HadoopFileSystem, join
from churnlake.tasks import materialize_in_small_tasks

logger = logging.getLogger(__name__)

MODEL_FOLDER = "model"
QUALITY_FILE = "quality.json"

RIDGE_PENALTY = 3e-4
IRLS_ITERATIONS = 3

# Weights for the prior's pseudo-observations, tried in order until the logistic fit converges.
PRIOR_WEIGHTS = (0.1, 1.0, 10.0, 100.0)


class Forecast(NamedTuple):
    predictions: DataFrame
    quality: dict


def forecast_churn(snapshots: DataFrame, folder: str) -> Forecast:
    """Predict the probability that a current customer makes no transaction within the horizon."""
    current_customers = snapshots.where(col("idle_days") < CHURN_DAYS)
    scored, metrics = _forecast_event(current_customers, col("next_count") == 0, folder)
    return Forecast(
        scored.toDF("id_cliente", "idle_days", "churned", "churn_probability"), metrics
    )


def forecast_reactivation(snapshots: DataFrame, folder: str) -> Forecast:
    """Predict the probability that a churned customer transacts again within the horizon."""
    churned_customers = snapshots.where(col("idle_days") >= CHURN_DAYS)
    scored, metrics = _forecast_event(churned_customers, col("next_count") > 0, folder)
    column_names = ("id_cliente", "idle_days", "reactivated", "return_probability")
    return Forecast(scored.toDF(*column_names), metrics)


def forecast_amount(snapshots: DataFrame, folder: str) -> Forecast:
    """Predict the amount that each customer will transact within the horizon.

    Amounts span many orders of magnitude, so least squares would fit only the largest accounts.
    Iteratively reweighting examples by their inverse residual minimises the absolute error instead.
    """
    features = amount_features()
    examples = _build_examples(snapshots, features, col("next_amount"))
    regression = GeneralizedLinearRegression(
        fitIntercept=False, regParam=RIDGE_PENALTY, weightCol="weight"
    )
    # Add a floor to the residuals so that a near-zero residual can't get an unbounded weight.
    error_floor = 1 + sum(F.abs(col("inputs")[i]) for i in range(len(features))) / 20
    estimate = lit(0.0)
    for _ in range(IRLS_ITERATIONS):
        weight = 1 / (F.abs(col("label") - estimate) + error_floor)
        model = regression.fit(
            _build_training_set(examples, len(features), weight, PRIOR_WEIGHTS[0])
        )
        estimate = sum(
            col("inputs")[i] * float(c) for i, c in enumerate(model.coefficients)
        )

    predictions = _score_with_saved_model(model, examples, folder).select(
        "id_cliente",
        col("past_amounts")[0].alias("previous_amount"),
        col("next_amount").alias("actual_amount"),
        col("prediction").alias("predicted_amount"),
    )

    def mean_absolute_error(name: str) -> Column:
        return avg(F.abs(col(name) - col("actual_amount")).cast("double"))

    metrics = predictions.agg(
        count("*").alias("customers"),
        mean_absolute_error("predicted_amount").alias("mean_absolute_error"),
        mean_absolute_error("previous_amount").alias(
            "mean_absolute_error_of_previous_amount"
        ),
    ).first()
    return _finalize_forecast(predictions, metrics.asDict(), folder)


def compute_churn_lift(predictions: DataFrame, n_bands: int = 10) -> DataFrame:
    """Build a lift table from ``forecast_churn`` predictions in equal bands, highest risk first.

    ``leavers_reached`` is the cumulative gain: the share of all churners in that band or above.
    """
    scored, (n_customers, n_churned) = materialize_with_metric(
        predictions, array(count("*"), count_if("churned"))
    )
    ranked = with_row_number(
        scored, [desc("churn_probability"), "id_cliente"], "position"
    )
    band = ceil(col("position") * n_bands / n_customers).cast("int").alias("band")
    cumulative_churned = F.sum("n_churned").over(Window.orderBy("band"))
    return (
        ranked.groupBy(band)
        .agg(
            count("*").alias("n_customers"),
            count_if("churned").alias("n_churned"),
            F.sum("churn_probability").alias("expected_churned"),
        )
        .withColumn("leavers_reached", try_divide(cumulative_churned, lit(n_churned)))
    )


def apply_saved_model(
    rows: DataFrame, inputs: Column, folder: str, prediction_col: str
) -> DataFrame:
    """Load the model saved in ``folder`` and add its prediction for the ``inputs`` array."""
    model = GeneralizedLinearRegressionModel.load(join(folder, MODEL_FOLDER))
    features_df = rows.withColumn("features", array_to_vector(inputs))
    return (
        model.setPredictionCol(prediction_col).transform(features_df).drop("features")
    )


def _forecast_event(snapshots: DataFrame, label: Column, folder: str) -> Forecast:
    features = engagement_features()
    examples = _build_examples(snapshots, features, label)
    model = _fit_logistic(examples, len(features))
    scored = _score_with_saved_model(model, examples, folder)
    outcome = col("label") == 1
    n_customers, n_events = scored.agg(count("*"), count_if(outcome)).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
    auc = evaluator.evaluate(scored) if 0 < n_events < n_customers else None
    metrics = {"customers": n_customers, "events": n_events, "area_under_roc": auc}
    return _finalize_forecast(
        scored.select("id_cliente", "idle_days", outcome, "prediction"), metrics, folder
    )


def _fit_logistic(
    examples: DataFrame, n_features: int
) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression to convergence, so it's independent of row order and partitioning."""
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, weightCol="weight", tol=1e-4
    )
    for prior_weight in PRIOR_WEIGHTS:
        with persisted(
            _build_training_set(examples, n_features, lit(1.0), prior_weight)
        ) as training:
            model = regression.fit(training)
        if model.summary.numIterations < regression.getMaxIter():
            return model
    raise RuntimeError("the logistic regression doesn't converge under any prior")


def _build_examples(
    snapshots: DataFrame, features: list[Column], label: Column
) -> DataFrame:
    columns = {"inputs": array(*features), "label": label.cast("double")}
    return materialize_in_small_tasks(snapshots.withColumns(columns))


def _build_training_set(
    examples: DataFrame, n_features: int, weight: Column, prior_weight: float
) -> DataFrame:
    """Union the earlier snapshots with a weak prior that keeps the fit defined on short histories.

    The prior adds pseudo-observations of both labels at the origin and at each feature's unit
    vector. This prevents perfect separation, which would make the coefficients diverge.
    """
    observed = examples.where(col("snapshot") > 0).select("inputs", "label", weight)
    feature_indices = lit(list(range(n_features)))
    prior = examples.sparkSession.range(0, n_features + 1, numPartitions=1).select(
        transform(feature_indices, lambda index: (index == col("id")).cast("double")),
        explode(lit([0.0, 1.0])),
        lit(prior_weight),
    )
    training = observed.union(prior).toDF("inputs", "label", "weight")
    return training.select(
        array_to_vector(col("inputs")).alias("features"), "label", "weight"
    )


def _score_with_saved_model(
    model: GeneralizedLinearRegressionModel, examples: DataFrame, folder: str
) -> DataFrame:
    model.save(join(folder, MODEL_FOLDER))
    cutoff_examples = examples.where(col("snapshot") == 0)
    return apply_saved_model(cutoff_examples, col("inputs"), folder, "prediction")


def _finalize_forecast(predictions: DataFrame, metrics: dict, folder: str) -> Forecast:
    HadoopFileSystem(predictions.sparkSession).create_text(
        join(folder, QUALITY_FILE), json.dumps(metrics)
    )
    logger.info("quality of the model in %s: %s", folder, metrics)
    return Forecast(predictions, metrics)
