"""Train the forecasting models on historical data and score customers as of the run date."""

from functools import partial

from pyspark.sql.functions import array, col, when

from churnlake.functions.metrics import ABANDONED, customer_status
from churnlake.models import features, forecasts
from churnlake.run import Run
from churnlake.session import run_concurrently
from churnlake.sources.files import join
from churnlake.sources.lake import Layer
from churnlake.tasks import materialize_in_small_tasks, small_tasks

CUSTOMER_SCORES = "puntajes_clientes"

# Maps each score column to its model's training function and feature function.
MODELS = {
    "churn_probability": (forecasts.forecast_churn, features.engagement_features),
    "return_probability": (
        forecasts.forecast_reactivation,
        features.engagement_features,
    ),
    "predicted_amount": (forecasts.forecast_amount, features.amount_features),
}


def train_models(run: Run, model_dir: str) -> dict[str, dict]:
    """Fit the three models, save them in a new ``model_dir``, and return their evaluation metrics.

    The last forecast horizon before the run date is held out for evaluation.
    """
    cutoff = run.run_date - features.HORIZON
    snapshots = features.build_behaviour_snapshots(run.activity, run.known_ids, cutoff)
    snapshots = materialize_in_small_tasks(snapshots)
    training_tasks = [
        partial(train, snapshots, join(model_dir, name))
        for name, (train, _) in MODELS.items()
    ]
    results = run_concurrently(snapshots.sparkSession, training_tasks)
    return {name: forecast.quality for name, forecast in zip(MODELS, results)}


def score_customers(run: Run, model_dir: str, target: Layer) -> int:
    """Score customers with the models in ``model_dir``, write the scores, and return the row count.

    Every customer with a transaction gets a predicted amount for the horizon after the run date.
    Churned customers also get a reactivation probability, and all others a churn probability.
    """
    snapshot = features.build_behaviour_snapshots(
        run.activity, run.known_ids, run.run_date, earlier_snapshots=0
    )
    for name, (_, get_features) in MODELS.items():
        snapshot = forecasts.apply_saved_model(
            snapshot, array(*get_features()), join(model_dir, name), name
        )
    status = customer_status(col("idle_days"))
    scores = snapshot.select(
        "id_cliente",
        "idle_days",
        status.alias("estado_cliente"),
        when(status != ABANDONED, col("churn_probability")).alias("churn_probability"),
        when(status == ABANDONED, col("return_probability")).alias(
            "return_probability"
        ),
        "predicted_amount",
    )
    with small_tasks(scores):
        return target.replace_run(CUSTOMER_SCORES, scores, run.run_date)
