"""Machine learning queries over customer behaviour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnlake.jobs import scoring
from churnlake.models import features, forecasts, groups, habits, odds
from churnlake.operators import behaviour
from churnlake.plans.inputs import RUN_DATE, read_categories, load_run
from churnlake.run import Run
from churnlake.session import create_scratch_dir
from churnlake.sources.files import join
from churnlake.sources.lake import Lake
from churnlake.sources.table_folder import TableFolder

# Forecasts are made one horizon before the run date so that their labels are known. They cover
# the customers in a master snapshot taken before that cutoff; this is the default snapshot date.
MASTER_DATE = date(2024, 9, 15)


def predict_churn(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    master_date: date = MASTER_DATE,
) -> DataFrame:
    """Predict each current customer's probability of making no transaction in the next 60 days."""
    snapshots = _build_feature_snapshots(
        TableFolder(spark, folder), run_date, master_date
    )
    return forecasts.forecast_churn(snapshots, create_scratch_dir(spark)).predictions


def churn_score_lift(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    master_date: date = MASTER_DATE,
) -> DataFrame:
    """Compute churn lift: how many churners a campaign would reach per risk decile."""
    return forecasts.compute_churn_lift(
        predict_churn(spark, folder, run_date, master_date)
    )


def predict_reactivation(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    master_date: date = MASTER_DATE,
) -> DataFrame:
    """Predict each churned customer's probability of reactivating in the next 60 days."""
    snapshots = _build_feature_snapshots(
        TableFolder(spark, folder), run_date, master_date
    )
    return forecasts.forecast_reactivation(
        snapshots, create_scratch_dir(spark)
    ).predictions


def predict_customer_amount(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    master_date: date = MASTER_DATE,
) -> DataFrame:
    """Predict each customer's total transaction amount over the next 60 days."""
    snapshots = _build_feature_snapshots(
        TableFolder(spark, folder), run_date, master_date
    )
    return forecasts.forecast_amount(snapshots, create_scratch_dir(spark)).predictions


def score_current_customers(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train the models, then write and read back scores for the 60 days after the run date."""
    run = load_run(spark, folder, run_date)
    layer = Lake.scratch(spark).model
    model_dir = create_scratch_dir(spark)
    scoring.train_models(run, model_dir)
    scoring.score_customers(run, model_dir, layer)
    return layer.read_run(scoring.CUSTOMER_SCORES, run_date).drop("fecha_rutina")


def cluster_customer_behaviour(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    model_path = join(create_scratch_dir(spark), "grouping.json")
    return groups.cluster_customers(
        load_run(spark, folder, run_date).customer_360, model_path
    )


def explain_churn_odds(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate how age, tenure, digital channel use and the Premium segment affect churn odds."""
    run = load_run(spark, folder, run_date)
    channel_mix = behaviour.compute_channel_mix(
        run.activity, read_categories(spark, folder).channels
    )
    return odds.fit_churn_coefficients(run.master, channel_mix, run_date)


def flag_unusual_behaviour(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score anomalies in each customer's transaction frequency, amounts and channels."""
    return habits.score_behaviour_anomalies(
        load_run(spark, folder, run_date).activity, run_date
    )


def _build_feature_snapshots(
    tables: TableFolder, run_date: date, master_date: date
) -> DataFrame:
    run = Run(tables, run_date, master_date)
    return features.build_behaviour_snapshots(
        run.activity, run.known_ids, run_date - features.HORIZON
    )
