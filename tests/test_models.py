"""Tests that validate trained models against holdout labels and reference implementations."""

import json
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from churnlake.jobs import scoring
from churnlake.models import features, forecasts, groups, habits, odds
from churnlake.operators.behaviour import compute_channel_mix
from churnlake.plans import behaviour, learning
from churnlake.plans.inputs import load_run
from churnlake.run import Run
from churnlake.session import materialize, create_local_df
from churnlake.sources.table_folder import TableFolder
from tests.comparison import collect_sorted
from tests.samples import (
    TODAY,
    ago,
    make_edge_case_bank_data,
    make_categories,
    customer,
    make_run,
    transaction,
)

CUTOFF = TODAY - features.HORIZON


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def snapshots(spark, data_root):
    run = Run(TableFolder(spark, str(data_root / "sf0.1")), TODAY, date(2024, 9, 15))
    return materialize(
        features.build_behaviour_snapshots(run.activity, run.known_ids, CUTOFF)
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (len(labels) - n_positives))


@pytest.mark.parametrize(
    "forecast, least_area",
    [(forecasts.forecast_churn, 0.75), (forecasts.forecast_reactivation, 0.80)],
)
def test_classifiers_meet_minimum_holdout_auc(
    snapshots, tmp_path, forecast, least_area
):
    predictions_df, metrics = forecast(snapshots, str(tmp_path))
    scored_pdf = to_pandas(predictions_df)
    labels = scored_pdf.iloc[:, 2]
    probabilities = scored_pdf.iloc[:, 3]
    auc = area_under_roc(labels, probabilities)
    assert scored_pdf.id_cliente.is_unique and probabilities.between(0, 1).all()
    assert auc >= least_area
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert json.loads((tmp_path / forecasts.QUALITY_FILE).read_text()) == metrics


def test_amount_forecast_beats_previous_amount_baseline(snapshots, tmp_path):
    predictions_df, metrics = forecasts.forecast_amount(snapshots, str(tmp_path))
    amounts_pdf = to_pandas(predictions_df.drop("id_cliente")).astype(float)
    mae = amounts_pdf.sub(amounts_pdf.actual_amount, axis=0).abs().mean()
    assert np.isfinite(amounts_pdf.predicted_amount).all()
    assert mae.predicted_amount < mae.previous_amount
    assert metrics["mean_absolute_error"] == pytest.approx(mae.predicted_amount)


def test_lift_buckets_have_equal_size_when_probabilities_tie(spark):
    rows = [("a", True, 0.75), ("b", False, 0.5), ("c", True, 0.5), ("d", True, 0.0)]
    scored_df = create_local_df(
        spark, rows, "id_cliente string, churned boolean, churn_probability float"
    )
    assert collect_sorted(forecasts.compute_churn_lift(scored_df, 2)) == [
        (1, 2, 1, 1.25, 1 / 3),
        (2, 2, 2, 0.5, 1),
    ]


def test_feature_snapshots_match_reference_implementation(spark):
    run = make_run(spark, *make_edge_case_bank_data(seed=5).values())
    known_ids = {id_cliente for (id_cliente,) in collect_sorted(run.known_ids)}
    activity = collect_sorted(
        run.activity.select("id_cliente", "fecha_transaccion", "monto")
    )
    expected = []
    for id_cliente in sorted(known_ids):
        for snapshot in range(3):
            as_of = CUTOFF - snapshot * features.HORIZON
            customer_txns = [
                ((as_of - d).days, amount or 0)
                for i, d, amount in activity
                if i == id_cliente
            ]
            past_offsets = [days for days, _ in customer_txns if days >= 0]
            future_amounts = [
                amount for days, amount in customer_txns if -60 <= days < 0
            ]
            if past_offsets:
                aggregates = (
                    min(past_offsets),
                    len(past_offsets),
                    len(future_amounts),
                    sum(future_amounts),
                )
                expected.append((id_cliente, snapshot, *aggregates))
    actual_df = features.build_behaviour_snapshots(
        run.activity, run.known_ids, CUTOFF, earlier_snapshots=2
    )
    columns = [
        "id_cliente",
        "snapshot",
        "idle_days",
        "count",
        "next_count",
        "next_amount",
    ]
    assert collect_sorted(actual_df.select(*columns)) == expected


@pytest.mark.parametrize("in_one_load", [False, True])
def test_training_labels_cover_full_history_and_ignore_mistyped_year(
    spark, in_one_load
):
    days = [ago(n) for n in range(0, 900, 30)]
    rows = [transaction(day=day, load=TODAY if in_one_load else day) for day in days]
    run = make_run(spark, [*rows, transaction(day="0001-01-01")], [customer()])
    actual = features.build_behaviour_snapshots(
        run.activity, run.known_ids, CUTOFF
    ).collect()
    assert [row.next_count for row in actual] == [2] * 15


@pytest.mark.parametrize("score", scoring.MODELS)
def test_data_after_cutoff_does_not_leak_into_predictions(spark, tmp_path, score):
    transactions, customers = make_edge_case_bank_data(seed=5).values()
    for number in range(12):
        customers.append(customer(f"away {number}"))
        transactions += [
            transaction(f"away {number}", ago(days)) for days in (200, 8 * number)
        ]
    run = make_run(spark, transactions, customers)
    forecast, _ = scoring.MODELS[score]

    def predict(activity_df, model_dir: str) -> dict:
        snapshots_df = features.build_behaviour_snapshots(
            activity_df, run.known_ids, CUTOFF
        )
        scored_df = forecast(snapshots_df, str(tmp_path / model_dir)).predictions
        return dict(scored_df.select("id_cliente", score).collect())

    expected = predict(run.activity.where(col("fecha_transaccion") <= CUTOFF), "blind")
    assert len(expected) > 5
    assert predict(run.activity, "whole") == pytest.approx(expected, rel=1e-6)


def test_current_customers_get_churn_or_reactivation_score_by_status(spark, folder):
    scores_pdf = to_pandas(learning.score_current_customers(spark, folder)).set_index(
        "id_cliente"
    )
    customer_360_df = load_run(spark, folder, TODAY).customer_360.where(
        "total_transacciones > 0"
    )
    statuses = dict(customer_360_df.select("id_cliente", "estado_cliente").collect())
    is_churned = scores_pdf.estado_cliente == "abandonado"
    assert scores_pdf.estado_cliente.to_dict() == statuses
    assert (scores_pdf.churn_probability.between(0, 1) == ~is_churned).all()
    assert (scores_pdf.return_probability.between(0, 1) == is_churned).all()
    risk_by_status = scores_pdf.groupby("estado_cliente").churn_probability.mean()
    assert risk_by_status["inactivo"] > 2 * risk_by_status["activo"]


def test_clusters_are_compact_persisted_and_independent_of_row_order(
    spark, folder, tmp_path
):
    customer_360_df = load_run(spark, folder, TODAY).customer_360
    clustered_df = groups.cluster_customers(
        customer_360_df, str(tmp_path / "first.json")
    )
    pdf = to_pandas(clustered_df)
    features_pdf = pdf[list(groups.CLUSTER_FEATURES)]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    centroids = scaled_pdf.groupby(pdf.cluster_id).mean()
    distances = ((scaled_pdf.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        distances[np.arange(len(pdf)), pdf.cluster_id].sum() <= 0.35 * scaled_pdf.size
    )
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.95

    groups.cluster_customers(
        customer_360_df.repartition(3), str(tmp_path / "second.json")
    )
    saved_model = groups.Grouping.load(spark, str(tmp_path / "second.json"))
    assert clustered_df.where(
        saved_model.nearest_group() != col("cluster_id")
    ).isEmpty()


def test_identical_customers_form_one_cluster(spark, tmp_path):
    run = make_run(spark, map(transaction, "abc"), map(customer, "abcd"))
    clustered_df = groups.cluster_customers(
        run.customer_360, str(tmp_path / "grouping.json")
    )
    assert collect_sorted(clustered_df.select("id_cliente", "cluster_id")) == [
        ("a", 0),
        ("b", 0),
        ("c", 0),
    ]


def test_logistic_regression_coefficients_match_newtons_method(spark, folder):
    customer_360_df = load_run(spark, folder, TODAY).customer_360.dropna(
        subset=["edad", "antiguedad_dias"]
    )
    pdf = to_pandas(
        customer_360_df.join(
            behaviour.customer_channel_mix(spark, folder), "id_cliente"
        )
    )
    terms = {
        "intercept": np.ones(len(pdf)),
        "age_decades": pdf.edad / 10,
        "tenure_years": pdf.antiguedad_dias / 365,
        "digital_share": pdf.digital_share,
        "premium": pdf.segmento_cliente == "Premium",
    }
    design_matrix = np.column_stack(list(terms.values())).astype(float)
    labels = (pdf.estado_cliente == "abandonado").to_numpy(float)
    penalty, weights = np.diag([0.0, 1, 1, 1, 1]), np.zeros(len(terms))
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + penalty
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + penalty @ weights
        )

    assert learning.explain_churn_odds(spark, folder).collect() == [
        (term, pytest.approx(weight, abs=1e-4), len(pdf), labels.sum())
        for term, weight in zip(terms, weights)
    ]


def test_coefficients_are_null_when_only_one_class_is_present(spark):
    run = make_run(spark, [transaction()], [customer()])
    channel_mix_df = compute_channel_mix(run.activity, make_categories(spark).channels)
    coefficients_df = odds.fit_churn_coefficients(run.master, channel_mix_df, TODAY)
    assert set(collect_sorted(coefficients_df.drop("term"))) == {(None, 1, 0)}


def test_flags_injected_anomalies_with_few_false_positives(spark):
    rng = random.Random(0)

    def generate_history(
        id_cliente: str, idle_days=0, factor=1, channels=("app", "app", "web")
    ):
        for days in range(idle_days, 400, 3):
            is_recent = days < 30
            amount = rng.lognormvariate(4, 0.5) * (factor if is_recent else 1)
            channel = rng.choice(channels if is_recent else ("app", "app", "web"))
            yield transaction(id_cliente, ago(days), f"{amount:.2f}", canal=channel)

    rows = [
        *(row for number in range(100) for row in generate_history(f"steady {number}")),
        *generate_history("quiet", idle_days=40),
        *generate_history("gone", idle_days=90),
        *generate_history("saver", factor=0.1),
        *generate_history("spender", factor=10),
        *generate_history("switcher", channels=["agencia"]),
        *[transaction("one day", monto=None, canal=None)] * 20,
        transaction("newcomer", ago(50)),
    ]
    scored_df = habits.score_behaviour_anomalies(make_run(spark, rows).activity, TODAY)
    flagged = collect_sorted(
        scored_df.where("flags <> ''").select("id_cliente", "flags", "early_warning")
    )
    assert [row for row in flagged if not row[0].startswith("steady")] == [
        ("gone", "rhythm", False),
        ("quiet", "rhythm", True),
        ("saver", "amount", True),
        ("spender", "amount", False),
        ("switcher", "channel", True),
    ]
    assert len(flagged) <= 4 + 3


def test_customers_with_early_warning_have_higher_churn_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    cutoff_flags_df = learning.flag_unusual_behaviour(spark, data_dir, CUTOFF).where(
        "idle_days < 60"
    )
    churned = (col("ultima_transaccion") <= CUTOFF).cast("double")
    outcomes_df = cutoff_flags_df.join(
        load_run(spark, data_dir, TODAY).totals, "id_cliente"
    )
    churn_rates = dict(outcomes_df.groupBy("early_warning").agg(avg(churned)).collect())
    assert churn_rates[True] > 3 * churn_rates[False]
