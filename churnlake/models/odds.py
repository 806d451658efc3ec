"""Estimate how customer attributes affect the odds of churn."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if

from churnlake.functions.dates import days_since
from churnlake.functions.metrics import CHURN_DAYS, age
from churnlake.session import materialize_with_metric, create_local_df


def fit_churn_coefficients(
    customer_master: DataFrame, channel_mix: DataFrame, as_of: date
) -> DataFrame:
    """Fit a logistic regression of churn on four customer attributes and return its coefficients.

    Each is the change in log odds per unit of its term. The fit minimises the summed log loss
    plus half the squared coefficients (L2). Coefficients are null unless both classes are present.
    """
    terms = {
        "age_decades": age("fecha_nacimiento", as_of) / 10,
        "tenure_years": days_since("fecha_alta_cliente", as_of) / 365,
        "digital_share": col("digital_share"),
        "premium": col("segmento_cliente").eqNullSafe("Premium").cast("double"),
    }
    examples = (
        customer_master.dropna(subset=["fecha_nacimiento", "fecha_alta_cliente"])
        .join(channel_mix, "id_cliente")
        .select(
            array(*terms.values()).alias("terms"),
            (days_since("last_date", as_of) >= CHURN_DAYS)
            .cast("double")
            .alias("label"),
        )
    )
    examples, (n_customers, n_churned) = materialize_with_metric(
        examples, array(count("*"), count_if(col("label") == 1))
    )
    coefficients = [None] * (len(terms) + 1)
    if 0 < n_churned < n_customers:
        # Spark averages the loss, so the penalty is divided by the number of examples too.
        regression = LogisticRegression(
            regParam=1 / n_customers, standardization=False, tol=1e-12, maxIter=500
        )
        model = regression.fit(
            examples.withColumn("features", array_to_vector(col("terms")))
        )
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    rows = [
        (term, coefficient, n_customers, n_churned)
        for term, coefficient in zip(["intercept", *terms], coefficients)
    ]
    schema = "term string, coefficient double, n_customers bigint, n_abandoned bigint"
    return create_local_df(customer_master.sparkSession, rows, schema)
