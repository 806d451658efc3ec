"""Business rules for customer metrics. None of them depends on the system clock."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import when

from churnlake.functions.dates import date_key

# Inclusive thresholds, in idle days, for classifying a customer as inactive or churned.
INACTIVE_DAYS = 30
CHURN_DAYS = 60

ACTIVE = "activo"
INACTIVE = "inactivo"
ABANDONED = "abandonado"
STATUSES = (ACTIVE, INACTIVE, ABANDONED)


def customer_status(
    idle_days: Column, inactive_days: int = INACTIVE_DAYS, churn_days: int = CHURN_DAYS
) -> Column:
    """Classify a customer by idle days. Customers with no transactions are inactive."""
    return (
        when(idle_days >= churn_days, ABANDONED)
        .when(idle_days < inactive_days, ACTIVE)
        .otherwise(INACTIVE)
    )


def age(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in full years. A 29 February birthday falls on 1 March in non-leap years."""
    return ((int(f"{as_of:%Y%m%d}") - date_key(birth_date)) / 10000).cast("int")


def monthly_frequency(transaction_count: Column, tenure_days: Column) -> Column:
    """Return transactions per 30 days of tenure, treating shorter tenures as 30 days."""
    return transaction_count * 30 / when(tenure_days < 30, 30).otherwise(tenure_days)
