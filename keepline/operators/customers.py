"""Build one row per customer with profile, purchase metrics, engagement signals and churn label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.functions.dates import days_before
from keepline.functions.numeric import clamp, coalesce_zero
from keepline.functions.rules import has_churned
from keepline.settings import NON_BUYER_SEGMENT, Settings

# Defaults for customers without a dated purchase. An RFM total of 1 sorts below the buyer range of 3 to 15.
NON_BUYER_VALUES = {
    "frequency": 0,
    "monetary": 0,
    "avg_order_value": 0.0,
    "r_score": 1,
    "f_score": 1,
    "m_score": 1,
    "rfm_total": 1,
    "segment": NON_BUYER_SEGMENT,
}

# Valid (min, max) range of each signal; counts have no upper bound.
SIGNAL_RANGES = {
    "support_tickets_last_90d": (0, None),
    "app_logins_last_30d": (0, None),
    "email_open_rate": (0, 1),
    "avg_support_csat": (1, 5),
}


def label_customers(
    customers: DataFrame,
    buyers: DataFrame,
    settings: Settings,
    engagement: DataFrame | None = None,
) -> DataFrame:
    """Left join customers to ``buyers`` and ``engagement``, then add tenure and the ``churned`` label.

    ``buyers`` holds purchase metrics, with or without RFM scores. Missing signals stay null. All
    three tables have one row per customer, so the joins have no skew and share one partitioning.
    """
    joined = customers.join(buyers, "customer_id", "left")
    if engagement is not None:
        joined = joined.join(engagement, "customer_id", "left")
    return with_churn_label(joined, settings)


def with_churn_label(df: DataFrame, settings: Settings) -> DataFrame:
    """Fill non-buyer defaults in profiles joined to buyers, and add tenure and the ``churned`` label.

    Non-buyers have made no purchase since signup, so their recency equals their tenure.
    """
    tenure = days_before(settings.snapshot_date, "signup_date")
    filled_columns = {
        name: F.coalesce(name, F.lit(NON_BUYER_VALUES[name]))
        for name in df.columns
        if name in NON_BUYER_VALUES
    }
    return df.withColumns(
        {
            **filled_columns,
            "recency_days": F.coalesce("recency_days", tenure),
            "tenure_days": tenure,
        }
    ).withColumn("churned", has_churned(settings.churn_window_days).cast("int"))


def count_out_of_range_signals() -> Column:
    """Count how many of a row's four signals are outside their valid range."""
    out_of_range_flags = (
        clamp(F.col(name), *bounds) != F.col(name)
        for name, bounds in SIGNAL_RANGES.items()
    )
    return sum(coalesce_zero(flag.cast("int")) for flag in out_of_range_flags)


def clamp_signals(engagement: DataFrame) -> DataFrame:
    """Clamp signals to their valid ranges; ``clamped`` counts the values changed in each row."""
    clamped_columns = {
        name: clamp(F.col(name), *bounds) for name, bounds in SIGNAL_RANGES.items()
    }
    return engagement.withColumn("clamped", count_out_of_range_signals()).withColumns(
        clamped_columns
    )
