"""A forward-looking churn model.

The standard label identifies customers who have already lapsed. This model predicts who will make
no purchases in the next churn window, using only data available on the forecast date.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.models.learners import fit_decision_tree
from keepline.operators.history import TRENDS, build_customer_snapshots
from keepline.settings import Settings
from keepline.sources.scratch import materialize

FORECAST_INPUTS = ("tenure_days", "recency_days", "frequency", "monetary")


def forecast_lapses(
    customers: DataFrame, purchases: DataFrame, settings: Settings
) -> DataFrame:
    """Train as of two churn windows before the snapshot date, then forecast the last window.

    The training label window ends on the forecast date, and the returned ``lapsed`` column is the
    observed outcome, so the result is an out-of-time evaluation.
    """
    window = timedelta(days=settings.churn_window_days)
    forecast_date = settings.snapshot_date - window
    training_date = forecast_date - window
    snapshots = build_customer_snapshots(
        customers, purchases, [training_date, forecast_date], window.days
    )
    features = materialize(snapshots.drop(*TRENDS), ["cutoff_date"])
    train_df = features.filter(F.col("cutoff_date") == training_date)
    tree = fit_decision_tree(
        train_df, settings.tree, settings.seed, FORECAST_INPUTS, "lapsed"
    )
    return tree.score(
        features.filter(F.col("cutoff_date") == forecast_date).drop("cutoff_date")
    )
