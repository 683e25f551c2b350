"""Jobs that compute the dashboard's cards, charts and lists over all customers.

If ``mart_dir`` is set to the output folder of an earlier run, they read its published mart instead
of deriving one from the inputs.
"""

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.numeric import money_as_double
from keepline.operators import reports
from keepline.operators.measures import FACT_SOURCE_COLUMNS
from keepline.operators.rfm import MEASURES
from keepline.operators.slicers import SLICER_COLUMNS
from keepline.plans.dashboard.source import VALUE_TIER, load_mart_columns
from keepline.settings import DEFAULTS, Settings
from keepline.sources.schemas import RISK_COLUMNS
from keepline.sources.scratch import materialize


def kpi_measures(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Compute the seven headline KPIs, including customer count and revenue at risk."""
    customers = load_mart_columns(
        spark, input_dir, [*FACT_SOURCE_COLUMNS, VALUE_TIER], settings, mart_dir
    )
    return money_as_double(reports.compute_headline_kpis(customers))


def kpi_cube(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Precompute measures for every slicer combination, so dashboards avoid loading customer rows."""
    customers = load_mart_columns(
        spark, input_dir, [*SLICER_COLUMNS, *FACT_SOURCE_COLUMNS], settings, mart_dir
    )
    return money_as_double(reports.kpi_cube(customers))


def report_segment_share(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Compute each segment's share of the customer base."""
    return reports.segment_share(
        load_mart_columns(spark, input_dir, ["segment"], settings, mart_dir)
    )


def report_risk_distribution(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Count customers per risk tier, with each tier's dashboard-wide display colour."""
    return reports.risk_distribution(
        load_mart_columns(spark, input_dir, ["risk_tier"], settings, mart_dir)
    )


def report_acquisition_trend(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Count sign-ups per calendar month."""
    return reports.acquisition_trend(
        load_mart_columns(spark, input_dir, ["signup_date"], settings, mart_dir)
    )


def report_rfm_scatter(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Return one point per customer for the recency vs. frequency scatter plot."""
    return money_as_double(
        load_mart_columns(
            spark, input_dir, ["customer_id", *MEASURES, "segment"], settings, mart_dir
        )
    )


def scatter_sample(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    per_segment: int = 500,
    mart_dir: str | None = None,
) -> DataFrame:
    """Sample a fixed number of points per segment to keep the scatter plot small enough to render."""
    points = materialize(
        load_mart_columns(
            spark, input_dir, ["customer_id", "segment", *MEASURES], settings, mart_dir
        )
    )
    return money_as_double(
        reports.sample_per_segment(points, per_segment, settings.seed)
    )


def report_tier_by_segment(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Cross-tabulate customers by value tier and segment."""
    customers = load_mart_columns(
        spark, input_dir, [VALUE_TIER, "segment"], settings, mart_dir
    )
    return reports.tier_by_segment(customers, settings.segment_rules)


def report_action_counts(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Count customers per recommended action, to size each retention campaign."""
    customers = load_mart_columns(
        spark, input_dir, ["recommended_action"], settings, mart_dir
    )
    return reports.count_customers_by(customers, "recommended_action")


def high_risk_worklist(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """List every high-risk customer with their recommended action, highest risk first."""
    customers = load_mart_columns(
        spark, input_dir, ["customer_id", "segment", *RISK_COLUMNS], settings, mart_dir
    )
    return reports.high_risk_worklist(customers)


def top_winback_targets(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    per_region: int = 50,
    mart_dir: str | None = None,
) -> DataFrame:
    """Return the high-risk customers with the most revenue at risk in each region."""
    columns = ["customer_id", "region", "segment", "monetary", *RISK_COLUMNS]
    customers = load_mart_columns(spark, input_dir, columns, settings, mart_dir)
    return money_as_double(reports.top_winback_targets(customers, per_region))
