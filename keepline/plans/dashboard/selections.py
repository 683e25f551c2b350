"""Jobs that compute the dashboard reports for every saved slicer selection.

Selections are read from the input folder. Customers are too, unless ``mart_dir`` points to the
output folder of an earlier run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.numeric import money_as_double
from keepline.operators import reports
from keepline.operators.measures import FACT_SOURCE_COLUMNS
from keepline.operators.rfm import MEASURES
from keepline.operators.slicers import SLICER_COLUMNS, Slicers
from keepline.plans.dashboard.source import VALUE_TIER, load_mart_columns
from keepline.settings import DEFAULTS, Settings
from keepline.sources.files import Location
from keepline.sources.schemas import RISK_COLUMNS, SAVED_SLICERS
from keepline.sources.tables import read_table


def _load_slicers_and_customers(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    settings: Settings,
    mart_dir: str | None,
) -> tuple[Slicers, DataFrame]:
    """Load the saved selections, and the customers with their id, slicer columns and ``columns``."""
    slicers = Slicers(read_table(Location(spark, input_dir), SAVED_SLICERS))
    return slicers, load_mart_columns(
        spark, input_dir, ["customer_id", *SLICER_COLUMNS, *columns], settings, mart_dir
    )


def slice_mart(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """List the customers matching each saved selection. Segments and tiers are computed before filtering."""
    slicers, customers = _load_slicers_and_customers(
        spark, input_dir, ["monetary", "churn_probability"], settings, mart_dir
    )
    return money_as_double(slicers.select(customers))


def report_kpi_cards(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Compute the headline KPI cards for each saved selection."""
    slicers, customers = _load_slicers_and_customers(
        spark, input_dir, [*FACT_SOURCE_COLUMNS, VALUE_TIER], settings, mart_dir
    )
    return money_as_double(slicers.kpi_cards(customers))


def report_segment_matrix(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Compute customer count, mean spend and mean churn probability per saved selection and segment."""
    slicers, customers = _load_slicers_and_customers(
        spark, input_dir, FACT_SOURCE_COLUMNS, settings, mart_dir
    )
    return slicers.segment_matrix(customers)


def report_risk_gauge(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Compare the mean churn probability with its target for each saved selection."""
    slicers, customers = _load_slicers_and_customers(
        spark, input_dir, FACT_SOURCE_COLUMNS, settings, mart_dir
    )
    return slicers.risk_gauge(customers)


def report_sliced_charts(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Count customers by segment, risk tier, action and sign-up month for each saved selection."""
    slicers, customers = _load_slicers_and_customers(
        spark, input_dir, ["recommended_action", "signup_date"], settings, mart_dir
    )
    return slicers.chart_counts(customers)


def report_sliced_worklist(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """List the high-risk customers and their actions for each saved selection, highest risk first."""
    slicers, customers = _load_slicers_and_customers(
        spark, input_dir, list(RISK_COLUMNS), settings, mart_dir
    )
    return reports.high_risk_worklist(slicers.select(customers), per=["slicer_id"])


def report_sliced_tier_by_segment(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Cross-tabulate customers by value tier and segment for each saved selection."""
    slicers, customers = _load_slicers_and_customers(
        spark, input_dir, [VALUE_TIER], settings, mart_dir
    )
    counts = slicers.select(customers.groupBy(*SLICER_COLUMNS, VALUE_TIER).count())
    return reports.tier_by_segment(
        counts, settings.segment_rules, per=["slicer_id"], weight="count"
    )


def report_sliced_scatter(
    spark: SparkSession,
    input_dir: str,
    settings: Settings = DEFAULTS,
    mart_dir: str | None = None,
) -> DataFrame:
    """Return the recency vs. frequency scatter plot points for each saved selection."""
    slicers, customers = _load_slicers_and_customers(
        spark, input_dir, MEASURES, settings, mart_dir
    )
    return money_as_double(
        slicers.select(customers).select(
            "slicer_id", "customer_id", *MEASURES, "segment"
        )
    )
