"""A shop's input tables and the customer-level tables that jobs derive from them."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.models.inputs import CategoryCodes
from keepline.models.selection import TrainingSet
from keepline.operators import rfm
from keepline.operators.customers import label_customers
from keepline.operators.history import get_signals_as_of
from keepline.operators.mart import (
    select_mart_columns,
    get_latest_scores_for_model,
    with_action,
    with_value_tier,
)
from keepline.session import run_concurrently
from keepline.settings import DEFAULTS, Settings
from keepline.sources.files import Location
from keepline.sources.schemas import (
    CUSTOMERS,
    ENGAGEMENT,
    ENGAGEMENT_HISTORY,
    MODEL_SCORES,
    PURCHASES,
    TableSpec,
)
from keepline.sources.scratch import materialize
from keepline.sources.tables import read_tables


class Shop:
    """Input tables keyed by name, and the tables derived from them using one run's settings.

    Each derived table extends the previous one, so jobs should use the earliest with the columns they
    need: the churn label requires no ranking, and most reports require no value tier.

    Purchase dates may include a time of day. Recency uses the full timestamp; everything else uses only the date.
    """

    def __init__(self, tables: Mapping[str, DataFrame], settings: Settings = DEFAULTS):
        self._tables = dict(tables)
        self.settings = settings

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        input_dir: str,
        inputs: Sequence[TableSpec],
        settings: Settings = DEFAULTS,
    ) -> "Shop":
        """Read a job's input tables from a folder, validating all of them before processing starts."""
        timestamp_specs = [
            spec.retyped(transaction_date="timestamp_ntz") for spec in inputs
        ]
        return cls(
            read_tables(Location(spark, input_dir), timestamp_specs, settings.csv),
            settings,
        )

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        table = self._tables[spec.name]
        if spec.name == PURCHASES.name:
            return table.withColumn(
                "transaction_date", F.col("transaction_date").cast("date")
            )
        return table

    def with_table(self, spec: TableSpec, table: DataFrame) -> "Shop":
        """Return a copy with the given input table replaced."""
        return Shop(self._tables | {spec.name: table}, self.settings)

    def with_purchases_ingested_by(self, as_of: date) -> "Shop":
        """Return a copy with only the purchases ingested on or before ``as_of``."""
        purchases = self._tables[PURCHASES.name].filter(
            F.col("ingested_at") < as_of + timedelta(days=1)
        )
        return self.with_table(PURCHASES, purchases)

    def as_known_on(self, as_of: date) -> "Shop":
        """Return a point-in-time copy with snapshot date ``as_of`` and only the accounts and purchases known then.

        If engagement history is an input, engagement signals are also taken as of that date.
        """
        overrides = {
            CUSTOMERS.name: self[CUSTOMERS].filter(
                F.coalesce(F.col("signup_date") <= as_of, F.lit(True))
            )
        }
        if ENGAGEMENT_HISTORY.name in self._tables:
            overrides[ENGAGEMENT.name] = get_signals_as_of(
                self[ENGAGEMENT_HISTORY], as_of
            )
        return Shop(
            self._tables | overrides, replace(self.settings, snapshot_date=as_of)
        ).with_purchases_ingested_by(as_of)

    def _measure_buyers(self) -> DataFrame:
        return rfm.buyer_metrics(
            self._tables[PURCHASES.name], self.settings.snapshot_date
        )

    @cached_property
    def buyer_metrics(self) -> DataFrame:
        """Recency, frequency and spend per buyer, materialized so that purchases are scanned only once."""
        return materialize(self._measure_buyers())

    @cached_property
    def buyers(self) -> DataFrame:
        """RFM scores and segment per buyer, ranked across all buyers, including closed accounts."""
        return rfm.segment_buyers(self.buyer_metrics, self.settings.segment_rules)

    @cached_property
    def labelled(self) -> DataFrame:
        """Customers with purchase metrics, tenure and the churn label, but without RFM scores."""
        return label_customers(
            self[CUSTOMERS],
            rfm.filter_scorable_buyers(self._measure_buyers()),
            self.settings,
        )

    @cached_property
    def features(self) -> DataFrame:
        """``labelled`` plus RFM scores and segment, and engagement signals if that table is an input."""
        return label_customers(
            self[CUSTOMERS],
            self.buyers,
            self.settings,
            self._tables.get(ENGAGEMENT.name),
        )

    def training_set(self) -> TrainingSet:
        """Encode and split ``features``, fitting the category codes concurrently with RFM scoring."""
        customers = self[CUSTOMERS]
        tasks = [lambda: self.features, lambda: CategoryCodes.fit(customers)]
        return TrainingSet.prepare(
            *run_concurrently(customers.sparkSession, tasks), self.settings
        )

    def with_logged_probability(self, customers: DataFrame) -> DataFrame:
        """Add the serving model's latest logged ``probability``, null for unscored customers."""
        latest_scores = get_latest_scores_for_model(
            self[MODEL_SCORES], self.settings.serving_model
        )
        return customers.join(latest_scores, "customer_id", "left")

    @cached_property
    def assessed(self) -> DataFrame:
        """``features`` plus the logged churn probability, risk tier and recommended action."""
        return with_action(self.with_logged_probability(self.features), self.settings)

    @cached_property
    def mart(self) -> DataFrame:
        """The full customer mart: ``assessed`` plus value tier and tenure in months."""
        return select_mart_columns(with_value_tier(materialize(self.assessed)))
