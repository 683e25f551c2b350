"""Filter customers by saved dashboard slicer selections and compute measures for each selection."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepline.functions.conditions import all_of
from keepline.functions.numeric import coalesce_zero, ratio
from keepline.operators.lookup import Lookup
from keepline.operators.measures import aggregate_facts, measure_expr, measure_exprs

# Maps each filterable mart column to the array column of allowed values in a saved selection.
SLICER_COLUMNS = {
    "segment": "segments",
    "region": "regions",
    "acquisition_channel": "channels",
    "risk_tier": "risk_tiers",
}
COUNTED_CHARTS = ("segment", "risk_tier", "recommended_action", "signup_month")
GAUGE_TARGET = 0.5


def _has_filter(filter_column: str) -> Column:
    return coalesce_zero(F.array_size(filter_column)) > 0


def _matches_filters(columns: Iterable[str]) -> Column:
    """Build the filter predicate. Empty or null lists match all rows; other lists never match a null."""
    return all_of(
        ~_has_filter(SLICER_COLUMNS[name])
        | F.array_contains(SLICER_COLUMNS[name], F.col(name))
        for name in columns
    )


def _segment_join_key(segment: Column) -> Column:
    """Build a join key where null means any segment. The struct makes the comparison null-safe."""
    return F.struct(segment.cast("string").alias("segment"))


class Slicers:
    """Applies a table of saved selections to the mart or to an aggregate of it.

    Each selection is keyed by every segment in its filter, or by a wildcard if it has no segment
    filter. Each row looks up both its own segment and the wildcard, so matching is an equi-join.
    """

    def __init__(self, selections: DataFrame):
        selected_segments = F.array_distinct(F.array_compact("segments"))
        segments_or_wildcard = F.when(
            _has_filter("segments"), selected_segments
        ).otherwise(F.array(F.lit(None)))
        keyed_selections = selections.withColumn(
            "_key", F.explode(F.transform(segments_or_wildcard, _segment_join_key))
        )
        self._ids = selections.select("slicer_id")
        self._by_segment = Lookup(keyed_selections.drop("segments"), ["_key"])

    def _select_in_any_tier(self, df: DataFrame) -> DataFrame:
        join_keys = F.array_distinct(
            F.array(_segment_join_key(F.col("segment")), _segment_join_key(F.lit(None)))
        )
        candidates = self._by_segment.join(df.withColumn("_key", F.explode(join_keys)))
        return candidates.filter(_matches_filters(["region", "acquisition_channel"]))

    def select(self, df: DataFrame) -> DataFrame:
        """Return each row once per matching selection, tagged with that ``slicer_id``."""
        return (
            self._select_in_any_tier(df)
            .filter(_matches_filters(["risk_tier"]))
            .select("slicer_id", *df.columns)
        )

    def _per_selection(self, facts: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate by selection, including selections that match no customers."""
        return (
            facts.unionByName(self._ids, allowMissingColumns=True)
            .groupBy("slicer_id")
            .agg(*agg_exprs)
        )

    def kpi_cards(self, mart: DataFrame) -> DataFrame:
        """Compute the headline KPI cards per selection.

        The three high-risk cards apply their own risk tier filter, so they override the
        risk slicer instead of going blank when it is set to Low.
        """
        facts = self._select_in_any_tier(aggregate_facts(mart, list(SLICER_COLUMNS)))
        in_tier = _matches_filters(["risk_tier"])
        facts = facts.withColumns(
            {
                name: F.when(in_tier, F.col(name))
                for name in ("customers", "churned_customers")
            }
        )
        return self._per_selection(
            facts,
            measure_expr("customers").alias("total_customers"),
            *measure_exprs(
                "churn_rate",
                "high_risk_customers",
                "revenue_at_risk",
                "high_value_at_risk",
            ),
        )

    def segment_matrix(self, mart: DataFrame) -> DataFrame:
        """Compute customer count, mean spend and mean churn probability per selection and segment."""
        facts = self.select(aggregate_facts(mart, list(SLICER_COLUMNS)))
        return facts.groupBy("slicer_id", "segment").agg(
            *measure_exprs("customers", "avg_monetary", "avg_churn_probability")
        )

    def risk_gauge(self, mart: DataFrame, target: float = GAUGE_TARGET) -> DataFrame:
        """Compute the mean churn probability per selection and its gap (mean minus target)."""
        return self._per_selection(
            self.select(aggregate_facts(mart, list(SLICER_COLUMNS))),
            *measure_exprs("scored_customers", "avg_churn_probability"),
            F.lit(target).alias("target"),
            (measure_expr("avg_churn_probability") - target).alias("gap"),
        )

    def chart_counts(self, mart: DataFrame) -> DataFrame:
        """Count customers per selection, ``chart`` and ``bar``, with their share of the selection."""
        with_signup_month = mart.withColumn(
            "signup_month", F.date_format("signup_date", "yyyy-MM")
        )
        counts = with_signup_month.groupBy(
            *dict.fromkeys([*SLICER_COLUMNS, *COUNTED_CHARTS])
        ).count()
        selection_total = F.sum("customers").over(
            Window.partitionBy("slicer_id", "chart")
        )
        return (
            self.select(counts)
            .unpivot(["slicer_id", "count"], list(COUNTED_CHARTS), "chart", "bar")
            .groupBy("slicer_id", "chart", "bar")
            .agg(F.sum("count").alias("customers"))
            .withColumn("share", ratio("customers", selection_total))
        )
