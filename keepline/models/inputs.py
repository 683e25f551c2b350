"""Churn model inputs: eleven numeric and three encoded categorical features per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.operators.lookup import Lookup
from keepline.operators.ranking import RangePartitionedOrder
from keepline.sources.schemas import SIGNAL_COLUMNS
from keepline.sources.scratch import materialize

LABEL = "churned"

# Model inputs, in fixed feature vector order.
NUMERIC_INPUTS = (
    "age",
    "tenure_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "f_score",
    "m_score",
    *SIGNAL_COLUMNS,
)
CATEGORIES = ("gender", "region", "acquisition_channel")
CODE_COLUMNS = {f"{name}_enc": name for name in CATEGORIES}
MODEL_INPUTS = (*NUMERIC_INPUTS, *CODE_COLUMNS)

# Excluded to prevent target leakage: the label is derived from recency.
WITHHELD_COLUMNS = ("recency_days", "r_score", "rfm_total")

MISSING_CATEGORY = "nan"


class CategoryCodes:
    """Ordinal encoding that maps each categorical ``attribute`` and ``value`` to a ``code``.

    The attributes are free text with unbounded cardinality, so the mapping stays in a DataFrame
    rather than an in-memory list.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        parent = Lookup(table, ["attribute", "value"])
        self._lookups = {
            column: Lookup(self._codes_as(column), ["_value"], part_of=parent)
            for column in CODE_COLUMNS
        }

    def _codes_as(self, column: str) -> DataFrame:
        attribute_codes = self.table.filter(F.col("attribute") == CODE_COLUMNS[column])
        return attribute_codes.select("value", "code").toDF("_value", column)

    @classmethod
    def fit(cls, customers: DataFrame) -> "CategoryCodes":
        """Assign zero-based codes to each attribute's distinct values in UTF-8 byte order."""
        values = customers.unpivot([], list(CATEGORIES), "attribute", "value").fillna(
            MISSING_CATEGORY
        )
        values = materialize(values.distinct())
        ranked = RangePartitionedOrder(values, ["value"], ["attribute"]).with_rank(
            values, "rank"
        )
        return cls(
            materialize(
                ranked.select(
                    "attribute", "value", (F.col("rank") - 1).cast("int").alias("code")
                )
            )
        )

    def encode(self, customers: DataFrame) -> DataFrame:
        """Add the three encoded columns. Values not seen during fitting get a null code."""
        for column, attribute in CODE_COLUMNS.items():
            keyed_df = customers.withColumn(
                "_value", F.coalesce(attribute, F.lit(MISSING_CATEGORY))
            )
            customers = self._lookups[column].join(keyed_df, "left").drop("_value")
        return customers


def feature_matrix(encoded_df: DataFrame) -> DataFrame:
    """Select the customer ID, the features cast to double, and the label. Missing values stay null."""
    return encoded_df.select(
        "customer_id", *(F.col(name).cast("double") for name in MODEL_INPUTS), LABEL
    )
