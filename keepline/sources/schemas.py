"""Schemas of the tables that the jobs read and publish."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from keepline.functions.numeric import AMOUNT, AMOUNT_TOTAL


class InputError(ValueError):
    """Raised when an input is missing or invalid. The message says what to correct."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types, and the optional columns that only some jobs need."""

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    other_names: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def needing(self, *columns: str) -> "TableSpec":
        """Return a copy of the spec with the given optional columns marked as required."""
        return replace(
            self, optional=tuple(name for name in self.optional if name not in columns)
        )

    def retyped(self, **types: str) -> "TableSpec":
        """Return a copy of the spec with the given column types overridden, ignoring unknown columns."""
        return replace(
            self,
            types={
                name: types.get(name, data_type)
                for name, data_type in self.types.items()
            },
        )


def require_columns(
    table_name: str, present: Iterable[str], required: Iterable[str]
) -> None:
    """Raise an ``InputError`` listing the required columns that are missing, if any."""
    present = set(present)
    missing = [name for name in required if name not in present]
    if missing:
        raise InputError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )


PROFILE_COLUMNS = {
    "signup_date": "date",
    "age": "int",
    "gender": "string",
    "region": "string",
    "acquisition_channel": "string",
}
SIGNAL_COLUMNS = {
    "support_tickets_last_90d": "int",
    "app_logins_last_30d": "int",
    "email_open_rate": "double",
    "avg_support_csat": "double",
}
RISK_COLUMNS = {
    "churn_probability": "double",
    "risk_tier": "string",
    "recommended_action": "string",
}
PURCHASE_METRIC_COLUMNS = {
    "recency_days": "int",
    "frequency": "bigint",
    "monetary": AMOUNT_TOTAL,
    "avg_order_value": "double",
}

CUSTOMERS = TableSpec("customers", {"customer_id": "string", **PROFILE_COLUMNS})
PURCHASES = TableSpec(
    "purchases",
    {
        "transaction_id": "string",
        "customer_id": "string",
        "transaction_date": "date",
        "amount": AMOUNT,
        "category": "string",
        "discount_used": "int",
        "ingested_at": "timestamp_ntz",
    },
    optional=("category", "discount_used", "ingested_at"),
    other_names=("transactions",),
)
PURCHASE_FEED = PURCHASES.needing(*PURCHASES.optional)
ENGAGEMENT = TableSpec("engagement", {"customer_id": "string", **SIGNAL_COLUMNS})
ENGAGEMENT_HISTORY = TableSpec(
    "engagement_history",
    {
        "reading_id": "bigint",
        "customer_id": "string",
        "as_of": "date",
        **SIGNAL_COLUMNS,
    },
)
CORE_INPUTS = (CUSTOMERS, PURCHASES, ENGAGEMENT)
MODEL_SCORES = TableSpec(
    "model_scores",
    {
        "customer_id": "string",
        "model": "string",
        "scored_on": "date",
        "probability": "double",
    },
)
CUSTOMER_UPDATES = TableSpec(
    "customer_updates",
    {
        "update_id": "bigint",
        "customer_id": "string",
        "changed_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **PROFILE_COLUMNS,
    },
)
EXPORT_LINES = TableSpec(
    "export_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "line_text": "string",
    },
)
SEGMENT_RULES = TableSpec(
    "segment_rules",
    {
        "rule_id": "bigint",
        "rule_set": "string",
        "priority": "int",
        "segment": "string",
        **dict.fromkeys(("r_min", "r_max", "f_min", "f_max", "m_min", "m_max"), "int"),
    },
)
SAVED_SLICERS = TableSpec(
    "saved_slicers",
    {
        "slicer_id": "bigint",
        **dict.fromkeys(
            ("segments", "regions", "channels", "risk_tiers"), "array<string>"
        ),
    },
)

RFM_SEGMENTS = TableSpec(
    "rfm_segments",
    {
        "customer_id": "string",
        **PURCHASE_METRIC_COLUMNS,
        "r_score": "int",
        "f_score": "int",
        "m_score": "int",
        "rfm_score": "string",
        "rfm_total": "int",
        "segment": "string",
    },
)
CHURN_PREDICTIONS = TableSpec(
    "churn_predictions",
    {
        "customer_id": "string",
        "segment": "string",
        **PURCHASE_METRIC_COLUMNS,
        "rfm_total": "int",
        "tenure_days": "int",
        "churned": "int",
        **RISK_COLUMNS,
    },
)
CUSTOMER_MART = TableSpec(
    "customer_mart",
    {
        "customer_id": "string",
        **PROFILE_COLUMNS,
        "tenure_days": "int",
        "tenure_months": "double",
        **PURCHASE_METRIC_COLUMNS,
        "rfm_total": "int",
        "segment": "string",
        "customer_value_tier": "string",
        **SIGNAL_COLUMNS,
        **RISK_COLUMNS,
        "churned": "int",
    },
)
