"""Customer segmentation and churn-risk analytics on Apache Spark."""

from keepline.settings import (
    DEFAULTS,
    BoostingSettings,
    CsvLayout,
    SegmentRule,
    Settings,
    TreeSettings,
)

__all__ = [
    "DEFAULTS",
    "BoostingSettings",
    "CsvLayout",
    "SegmentRule",
    "Settings",
    "TreeSettings",
]
