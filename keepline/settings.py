"""Business and model parameters shared by all jobs."""

from dataclasses import dataclass
from datetime import date

SCORE_LEVELS = 5
ANY_SCORE = (1, SCORE_LEVELS)


@dataclass(frozen=True)
class SegmentRule:
    """Assigns a segment to buyers whose RFM scores fall within the given inclusive bounds."""

    segment: str
    recency: tuple[int, int] = ANY_SCORE
    frequency: tuple[int, int] = ANY_SCORE
    monetary: tuple[int, int] = ANY_SCORE

    def covers(self, *scores: int) -> bool:
        """Return whether the rule matches the given recency, frequency and monetary scores."""
        bounds = self.recency, self.frequency, self.monetary
        return all(
            low <= score <= high
            for score, (low, high) in zip(scores, bounds, strict=True)
        )


# Standard RFM segments and their score bounds; the first matching rule applies. "At Risk" shadows
# "Cannot Lose Them", so the latter is only assigned if a custom rule list gives it higher priority.
STANDARD_SEGMENTS = (
    SegmentRule("Champions", recency=(4, 5), frequency=(4, 5), monetary=(4, 5)),
    SegmentRule("Loyal Customers", recency=(3, 5), frequency=(3, 5), monetary=(3, 5)),
    SegmentRule("New Customers", recency=(4, 5), frequency=(1, 2)),
    SegmentRule("Promising", recency=(3, 5), frequency=(1, 2), monetary=(1, 2)),
    SegmentRule("Needs Attention", recency=(3, 3), frequency=(3, 3)),
    SegmentRule("At Risk", recency=(1, 2), frequency=(3, 5), monetary=(3, 5)),
    SegmentRule("Cannot Lose Them", recency=(1, 2), frequency=(4, 5), monetary=(4, 5)),
    SegmentRule("Hibernating", recency=(1, 2), frequency=(1, 2), monetary=(1, 2)),
    SegmentRule("Lost", recency=(1, 1)),
)
UNMATCHED_SEGMENT = "Others"
NON_BUYER_SEGMENT = "Hibernating"

DECISION_TREE = "decision_tree"
BOOSTED_TREES = "boosted_trees"


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for the interpretable baseline decision tree."""

    max_depth: int = 6
    min_leaf: int = 20


@dataclass(frozen=True)
class BoostingSettings:
    """Ensemble size, learning rate and subsampling rates for the gradient-boosted trees."""

    trees: int = 200
    max_depth: int = 4
    learning_rate: float = 0.08
    row_share: float = 0.9
    input_share: float = 0.9


@dataclass(frozen=True)
class CsvLayout:
    """CSV parsing options that cannot be inferred from a shop's files.

    ``date_layouts`` pairs a column with a Spark datetime pattern, such as ``MM/dd/yyyy``. Tables in
    ``single_line_tables`` have no multiline values, so large files can be split without materializing them.
    """

    date_layouts: tuple[tuple[str, str], ...] = ()
    single_line_tables: tuple[str, ...] = ()


@dataclass(frozen=True)
class Settings:
    """Parameters for a run. Use ``dataclasses.replace`` on ``DEFAULTS`` to override individual values."""

    snapshot_date: date = date(2025, 12, 31)
    churn_window_days: int = 90
    segment_rules: tuple[SegmentRule, ...] = STANDARD_SEGMENTS
    medium_risk_from: float = 0.33
    high_risk_from: float = 0.66
    serving_model: str = BOOSTED_TREES
    test_share: float = 0.25
    seed: int = 42
    tree: TreeSettings = TreeSettings()
    boosting: BoostingSettings = BoostingSettings()
    csv: CsvLayout = CsvLayout()

    def __post_init__(self) -> None:
        if self.churn_window_days < 1:
            raise ValueError("churn_window_days must be at least 1")
        if not 0 <= self.medium_risk_from <= self.high_risk_from <= 1:
            raise ValueError("risk thresholds must satisfy 0 <= medium <= high <= 1")
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie strictly between 0 and 1")


DEFAULTS = Settings()
