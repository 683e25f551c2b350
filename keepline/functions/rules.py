"""Business rules for segment names, the churn label, risk tiers and recommended actions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from keepline.functions.conditions import first_match
from keepline.functions.literals import nested_literal
from keepline.functions.numeric import PROBABILITY_PLACES, as_column, round_half_even
from keepline.settings import SCORE_LEVELS, UNMATCHED_SEGMENT, SegmentRule, Settings

SCORE_COLUMNS = ("r_score", "f_score", "m_score")
SCORE_COMBINATIONS = tuple(
    product(range(1, SCORE_LEVELS + 1), repeat=len(SCORE_COLUMNS))
)

HIGH, MEDIUM, LOW = "High", "Medium", "Low"
DECISION_THRESHOLD = 0.5

# Labels for the five retention actions, and the segments eligible for win-back and upsell.
WIN_BACK = "Priority win-back: personal outreach + loyalty offer"
RE_ENGAGE = "Send targeted discount / re-engagement email"
NURTURE = "Monitor + include in nurture campaign"
UPSELL = "Upsell / referral program invite"
NEWSLETTER = "Standard engagement / newsletter"
WIN_BACK_SEGMENTS = ("Champions", "Loyal Customers", "Cannot Lose Them")
UPSELL_SEGMENTS = ("Champions",)


def _match_segment(scores: tuple[int, ...], rules: Sequence[SegmentRule]) -> str:
    return next(
        (rule.segment for rule in rules if rule.covers(*scores)), UNMATCHED_SEGMENT
    )


def segment_name(rules: Sequence[SegmentRule]) -> Column:
    """Return the segment of the first rule that matches a row's RFM scores.

    Segments are precomputed for every score combination, so each row needs only one array lookup.
    """
    segment_lookup = nested_literal(
        [_match_segment(scores, rules) for scores in SCORE_COMBINATIONS],
        "array<string>",
    )
    return segment_lookup[
        F.expr(
            f"((r_score - 1) * {SCORE_LEVELS} + f_score - 1) * {SCORE_LEVELS} + m_score - 1"
        )
    ]


def reachable_segments(rules: Sequence[SegmentRule]) -> list[str]:
    """Return the segments assigned to at least one score combination, in rule order."""
    reachable = {_match_segment(scores, rules) for scores in SCORE_COMBINATIONS}
    return [
        name
        for name in dict.fromkeys(
            [*(rule.segment for rule in rules), UNMATCHED_SEGMENT]
        )
        if name in reachable
    ]


def has_churned(window_days: int | Column) -> Column:
    """Check whether both the last purchase and the sign-up are more than ``window_days`` old.

    The tenure check avoids labelling new accounts as churned. A missing date evaluates to false.
    """
    is_lapsed = (F.col("recency_days") > window_days) & (
        F.col("tenure_days") > window_days
    )
    return F.coalesce(is_lapsed, F.lit(False))


def predicts_churn(probability: Column | str) -> Column:
    """Return the binary churn prediction, which is independent of the risk tier thresholds."""
    return as_column(probability) > DECISION_THRESHOLD


def published_probability(probability: Column | str) -> Column:
    """Round a probability for reporting. Risk tiers are derived from this value, so the two always agree."""
    return round_half_even(probability, PROBABILITY_PLACES)


def risk_tier(probability: Column | str, settings: Settings) -> Column:
    """Map a published probability to High, Medium or Low, preserving nulls."""
    probability = as_column(probability)
    return (
        F.when(probability >= settings.high_risk_from, HIGH)
        .when(probability >= settings.medium_risk_from, MEDIUM)
        .when(probability.isNotNull(), LOW)
    )


def recommended_action(tier: Column | str, segment: Column | str) -> Column:
    """Return the retention action for a customer's risk tier and segment, or null if the tier is null."""
    tier, segment = as_column(tier), as_column(segment)
    actions_by_tier = {
        HIGH: F.when(segment.isin(*WIN_BACK_SEGMENTS), WIN_BACK).otherwise(RE_ENGAGE),
        MEDIUM: NURTURE,
        LOW: F.when(segment.isin(*UPSELL_SEGMENTS), UPSELL).otherwise(NEWSLETTER),
    }
    return first_match(
        (tier == name, action) for name, action in actions_by_tier.items()
    )
