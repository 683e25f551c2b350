"""Apply segmentation rule sets stored in a table.

A rule depends only on the three RFM scores, which have 125 combinations (cells). Rules are
evaluated per cell, so buyers need a single lookup on ``rfm_score`` regardless of the rule count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.functions.conditions import all_of
from keepline.functions.literals import nested_literal
from keepline.functions.numeric import coalesce_zero
from keepline.functions.rules import SCORE_COMBINATIONS
from keepline.operators.lookup import Lookup
from keepline.settings import UNMATCHED_SEGMENT

AXES = ("r", "f", "m")


def _match_rules_to_cells(rules: DataFrame) -> DataFrame:
    """Return one row per rule and cell, with ``matches`` flagging whether the rule covers the cell."""
    cells = [dict(zip(AXES, scores)) for scores in SCORE_COMBINATIONS]
    exploded = rules.select(
        "*", F.inline(nested_literal(cells, "array<struct<r:int, f:int, m:int>>"))
    )
    range_conditions = (
        F.col(axis).between(
            F.coalesce(f"{axis}_min", axis), F.coalesce(f"{axis}_max", axis)
        )
        for axis in AXES
    )
    return exploded.withColumns(
        {"rfm_score": F.concat_ws("", *AXES), "matches": all_of(range_conditions)}
    )


def _first_matching_rules(rule_cells: DataFrame) -> DataFrame:
    """Return the matching rule with the lowest priority and id, if any, per rule set and cell."""
    first_match = F.min(
        F.when(F.col("matches"), F.struct("priority", "rule_id", "segment"))
    )
    return rule_cells.groupBy("rule_set", "rfm_score").agg(
        first_match["rule_id"].alias("rule_id"),
        F.coalesce(first_match["segment"], F.lit(UNMATCHED_SEGMENT)).alias("segment"),
    )


def apply_rule_sets(buyers: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each buyer's segment for each rule set, along with the rule that assigned it."""
    segment_lookup = Lookup(
        _first_matching_rules(_match_rules_to_cells(rules)), ["rfm_score"]
    )
    segmented = segment_lookup.join(buyers.select("customer_id", "rfm_score"))
    return segmented.select(
        "rule_set", "customer_id", "rfm_score", "rule_id", "segment"
    )


def rule_coverage(buyers: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the cells and buyers that each rule matches, and those for which it is the first match."""
    rule_cells = _match_rules_to_cells(rules)
    first_matches = _first_matching_rules(rule_cells).select(
        "rule_id", "rfm_score", F.lit(True).alias("wins")
    )
    buyer_counts = buyers.groupBy("rfm_score").agg(F.count("*").alias("buyers"))

    def count_buyers_if(flag_column: str) -> Column:
        return coalesce_zero(F.sum(F.when(F.col(flag_column), F.col("buyers"))))

    return (
        rule_cells.join(buyer_counts, "rfm_score", "left")
        .join(first_matches, ["rule_id", "rfm_score"], "left")
        .groupBy("rule_id", "rule_set", "segment")
        .agg(
            F.count_if("matches").cast("int").alias("cells_matched"),
            F.count_if("wins").cast("int").alias("cells_won"),
            count_buyers_if("matches").alias("buyers_matched"),
            count_buyers_if("wins").alias("buyers_won"),
            (F.count_if("wins") == 0).alias("unreachable"),
        )
    )
