"""Tests for column expressions against NumPy, the csv module and hand-computed values."""

import csv
import io
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keepline import DEFAULTS
from keepline.functions import csv_text, rules
from keepline.functions.dates import days_before, month_ends, previous_quarter_end
from keepline.functions.literals import create_literal_df
from keepline.functions.numeric import clamp, round_half_even
from keepline.settings import STANDARD_SEGMENTS
from tests.helpers import SNAPSHOT_DATE


def evaluate_expression(spark, expression, rows, schema):
    return [
        value
        for (value,) in create_literal_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_rounding_matches_numpy_on_halfway_values(spark):
    values = np.arange(-2000, 20000) * 0.005
    assert (
        evaluate_expression(spark, round_half_even("x", 2), zip(values), "x double")
        == values.round(2).tolist()
    )


def test_clamp_preserves_nulls_and_in_range_values(spark):
    assert evaluate_expression(
        spark, clamp(F.col("x"), 1, 5), zip([None, 0.0, 3.25, 9.0]), "x double"
    ) == [None, 1, 3.25, 5]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Santiago"])
def test_days_are_rounded_down_in_any_time_zone(spark, set_conf, zone):
    set_conf("spark.sql.session.timeZone", zone)
    expected_days = {
        datetime(2025, 12, 30): 1,
        datetime(2025, 12, 30, 12): 0,
        datetime(2025, 12, 31, 12): -1,
        datetime(2025, 9, 7): 115,
        None: None,
    }
    assert evaluate_expression(
        spark, days_before(SNAPSHOT_DATE, "t"), zip(expected_days), "t timestamp_ntz"
    ) == list(expected_days.values())


def test_calendar_helpers():
    assert month_ends(date(2024, 3, 30), 3) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert month_ends(SNAPSHOT_DATE, 1) == [SNAPSHOT_DATE]
    assert previous_quarter_end(SNAPSHOT_DATE) == date(2025, 9, 30)
    assert previous_quarter_end(date(2025, 1, 1)) == date(2024, 12, 31)


def count_cells_by_segment(spark, segment_rules):
    schema = "r_score int, f_score int, m_score int"
    return Counter(
        evaluate_expression(
            spark, rules.segment_name(segment_rules), rules.SCORE_COMBINATIONS, schema
        )
    )


def test_standard_segments_partition_rfm_score_combinations(spark):
    assert count_cells_by_segment(spark, STANDARD_SEGMENTS) == {
        "Champions": 8,
        "Loyal Customers": 19,
        "New Customers": 20,
        "Promising": 4,
        "Needs Attention": 2,
        "At Risk": 18,
        "Hibernating": 8,
        "Lost": 12,
        "Others": 34,
    }
    assert "Cannot Lose Them" not in rules.reachable_segments(STANDARD_SEGMENTS)


def test_shadowed_rule_applies_when_given_higher_priority(spark):
    reordered_rules = sorted(
        STANDARD_SEGMENTS, key=lambda rule: rule.segment != "Cannot Lose Them"
    )
    cell_counts = count_cells_by_segment(spark, reordered_rules)
    assert (cell_counts["Cannot Lose Them"], cell_counts["At Risk"]) == (8, 10)


def test_risk_tiers_are_assigned_after_rounding(spark):
    tier_expr = rules.risk_tier(rules.published_probability("p"), DEFAULTS)
    tiers = evaluate_expression(
        spark,
        tier_expr,
        zip([0.3299, 0.32996, 0.33, 0.6599, 0.65996, 0.66, None]),
        "p double",
    )
    assert tiers == ["Low", "Medium", "Medium", "Medium", "High", "High", None]


def test_every_tier_and_segment_has_one_action(spark):
    combinations = product(
        ["High", "Medium", "Low", None],
        [rule.segment for rule in STANDARD_SEGMENTS] + ["Others"],
    )
    actions = evaluate_expression(
        spark,
        rules.recommended_action("tier", "segment"),
        combinations,
        "tier string, segment string",
    )
    assert Counter(actions) == {
        rules.WIN_BACK: 3,
        rules.RE_ENGAGE: 7,
        rules.NURTURE: 10,
        rules.UPSELL: 1,
        rules.NEWSLETTER: 9,
        None: 10,
    }


@pytest.mark.parametrize(
    "change", [{"churn_window_days": 0}, {"high_risk_from": 0.2}, {"test_share": 1.0}]
)
def test_invalid_settings_raise_value_error(change):
    with pytest.raises(ValueError):
        replace(DEFAULTS, **change)


def split(spark, lines):
    return evaluate_expression(
        spark, csv_text.split_fields(F.col("line")), zip(lines), "line string"
    )


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a,"\\ é\U0001f600', max_size=5), min_size=1, max_size=5),
        max_size=30,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert split(spark, buffer.getvalue().splitlines()) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    assert split(spark, ['a,"b', 'a,"b""', '"a"b,c']) == [None] * 3


def test_quote_inside_unquoted_field_is_literal(spark):
    lines = ['Frame 8" x 10",1', '1,The "Best" Books', '27",",", "a"']
    assert split(spark, lines) == [
        ['Frame 8" x 10"', "1"],
        ["1", 'The "Best" Books'],
        ['27"', ",", ' "a"'],
    ]


def test_very_long_lines_are_split_without_truncation(spark):
    fields = ['x"' * 100_000, *["y"] * 50_000]
    assert split(
        spark, [",".join('"' + field.replace('"', '""') + '"' for field in fields)]
    ) == [fields]
