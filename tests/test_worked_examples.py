"""Report tests against a four-customer dataset with hand-calculated expected values.

As of the snapshot date, 2025-12-31:

| customer | signed up | purchase dates (amount)                   | spend | segment     | tier     | risk   |
|----------|-----------|-------------------------------------------|-------|-------------|----------|--------|
| ann      | 06-10     | every 30 days from 06-15 to 10-13 (20)    | 100   | Champions   | Platinum | High   |
| bob      | 06-20     | 06-25 (5), 10-05 (7)                      | 12    | Loyal       | Gold     | High   |
| cat      | 07-01     | 07-02 (3)                                 | 3     | Hibernating | Silver   | Low    |
| dan      | 12-01     | never                                     | 0     | Hibernating | Bronze   | -      |
"""

import math
from datetime import date, datetime, timedelta

import pytest

from keepline.catalog import JOBS
from keepline.sources import schemas
from tests.helpers import make_purchase, collect_sorted_rows, write_inputs


def day(month_day: str) -> date:
    return date.fromisoformat(f"2025-{month_day}")


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    signups = {
        "ann": ("06-10", "East"),
        "bob": ("06-20", "West"),
        "cat": ("07-01", "East"),
        "dan": ("12-01", "East"),
    }
    purchases = [
        make_purchase(f"a{i}", "ann", day("06-15") + timedelta(days=30 * i), "20")
        for i in range(5)
    ]
    purchases += [
        make_purchase("b1", "bob", day("06-25"), "5"),
        make_purchase("b2", "bob", day("10-05"), "7"),
    ]
    purchases += [make_purchase("c1", "cat", day("07-02"), "3", arrived=day("10-01"))]
    scores = {
        "07-10": {"ann": 0.15, "bob": 0.15, "cat": 0.95},
        "12-22": {"ann": 0.75, "bob": 0.95, "cat": 0.15},
    }
    customers = [
        (name, day(dt), 30, "Other", region, "Referral")
        for name, (dt, region) in signups.items()
    ]
    obs_dates = ["09-30", "09-30", "08-31", "10-31"]
    inputs = write_inputs(
        tmp_path_factory.mktemp("four_customers"),
        (schemas.CUSTOMERS, customers),
        (schemas.PURCHASES, purchases),
        (
            schemas.ENGAGEMENT,
            [
                ("ann", 0, 9, 0.5, 4.0),
                ("bob", -1, None, 0.5, 4.0),
                ("gone", 0, 0, 0.0, 1.0),
            ],
        ),
        (
            schemas.ENGAGEMENT_HISTORY,
            [
                (i, "ann", day(dt), 0, i, None, 4.0)
                for i, dt in enumerate(obs_dates, start=1)
            ],
        ),
        (
            schemas.MODEL_SCORES,
            [
                (name, "boosted_trees", day(dt), score)
                for dt, batch in scores.items()
                for name, score in batch.items()
            ],
        ),
        (
            schemas.SAVED_SLICERS,
            [
                (1, None, None, None, None),
                (2, None, ["East", "East"], None, None),
                (3, None, None, None, ["Low"]),
            ],
        ),
        (
            schemas.CUSTOMER_UPDATES,
            [
                (1, "dan", datetime(2026, 1, 2), True, None, None, None, None, None),
                (
                    2,
                    "eve",
                    datetime(2026, 1, 2),
                    False,
                    day("12-30"),
                    30,
                    "Other",
                    "East",
                    "Referral",
                ),
                (
                    3,
                    "bob",
                    datetime(2026, 1, 3),
                    False,
                    day("06-20"),
                    None,
                    "Other",
                    "west",
                    "Referral",
                ),
            ],
        ),
    )
    return lambda job, **options: JOBS[job](spark, inputs, **options)


def test_churn_trend_counts_churn_and_reactivation_regardless_of_lookback(run):
    trend = collect_sorted_rows(run("churn_rate_trend", months=65).drop("churn_rate"))
    assert trend[-5:] == [
        (day("08-31"), 3, 0, 0, 0),
        (day("09-30"), 3, 1, 1, 0),
        (day("10-31"), 3, 1, 1, 1),
        (day("11-30"), 3, 1, 0, 0),
        (day("12-31"), 4, 1, 0, 0),
    ]
    extended_trend = collect_sorted_rows(run("churn_rate_trend", months=72))
    assert (
        len(extended_trend) == 72 and [row[:5] for row in extended_trend[-65:]] == trend
    )


def test_cohort_retention_and_revenue_for_june_signups(run):
    june_cohort_df = run("cohort_retention").filter("cohort_month = '2025-06-01'")
    assert collect_sorted_rows(
        june_cohort_df, "month_no", "retention", "revenue", "value_per_customer"
    ) == [
        (0, 1.0, 25.0, 12.5),
        (1, 0.5, 20.0, 22.5),
        (2, 0.5, 20.0, 32.5),
        (3, 0.5, 20.0, 42.5),
        (4, 1.0, 27.0, 56.0),
        (5, 0.0, 0.0, 56.0),
        (6, 0.0, 0.0, 56.0),
    ]


def test_score_drift_when_one_third_of_customers_move_to_empty_bin(run):
    expected_psi = math.log(2) / 3 + (1 / 3 - 0.0001) * math.log(1 / 3 / 0.0001)
    baseline, latest = collect_sorted_rows(
        run("score_drift"), "scored_on", "customers", "psi", "ks"
    )
    assert baseline[1:] == (3, 0, 0) and latest[1:] == pytest.approx(
        (3, expected_psi, 1 / 3)
    )


def test_backtest_includes_only_runs_with_complete_outcome_window(run):
    assert collect_sorted_rows(
        run("score_backtest"),
        "scored_on",
        "risk_tier",
        "customers",
        "lapsed",
        "later_spend",
    ) == [
        (day("07-10"), "High", 1, 1, 0.0),
        (day("07-10"), "Low", 2, 0, 67.0),
    ]


def test_kpi_cube_region_subtotals_and_grand_total(run):
    cube_df = run("kpi_cube").filter("rolled_up IN (11, 15)")
    metric_cols = [
        "customers",
        "churned_customers",
        "high_risk_customers",
        "revenue",
        "revenue_at_risk",
    ]
    assert collect_sorted_rows(cube_df, "region", *metric_cols) == [
        ("East", 3, 1, 1, 103.0, 100.0),
        ("West", 1, 0, 1, 12.0, 12.0),
        (None, 4, 1, 2, 115.0, 112.0),
    ]


def test_quality_report_flags_only_injected_errors(run):
    assert collect_sorted_rows(
        run("input_quality_report").filter("failing_rows > 0")
    ) == [
        ("customers", "no_engagement", 2, 4),
        ("customers", "no_purchase", 1, 4),
        ("engagement", "null_signal", 1, 3),
        ("engagement", "out_of_range", 1, 3),
        ("engagement", "unknown_customer", 1, 3),
    ]


def test_repurchase_curve_accounts_for_censored_intervals(run):
    assert collect_sorted_rows(run("repurchase_curve")) == [
        (False, 30, 5, 3, pytest.approx(3 / 5)),
        (True, 30, 3, 1, pytest.approx(1 / 3)),
        (True, 102, 2, 1, pytest.approx(2 / 3)),
    ]


def test_overdue_buyers_requires_min_purchase_days(run):
    assert collect_sorted_rows(run("overdue_buyers")) == [
        ("ann", 5, 30.0, 30, 79, date(2026, 1, 12))
    ]
    assert run("overdue_buyers", min_purchase_days=6).isEmpty()


def test_risk_tier_chart_filters_by_region_slicer(run):
    bars_df = run("report_sliced_charts").filter(
        "slicer_id = 2 AND chart = 'risk_tier'"
    )
    assert collect_sorted_rows(bars_df, "bar", "customers", "share") == [
        ("High", 1, 1 / 3),
        ("Low", 1, 1 / 3),
        (None, 1, 1 / 3),
    ]


def test_worklist_is_ranked_per_slicer(run):
    assert collect_sorted_rows(
        run("report_sliced_worklist"), "slicer_id", "position", "customer_id"
    ) == [
        (1, 1, "bob"),
        (1, 2, "ann"),
        (2, 1, "ann"),
    ]


def test_value_tiers_are_not_recomputed_per_slicer(run):
    crosstab_df = run("report_sliced_tier_by_segment").filter("slicer_id > 1")
    assert collect_sorted_rows(
        crosstab_df,
        "slicer_id",
        "tier_no",
        "customer_value_tier",
        "champions",
        "hibernating",
        "lost",
    ) == [
        (2, 1, "Bronze", 0, 1, 0),
        (2, 2, "Silver", 0, 1, 0),
        (2, 4, "Platinum", 1, 0, 0),
        (3, 2, "Silver", 0, 1, 0),
    ]


def test_sliced_scatter_includes_customers_without_purchases(run):
    assert collect_sorted_rows(
        run("report_sliced_scatter").filter("slicer_id > 1")
    ) == [
        (2, "ann", 79, 5, 100.0, "Champions"),
        (2, "cat", 182, 1, 3.0, "Hibernating"),
        (2, "dan", 30, 0, 0.0, "Hibernating"),
        (3, "cat", 182, 1, 3.0, "Hibernating"),
    ]


def test_leading_indicators_exclude_late_arriving_purchases_and_post_cutoff_engagement(
    run,
):
    september_df = run("leading_indicator_history").filter("cutoff_date = '2025-09-30'")
    metric_cols = [
        "recency_days",
        "frequency",
        "frequency_trend",
        "spend_trend",
        "app_logins_last_30d",
        "lapsed",
    ]
    assert collect_sorted_rows(september_df, "customer_id", *metric_cols) == [
        ("ann", 17, 4, 2, 40.0, 2, 0),
        ("bob", 97, 1, -1, -5.0, None, 0),
        ("cat", 91, 0, 0, 0.0, None, 1),
    ]


def test_change_feed_captures_inserts_updates_and_deletes(spark, run, tmp_path):
    changes_df = run("mart_change_feed", output_dir=str(tmp_path))
    assert collect_sorted_rows(
        changes_df,
        "customer_id",
        "change_type",
        "changed_columns",
        "old_segment",
        "new_segment",
    ) == [
        ("bob", "update", "age,region", "Loyal Customers", "Loyal Customers"),
        ("dan", "delete", None, "Hibernating", None),
        ("eve", "insert", None, None, "Hibernating"),
    ]
    written_df = spark.read.parquet(str(tmp_path / "mart_changes"))
    assert set(schemas.CUSTOMER_MART.columns) < set(written_df.columns)
    assert collect_sorted_rows(written_df, "customer_id", "region", "monetary") == [
        ("bob", "west", 12),
        ("dan", None, None),
        ("eve", "East", 0),
    ]
