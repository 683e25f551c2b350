"""Month-end customer snapshots: results are independent of partitioning, and partition sizes stay bounded."""

import re
from datetime import date, timedelta

import pytest

from keepline.plans.training.preparation import leading_indicator_history
from keepline.session import TASK_ROWS_SETTING
from keepline.sources.schemas import CUSTOMERS, ENGAGEMENT_HISTORY, PURCHASES
from tests.helpers import (
    assert_matches_sql,
    get_physical_plan,
    make_purchase,
    collect_sorted_rows,
    write_inputs,
)

START_DATE = date(2025, 1, 1)
PARTIAL_AGGREGATION_PATTERN = re.compile(r"Exchange .*\n.*functions=\[partial_")


def customer(customer_id: str | None, signup: date | None = START_DATE) -> tuple:
    return customer_id, signup, 30, "Other", "East", "Referral"


def write_history_inputs(
    folder, customers: list[tuple], purchases: list[tuple], readings: list[tuple]
) -> str:
    readings_with_ids = [
        (reading_id, *reading) for reading_id, reading in enumerate(readings)
    ]
    return write_inputs(
        folder,
        (CUSTOMERS, customers),
        (PURCHASES, purchases),
        (ENGAGEMENT_HISTORY, readings_with_ids),
    )


def make_activity_rows(
    customer_id: str | None, count: int
) -> tuple[list[tuple], list[tuple]]:
    """Return `count` purchases and `count` engagement readings spread over the first nine months."""
    days = [START_DATE + timedelta(days=i * 37 % 270) for i in range(count)]
    purchases = [
        make_purchase(f"{customer_id} {day}", customer_id, day, str(day.day))
        for day in days
    ]
    return purchases, [
        (customer_id, day, day.day, day.month, 0.5, None) for day in days
    ]


@pytest.mark.parametrize("accounts", [40, 100])
def test_shuffle_partition_count_scales_with_row_count(
    spark, tmp_path, set_conf, without_broadcasts, accounts
):
    set_conf(TASK_ROWS_SETTING, "100")
    ids = [str(i) for i in range(accounts)]
    purchases, readings = (
        sum(rows, [])
        for rows in zip(*(make_activity_rows(customer_id, 3) for customer_id in ids))
    )
    inputs = write_history_inputs(tmp_path, [*map(customer, ids)], purchases, readings)

    history_df = leading_indicator_history(spark, inputs)
    plan = get_physical_plan(history_df)
    num_partitions = accounts * (3 + 3 + 9) // 100
    assert (
        re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)
        == [str(num_partitions)] * 3
    )
    assert not PARTIAL_AGGREGATION_PATTERN.search(plan)
    assert_matches_sql(history_df, inputs, "leading_indicator_history")


def test_hot_key_is_pre_aggregated_before_shuffle(
    spark, tmp_path, set_conf, without_broadcasts
):
    set_conf(TASK_ROWS_SETTING, "100")
    counts = {"guest": 200, "closed": 200, None: 200, "": 2, "few": 3, "undated": 1}
    purchases, readings = (
        sum(rows, [])
        for rows in zip(*(make_activity_rows(*account) for account in counts.items()))
    )
    for customer_id in ("guest", "few"):
        purchases += [make_purchase(None, customer_id, START_DATE, "-3")] * 2 + [
            make_purchase("no amount", customer_id, START_DATE, None)
        ]
        purchases += [
            make_purchase("no day", customer_id, None),
            make_purchase("late", customer_id, START_DATE, arrived=date(2025, 5, 1)),
        ]
        readings += [
            (customer_id, None, 1, 1, 1.0, 1.0),
            (customer_id, START_DATE, None, None, None, None),
        ]
    customers = [
        *map(customer, ("guest", "", "few", "silent")),
        customer("undated", None),
    ]
    inputs = write_history_inputs(tmp_path, customers, purchases, readings)

    history_df = leading_indicator_history(spark, inputs)
    plan = get_physical_plan(history_df)
    assert (
        len(PARTIAL_AGGREGATION_PATTERN.findall(plan))
        == plan.count("ENSURE_REQUIREMENTS")
        == 2
    )
    assert (
        len(re.findall(r"- Filter .*NOT \(?customer_id#\d+ IN \([^)]*guest", plan)) == 2
    )
    assert_matches_sql(history_df, inputs, "leading_indicator_history")


def test_preserves_rows_with_duplicate_or_null_customer_ids(spark, tmp_path, set_conf):
    set_conf(TASK_ROWS_SETTING, "100")
    purchases = [
        make_purchase("1", customer_id, START_DATE)
        for customer_id in ["guest", None] * 80 + ["few"]
    ]
    customers = [*map(customer, ("guest", "few", None))] * 2
    inputs = write_history_inputs(
        tmp_path,
        customers,
        purchases,
        [(None, START_DATE, 1, 1, 1.0, 1.0), ("few", START_DATE, 1, 1, 1.0, 1.0)],
    )
    rows = collect_sorted_rows(
        leading_indicator_history(spark, inputs, months=1),
        "customer_id",
        "frequency",
        "signals_as_of",
    )
    assert (
        rows
        == [("few", 1, START_DATE)] * 2
        + [("guest", 80, None)] * 2
        + [(None, 0, None)] * 2
    )


@pytest.mark.parametrize("customers", [[], [customer("silent")]])
def test_handles_empty_purchases_and_engagement_history(spark, tmp_path, customers):
    inputs = write_history_inputs(tmp_path, customers, [], [])
    assert_matches_sql(
        leading_indicator_history(spark, inputs), inputs, "leading_indicator_history"
    )
