"""Data quality checks that count input rows that would silently distort scores or labels."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.functions.conditions import all_of
from keepline.functions.numeric import coalesce_zero
from keepline.operators.customers import count_out_of_range_signals
from keepline.session import compute_num_partitions
from keepline.sources.schemas import SIGNAL_COLUMNS

AGE_RANGE = (18, 75)


def _flag_violations(
    df: DataFrame, row_count_column: str, **conditions: Column
) -> DataFrame:
    flags = (
        condition.cast("bigint").alias(name) for name, condition in conditions.items()
    )
    return df.select(
        "customer_id", F.lit(1).cast("bigint").alias(row_count_column), *flags
    )


def _count_purchase_violations(
    purchases: DataFrame, customers: DataFrame, as_of: date, num_partitions: int
) -> DataFrame:
    """Count violations per buyer, pre-aggregating by day before joining the sign-up date."""
    transaction_date = F.col("transaction_date")
    amount = F.col("amount")
    row_checks = {
        "null_transaction_id": F.col("transaction_id").isNull(),
        "null_amount": amount.isNull(),
        "negative_amount": amount < 0,
    }
    daily_checks = {
        "null_customer_id": F.col("customer_id").isNull(),
        "null_transaction_date": transaction_date.isNull(),
        "future_date": transaction_date > as_of,
        "before_signup": transaction_date < F.col("signup_date"),
    }
    return (
        purchases.select(
            "customer_id",
            transaction_date,
            *(check.alias(name) for name, check in row_checks.items()),
        )
        .repartition(num_partitions, "customer_id", transaction_date)
        .groupBy("customer_id", transaction_date)
        .agg(
            F.count("*").alias("purchases"),
            *(F.count_if(name).alias(name) for name in row_checks),
        )
        .repartition(num_partitions, "customer_id")
        .join(
            customers.select("customer_id", "signup_date").hint("merge"),
            "customer_id",
            "left",
        )
        .groupBy("customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("purchases", *row_checks)),
            *(
                F.sum(F.when(check, F.col("purchases"))).alias(name)
                for name, check in daily_checks.items()
            ),
        )
    )


def _count_violations_per_account(
    customers: DataFrame, purchases: DataFrame, engagement: DataFrame, as_of: date
) -> DataFrame:
    """Return per-table row and violation counts for each customer ID found in any input.

    Transaction IDs and (customer, date) pairs are nearly unique, so map-side aggregation on them
    saves little. Rows are therefore repartitioned first, with a partition count based on input size.
    """
    num_partitions = compute_num_partitions(
        purchases.sparkSession,
        sum(df.count() for df in (customers, purchases, engagement)),
    )
    transaction_ids = (
        purchases.select("transaction_id")
        .dropna()
        .repartition(num_partitions, "transaction_id")
    )
    duplicate_count = F.count("transaction_id") - F.count_distinct("transaction_id")
    violation_dfs = [
        _flag_violations(
            customers,
            "customers",
            null_signup_date=F.col("signup_date").isNull(),
            future_signup=F.col("signup_date") > as_of,
            age_out_of_range=~F.col("age").between(*AGE_RANGE),
        ),
        _count_purchase_violations(purchases, customers, as_of, num_partitions),
        transaction_ids.agg(duplicate_count.alias("repeated_transaction_id")),
        _flag_violations(
            engagement,
            "engagement",
            null_signal=~all_of(F.col(name).isNotNull() for name in SIGNAL_COLUMNS),
            out_of_range=count_out_of_range_signals() > 0,
        ),
    ]
    violations = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violation_dfs,
    )
    count_exprs = (
        F.sum(name).alias(name) for name in violations.columns if name != "customer_id"
    )
    return (
        violations.repartition(num_partitions, "customer_id")
        .groupBy("customer_id")
        .agg(*count_exprs)
    )


def build_quality_report(
    customers: DataFrame, purchases: DataFrame, engagement: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per table and check, with the failing and total row counts."""

    def count_unmatched(source_table: str, reference_table: str) -> Column:
        return F.when(
            F.col("customer_id").isNotNull() & F.col(reference_table).isNull(),
            F.col(source_table),
        )

    def columns_by_name(*names: str) -> dict[str, Column]:
        return {name: F.col(name) for name in names}

    checks = {
        "customers": {
            **columns_by_name("null_signup_date", "future_signup", "age_out_of_range"),
            "no_purchase": count_unmatched("customers", reference_table="purchases"),
            "no_engagement": count_unmatched("customers", reference_table="engagement"),
        },
        "purchases": {
            **columns_by_name(
                "null_transaction_id",
                "null_customer_id",
                "null_transaction_date",
                "null_amount",
            ),
            **columns_by_name(
                "negative_amount",
                "future_date",
                "before_signup",
                "repeated_transaction_id",
            ),
            "unknown_customer": count_unmatched(
                "purchases", reference_table="customers"
            ),
        },
        "engagement": {
            **columns_by_name("null_signal", "out_of_range"),
            "unknown_customer": count_unmatched(
                "engagement", reference_table="customers"
            ),
        },
    }
    result_structs = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(check_name).alias("check_name"),
            coalesce_zero(F.sum(violation_count)).alias("failing_rows"),
            coalesce_zero(F.sum(table_name)).alias("total_rows"),
        )
        for table_name, table_checks in checks.items()
        for check_name, violation_count in table_checks.items()
    )
    account_counts = _count_violations_per_account(
        customers, purchases, engagement, as_of
    )
    return account_counts.agg(F.array(*result_structs).alias("lines")).select(
        F.inline("lines")
    )
