"""Tests for customer mart output files, slicer filters, and sampled and approximate reports."""

import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from keepline import DEFAULTS, SegmentRule
from keepline.functions.literals import create_literal_df
from keepline.operators import reports
from keepline.operators.slicers import Slicers
from keepline.operators.spend import active_buyers
from keepline.plain_sql import build_query
from keepline.plans.dashboard import mart, pages, selections
from keepline.plans.retention.buying import approx_active_buyers
from keepline.sources.schemas import CUSTOMER_MART, SAVED_SLICERS
from tests.helpers import (
    SNAPSHOT_DATE,
    assert_matches_sql,
    read_csv_folder,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

MART_SCHEMA = (
    "segment string, region string, acquisition_channel string, risk_tier string, "
    "churn_probability double, monetary double, customer_value_tier string, churned int"
)


def test_mart_overwrites_existing_files_and_writes_sorted_summary(
    spark, awkward_shop, tmp_path
):
    (tmp_path / "customer_mart").mkdir()
    (tmp_path / "customer_mart" / "earlier.csv").write_text("customer_id\nstale\n")
    mart_df = mart.customer_mart(spark, awkward_shop, str(tmp_path))

    output_rows = read_csv_folder(tmp_path / "customer_mart")
    assert list(output_rows[0]) == CUSTOMER_MART.columns and len(output_rows[0]) == 23
    assert sorted(
        (row["customer_id"], row["region"]) for row in output_rows
    ) == collect_sorted_rows(mart_df.fillna(""), "customer_id", "region")
    summary_rows = read_csv_folder(tmp_path / "segment_summary")
    assert [row["segment"] for row in summary_rows] == sorted(
        {row["segment"] for row in output_rows}
    )
    assert sum(int(row["customers"]) for row in summary_rows) == len(output_rows)


def test_reports_ignore_mart_file_in_input_dir(spark, awkward_shop, tmp_path):
    input_dir = shutil.copytree(awkward_shop, tmp_path / "inputs")
    (input_dir / "customer_mart.csv").write_text(",".join(CUSTOMER_MART.columns) + "\n")
    assert_matches_sql(
        pages.report_risk_distribution(spark, str(input_dir)),
        awkward_shop,
        "report_risk_distribution",
    )


def test_change_feed_matches_diff_of_full_mart_snapshots(spark, awkward_shop):
    def build_mart_with_override(table: str, override_sql: str) -> dict[str, dict]:
        query = (
            f"WITH {table} AS ({override_sql}) FROM ({build_query('customer_mart')})"
        )
        return {
            row["customer_id"]: row for row in run_sql(awkward_shop, query).to_pylist()
        }

    old = build_mart_with_override(
        "purchases",
        f"FROM main.purchases WHERE CAST(ingested_at AS DATE) <= DATE '{SNAPSHOT_DATE}'",
    )
    new = build_mart_with_override(
        "customers",
        build_query("upsert_customers").replace(
            "FROM customers", "FROM main.customers"
        ),
    )
    expected = [(key, "delete", None) for key in old.keys() - new] + [
        (key, "insert", None) for key in new.keys() - old
    ]
    for key in (key for key in old.keys() & new if old[key] != new[key]):
        expected.append(
            (
                key,
                "update",
                ",".join(
                    name for name, value in old[key].items() if value != new[key][name]
                ),
            )
        )
    changes_df = mart.mart_change_feed(spark, awkward_shop)
    assert collect_sorted_rows(
        changes_df, "customer_id", "change_type", "changed_columns"
    ) == sorted(expected)


def test_high_risk_cards_override_risk_slicer(spark):
    customers = [
        ("Lost", "East", None, "High", 0.9, 100.0, "Gold", 1),
        ("Lost", "West", None, "High", 0.7, -30.0, "Bronze", 1),
        *[("Champions", "East", None, "Low", 0.1, 500.0, "Platinum", 0)] * 3,
    ]
    slicer_rows = [
        (1, None, None, None, ["Low"]),
        (2, None, ["East"], None, ["Medium"]),
        (3, None, None, [None], None),
    ]
    slicers = Slicers(create_literal_df(spark, slicer_rows, SAVED_SLICERS.ddl))
    assert collect_sorted_rows(
        slicers.kpi_cards(create_literal_df(spark, customers, MART_SCHEMA))
    ) == [
        (1, 3, 0.0, 2, 70.0, 0.5),
        (2, 0, None, 1, 100.0, 1.0),
        (3, 0, None, 0, 0.0, None),
    ]


def test_kpis_are_zero_or_null_for_empty_mart(spark):
    assert collect_sorted_rows(
        reports.compute_headline_kpis(create_literal_df(spark, [], MART_SCHEMA))
    ) == [(0, 0, None, None, 0, None, None)]


def test_crosstab_uses_custom_segment_rules(spark, awkward_shop):
    settings = replace(DEFAULTS, segment_rules=(SegmentRule("V.I.P", monetary=(5, 5)),))
    crosstab_df = pages.report_tier_by_segment(spark, awkward_shop, settings)
    assert crosstab_df.columns == [
        "customer_value_tier",
        "tier_no",
        "v_i_p",
        "others",
        "hibernating",
    ]
    assert sum(sum(row[2:]) for row in crosstab_df.collect()) == len(
        run_sql(awkward_shop, "FROM customers")
    )


def test_reports_include_all_customers_from_mart_built_with_different_rules(
    spark, awkward_shop, tmp_path
):
    settings = replace(
        DEFAULTS, segment_rules=(SegmentRule("Patrons", monetary=(5, 5)),)
    )
    customer_count = mart.customer_mart(
        spark, awkward_shop, str(tmp_path), settings
    ).count()
    mart_dir = write_inputs(tmp_path, (SAVED_SLICERS, [(1, None, None, None, None)]))
    assert (
        selections.slice_mart(spark, mart_dir, mart_dir=mart_dir).count()
        == customer_count
    )
    crosstab_df = pages.report_tier_by_segment(spark, mart_dir, mart_dir=mart_dir)
    assert sum(sum(row[2:]) for row in crosstab_df.collect()) == customer_count


def test_stratified_sample_preserves_segment_distributions(spark, medium_shop):
    population_pdf = run_sql(medium_shop, build_query("report_rfm_scatter")).to_pandas()
    sample_pdf = pages.scatter_sample(spark, medium_shop).toPandas()
    assert sample_pdf.customer_id.is_unique and len(
        sample_pdf.merge(population_pdf)
    ) == len(sample_pdf) < len(population_pdf)
    for segment, stratum in population_pdf.groupby("segment"):
        stratum_sample = sample_pdf[sample_pdf.segment == segment]
        assert (
            len(stratum_sample) == min(500, len(stratum))
            and (stratum_sample.weight == len(stratum) / len(stratum_sample)).all()
        )
        for column in ("customer_id", "recency_days", "frequency", "monetary"):
            values = np.sort(stratum[column].dropna())
            sample_values = np.sort(stratum_sample[column].dropna())
            cdf_diffs = values.searchsorted(values, "right") / len(
                values
            ) - sample_values.searchsorted(values, "right") / len(sample_values)
            assert np.abs(cdf_diffs).max() <= 0.12


def test_sample_depends_on_seed_but_not_row_order(spark):
    customers_df = spark.range(500).select(
        F.col("id").alias("customer_id"), F.lit("Lost").alias("segment")
    )
    sample = collect_sorted_rows(reports.sample_per_segment(customers_df, 20, seed=1))
    assert sample == collect_sorted_rows(
        reports.sample_per_segment(customers_df.repartition(3), 20, seed=1)
    )
    assert sample != collect_sorted_rows(
        reports.sample_per_segment(customers_df, 20, seed=2)
    )


@pytest.mark.parametrize("shop", ["medium_shop", "awkward_shop"])
def test_active_buyer_estimates_are_close_to_exact_counts(spark, request, shop):
    input_dir = request.getfixturevalue(shop)
    buyers_by_region_month = {}
    dated_purchases_sql = "FROM purchases JOIN customers USING (customer_id) WHERE transaction_date IS NOT NULL"
    for row in run_sql(
        input_dir,
        f"SELECT region, customer_id, transaction_date AS day {dated_purchases_sql}",
    ).to_pylist():
        buyers_by_region_month.setdefault(
            (row["region"], row["day"].year * 12 + row["day"].month), []
        ).append(row["customer_id"])

    estimates = approx_active_buyers(spark, input_dir).collect()
    assert len(estimates) == len(buyers_by_region_month)
    for row in estimates:
        month = row.purchase_month.year * 12 + row.purchase_month.month
        assert row.purchases == len(buyers_by_region_month[row.region, month])
        for estimate, window_months in (
            (row.active_buyers, 1),
            (row.active_buyers_3m, 3),
        ):
            exact_count = len(
                {
                    buyer
                    for lag in range(window_months)
                    for buyer in buyers_by_region_month.get(
                        (row.region, month - lag), []
                    )
                }
            )
            assert abs(estimate - exact_count) <= max(3, 0.05 * exact_count)


def test_active_buyer_estimates_ignore_duplicates_and_row_order(spark):
    ids_df = spark.range(30_000).select(F.col("id").alias("customer_id"))
    customers_df = ids_df.withColumn("region", F.lit("East"))
    purchases_df = ids_df.withColumn("transaction_date", F.lit(SNAPSHOT_DATE))
    variants = [
        purchases_df,
        purchases_df.coalesce(1),
        purchases_df.union(purchases_df).orderBy(F.desc("customer_id")).coalesce(1),
    ]
    (estimate,) = {
        active_buyers(customers_df, variant_df).first().active_buyers
        for variant_df in variants
    }
    assert estimate == pytest.approx(30_000, rel=0.03)
