"""Writers for job outputs. Each has its own path in the output folder and overwrites the previous version."""

import json
import logging
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keepline.models.selection import Selection
from keepline.operators import reports
from keepline.operators.evaluation import METRICS, build_confusion_matrix
from keepline.operators.segment_profiles import segment_counts
from keepline.session import run_concurrently
from keepline.sources.csv_files import write_csv
from keepline.sources.files import Location
from keepline.sources.schemas import CHURN_PREDICTIONS, CUSTOMER_MART, RFM_SEGMENTS
from keepline.sources.scratch import materialize

log = logging.getLogger(__name__)

METRICS_FILE = "model_comparison.json"
MODEL_FOLDER = "churn_model"
SUMMARY_FOLDER = "segment_summary"
IMPORTANCE_FOLDER = "feature_importance"
CONFUSION_FOLDER = "confusion_matrix"
ROC_FOLDER = "roc_curve"
SELECTION_OUTPUTS = (
    MODEL_FOLDER,
    METRICS_FILE,
    IMPORTANCE_FOLDER,
    CONFUSION_FOLDER,
    ROC_FOLDER,
)


def publish_table(table: DataFrame, output: Location, name: str) -> None:
    """Write a table as CSV and log its shape, using the row count observed during the write."""
    observation = Observation()
    write_csv(table.observe(observation, F.count("*").alias("rows")), output / name)
    log.info(
        "%s: wrote %d rows and %d columns to %s",
        name,
        observation.get["rows"],
        len(table.columns),
        output / name,
    )


def publish_segments(buyers: DataFrame, metrics: DataFrame, output: Location) -> None:
    """Write the segmented buyers and log segment sizes and the number of unscored buyers."""
    tasks = [
        partial(write_csv, buyers, output / RFM_SEGMENTS.name),
        segment_counts(buyers).collect,
        metrics.count,
    ]
    _, counts, total_count = run_concurrently(output.spark, tasks)
    for row in counts:
        log.info("%s: %d buyers", row.segment, row.buyers)
    scored_count = sum(row.buyers for row in counts)
    log.info(
        "%s: wrote %d buyers to %s",
        RFM_SEGMENTS.name,
        scored_count,
        output / RFM_SEGMENTS.name,
    )
    undated = total_count - scored_count
    log.log(
        logging.WARNING if undated else logging.INFO,
        "left out %d buyers without any dated purchase",
        undated,
    )


def publish_predictions(scored: DataFrame, output: Location) -> None:
    """Write each customer's churn probability, risk tier and action with the supporting metrics."""
    publish_table(
        scored.select(*CHURN_PREDICTIONS.columns), output, CHURN_PREDICTIONS.name
    )


def publish_summary(mart: DataFrame, output: Location) -> DataFrame:
    """Write the per-segment summary as a single file sorted by segment, and return it."""
    summary = (
        materialize(reports.segment_summary(mart))
        .coalesce(1)
        .sortWithinPartitions("segment")
    )
    publish_table(summary, output, SUMMARY_FOLDER)
    return summary


def publish_mart(mart: DataFrame, output: Location) -> None:
    """Write the customer mart and a segment summary computed from the same rows."""
    writes = [
        partial(publish_table, mart, output, CUSTOMER_MART.name),
        partial(publish_summary, mart, output),
    ]
    run_concurrently(output.spark, writes)


def publish_metrics(comparison: DataFrame, output: Location) -> None:
    """Write the evaluation metrics as a single JSON document, keyed by model and then by metric."""
    metrics = {
        row.model: {name: row[name] for name in METRICS} for row in comparison.collect()
    }
    (output / METRICS_FILE).write_text(
        json.dumps(dict(sorted(metrics.items())), indent=2)
    )
    log.info("%s: %s", METRICS_FILE, json.dumps(metrics))


def publish_importances(selection: Selection, output: Location) -> None:
    """Write the best model's feature importances as a single file, in descending order."""
    ranked = selection.importances().coalesce(1).sortWithinPartitions("position")
    publish_table(ranked.select("feature", "importance"), output, IMPORTANCE_FOLDER)


def publish_selection(selection: Selection, output: Location) -> None:
    """Write the best model along with the metrics, feature importances, confusion matrix and ROC curves."""
    log.info("best model on the holdout: %s", selection.winner.name)
    run_concurrently(
        output.spark,
        [
            lambda: publish_table(selection.holdout.roc_points(), output, ROC_FOLDER),
            partial(selection.winner.save, output / MODEL_FOLDER),
            partial(publish_metrics, selection.comparison, output),
            partial(publish_importances, selection, output),
            partial(
                publish_table,
                build_confusion_matrix(selection.comparison),
                output,
                CONFUSION_FOLDER,
            ),
        ],
    )
