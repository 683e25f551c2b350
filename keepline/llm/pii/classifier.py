"""Gradient-boosted trees that separate PII from false positives by format and preceding context.

The trees are trained with MLlib, then embedded as literals in a SQL expression, so candidates
are scored within their document's row, without a Python UDF or a shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.functions.literals import nested_literal
from keepline.llm.pii.patterns import (
    CANDIDATE_PATTERNS,
    extract_digits,
    find_all,
    passes_luhn,
)
from keepline.llm.support.expressions import let
from keepline.llm.support.frames import materialize_with_conf, text_or_empty
from keepline.llm.support.optimize import logistic_regression
from keepline.sources.schemas import InputError

MAX_CANDIDATES = 200_000
TREES = 20
DEPTH = 6
CALIBRATION_FOLDS = 4
RECALL_WEIGHT = 2.0
CONTEXT_CHARS = 40
_MAX_CARD_DIGITS = 19

# Feature patterns: character classes to count in a candidate, formats it may match, and keywords that may precede it.
_COUNT_PATTERNS = (
    "[0-9]",
    "[A-Z]",
    "[a-z]",
    "[G-Zg-z]",
    " ",
    "-",
    r"\.",
    "/",
    ":",
    "[!#$%&*?@_]",
    "[0-9]+",
    "[a-z][A-Z0-9]",
)
_SHAPE_PATTERNS = (
    r"^[+(]",
    "^0",
    "(^|[^0-9])(19|20)[0-9]{2}($|[^0-9])",
    "^(AKIA|ASIA|AIza|gh[pos]_|sk[-_]|xox[bp]-|eyJ)",
    " (Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court|Way)( |$)",
    "(com|org|net|edu|gov|io|de|fr|es|uk)$",
)
_CONTEXT_PATTERNS = (
    "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn|social security|passport|licen[cs]e|tax id|account|iban|card|visa|amex",
    "born|birth|birthday|dob|geboren",
    "password|passwd|pwd|passphrase|secret|token|key|apikey|bearer",
    "order|invoice|isbn|version|serial|commit|checksum|sha1|md5|total|page|ticket|model",
)
_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")
_TREES_TYPE = "array<array<struct<feature:int, value:double, right:int>>>"


def _extract_features(candidate: Column) -> Column:
    value = candidate["value"]
    context = F.right(candidate["before"], F.lit(CONTEXT_CHARS))
    features = [
        candidate["pattern"],
        F.length(value),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        let(
            extract_digits(value),
            lambda digits: F.length(digits).between(13, _MAX_CARD_DIGITS)
            & passes_luhn(digits),
        ),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in _COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        *(
            context.rlike(rf"(?iu)(?<!\p{{L}})({pattern})(?!\p{{L}}).{{0,14}}$")
            for pattern in _CONTEXT_PATTERNS
        ),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _parse_tree(lines: Iterator[str], nodes: list[dict]) -> list[dict]:
    """Parse a tree's debug string into ``nodes`` in preorder, so each left child directly follows its parent."""
    line = next(lines).strip()
    if split := _SPLIT_PATTERN.fullmatch(line):
        nodes.append(node := {"feature": int(split[1]), "value": float(split[2])})
        node["right"] = len(_parse_tree(lines, nodes))
        next(lines)
        return _parse_tree(lines, nodes)
    nodes.append({"value": float(line.removeprefix("Predict:"))})
    return nodes


def _margin(
    trees: Sequence[list[dict]], weights: Sequence[float], features: Column
) -> Column:
    def predict_tree(tree: Column) -> Column:
        def descend(node_idx: Column, _: Column) -> Column:
            node = tree[node_idx]
            goes_left = features[node["feature"]] <= node["value"]
            return (
                F.when(node["feature"].isNull(), node_idx)
                .when(goes_left, node_idx + 1)
                .otherwise(node["right"])
            )

        return tree[F.aggregate(F.array_repeat(F.lit(0), DEPTH), F.lit(0), descend)][
            "value"
        ]

    literals = nested_literal(trees, _TREES_TYPE), nested_literal(
        weights, "array<double>"
    )
    tree_scores = F.zip_with(
        *literals, lambda tree, weight: weight * predict_tree(tree)
    )
    return F.aggregate(tree_scores, F.lit(0.0), lambda acc, score: acc + score)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds, using Platt's smoothed labels."""
    positives = labels.sum()
    targets = np.where(
        labels == 1,
        (positives + 1) / (positives + 2),
        1 / (len(labels) - positives + 2),
    )
    slope, intercept = logistic_regression(
        np.vander(margins, 2), targets, np.array([1.0, 0.0])
    )
    return float(slope), float(intercept)


def best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    """Return the threshold, in steps of 0.05, that maximizes F-beta. Ties go to the one closest to 0.5."""

    def score_threshold(threshold: float) -> tuple[float, float]:
        predicted = probabilities >= threshold
        return labels[predicted].sum() / max(
            recall_weight**2 * labels.sum() + predicted.sum(), 1
        ), -abs(threshold - 0.5)

    return max((step / 20 for step in range(1, 20)), key=score_threshold)


@dataclass(frozen=True)
class SpanClassifier:
    """Fitted trees, calibration and per-kind thresholds, stored as plain values independent of any SparkSession."""

    trees: Sequence[list[dict]]
    weights: Sequence[float]
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def probability(self, candidate: Column) -> Column:
        margin = let(
            _extract_features(candidate),
            lambda features: _margin(self.trees, self.weights, features),
        )
        return 1 / (1 + F.exp(-(self.slope * margin + self.intercept)))

    def threshold(self, kind: Column) -> Column:
        return nested_literal(dict(self.thresholds), "map<string, double>")[kind]


def fit_classifier(
    examples: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    trees: int = TREES,
    recall_weight: float = RECALL_WEIGHT,
) -> SpanClassifier:
    """Fit a classifier on rows of ``text`` and labeled PII ``spans``, each with a ``start`` and an ``end``.

    A candidate is positive if it matches a labeled span exactly, and ignored if it is only part of one.
    At most ``max_candidates`` are used, sampled by hash. A quarter of the texts is held out to calibrate
    the scores and tune each kind's threshold, weighting recall ``recall_weight`` times as much as precision.
    """
    candidate = F.col("candidate")
    spans = F.col("spans")
    is_exact_match = F.exists(
        spans,
        lambda span: (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"]),
    )
    is_contained = F.exists(
        spans,
        lambda span: (span["start"] <= candidate["start"])
        & (span["end"] >= candidate["end"]),
    )
    labeled = materialize_with_conf(
        examples.select(
            text_or_empty().alias("text"), F.coalesce("spans", F.array()).alias("spans")
        )
        .withColumn("candidate", F.explode(find_all(F.col("text"), CANDIDATE_PATTERNS)))
        .filter(is_exact_match | ~is_contained)
        .select(
            _extract_features(candidate).alias("features"),
            is_exact_match.cast("double").alias("label"),
            (F.pmod(F.hash("text"), F.lit(CALIBRATION_FOLDS)) == 0).alias("held_out"),
            F.xxhash64("text", candidate["pattern"], candidate["start"]).alias("draw"),
        )
        .orderBy("draw")
        .limit(max_candidates)
    )
    if labeled.select("label", "held_out").distinct().count() < 4:
        raise InputError(
            "the examples must hold enough personal data and look-alikes to fit and to calibrate on"
        )

    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=DEPTH,
        stepSize=0.3,
        maxBins=64,
        minInstancesPerNode=3,
        seed=0,
    )
    model = gbt.fit(
        labeled.filter(~F.col("held_out")).withColumn(
            "features", array_to_vector("features")
        )
    )
    parsed_trees = [
        _parse_tree(iter(tree.toDebugString.splitlines()[1:]), [])
        for tree in model.trees
    ]

    features = F.col("features")
    held_out = labeled.filter("held_out").select(
        _margin(parsed_trees, model.treeWeights, features), "label", features[0]
    )
    margins, labels, pattern_indices = (
        column.to_numpy() for column in held_out.toDF("margin", "label", "by").toArrow()
    )
    slope, intercept = platt_scaling(margins, labels)
    probabilities = 1 / (1 + np.exp(-(slope * margins + intercept)))
    kinds = np.array([pattern.kind for pattern in CANDIDATE_PATTERNS])[
        pattern_indices.astype(int)
    ]
    thresholds = {
        pattern.kind: best_threshold(
            probabilities[mask := kinds == pattern.kind], labels[mask], recall_weight
        )
        for pattern in CANDIDATE_PATTERNS
    }
    return SpanClassifier(parsed_trees, model.treeWeights, slope, intercept, thresholds)
