"""Extract leaves and decision paths from fitted trees, and export a decision tree as SQL rules."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from math import inf

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keepline.functions.literals import create_literal_df
from keepline.functions.numeric import coalesce_zero
from keepline.models.inputs import LABEL
from keepline.models.learners import MISSING, FittedTrees
from keepline.models.margins import read_model_nodes
from keepline.settings import BOOSTED_TREES


@dataclass(frozen=True)
class Interval:
    """A path's bounds on one feature, ``above < value <= up_to``, and the training fraction passing those splits."""

    above: float = -inf
    up_to: float = inf
    share: float = 1.0


@dataclass(frozen=True)
class Leaf:
    """A leaf that adds ``value`` to the score of rows within all ``intervals``, which are keyed by feature index."""

    value: float
    intervals: Mapping[int, Interval]


def _traverse_tree(
    nodes: Mapping[int, Row], node: Row, intervals: dict[int, Interval], weight: float
) -> Iterator[Leaf]:
    if node.leftChild < 0:
        yield Leaf(node.prediction * weight, intervals)
        return
    feature, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    current = intervals.get(feature, Interval())
    child_intervals = {
        node.leftChild: replace(current, up_to=min(current.up_to, threshold)),
        node.rightChild: replace(current, above=max(current.above, threshold)),
    }
    for child, interval in child_intervals.items():
        narrowed = replace(
            interval, share=current.share * nodes[child].rawCount / node.rawCount
        )
        yield from _traverse_tree(
            nodes, nodes[child], intervals | {feature: narrowed}, weight
        )


def extract_leaves(spark: SparkSession, trees: FittedTrees) -> list[Leaf]:
    """Return all leaves, left to right. A row's leaf values sum to a probability, or to log-odds for boosted trees."""
    rows = read_model_nodes(spark, trees.model)
    if trees.name == BOOSTED_TREES:
        weights = [2 * weight for weight in trees.model.treeWeights]
        tree_nodes = [(row.treeID, row.nodeData) for row in rows]
    else:
        weights = [1.0]
        tree_nodes = [(0, row) for row in rows]

    nodes = defaultdict(dict)
    for tree_id, node in tree_nodes:
        nodes[tree_id][node.id] = node
    return [
        leaf
        for i, weight in enumerate(weights)
        for leaf in _traverse_tree(nodes[i], nodes[i][0], {}, weight)
    ]


def _format_sql_number(value: float) -> str:
    """Format a SQL literal, adding an exponent to long numbers so engines parse them as bit-exact doubles."""
    text = repr(value)
    return f"{text}e0" if len(text) > 15 and "e" not in text else text


def leaf_to_sql(leaf: Leaf, inputs: tuple[str, ...]) -> str:
    """Convert a leaf's decision path to a SQL predicate with explicit null handling in every comparison."""
    clauses = []
    for feature, interval in leaf.intervals.items():
        if interval.above > -inf:
            clauses.append(
                (
                    f"{inputs[feature]} > {_format_sql_number(interval.above)}",
                    MISSING > interval.above,
                )
            )
        if interval.up_to < inf:
            clauses.append(
                (
                    f"{inputs[feature]} <= {_format_sql_number(interval.up_to)}",
                    MISSING <= interval.up_to,
                )
            )
    return (
        " AND ".join(
            f"COALESCE({clause}, {str(if_null).upper()})" for clause, if_null in clauses
        )
        or "TRUE"
    )


def extract_tree_rules(tree: FittedTrees, df: DataFrame) -> DataFrame:
    """Return one rule per decision tree leaf, numbered by descending risk, with its customer and churner counts."""
    spark = df.sparkSession
    leaves_by_risk = sorted(
        enumerate(extract_leaves(spark, tree)), key=lambda item: -item[1].value
    )
    rules = create_literal_df(
        spark,
        [
            (
                leaf_id,
                leaf_no,
                leaf_to_sql(leaf, tree.inputs),
                min(max(leaf.value, 0.0), 1.0),
            )
            for leaf_no, (leaf_id, leaf) in enumerate(leaves_by_risk, start=1)
        ],
        "leaf int, leaf_no int, rule string, probability double",
    )
    coverage = (
        tree.with_leaf(df)
        .groupBy("leaf")
        .agg(F.count("*").alias("customers"), F.sum(LABEL).alias("churners"))
    )
    counts = (coalesce_zero(name).alias(name) for name in ("customers", "churners"))
    return rules.join(coverage, "leaf", "left").select(
        "leaf_no", "rule", *counts, "probability"
    )
