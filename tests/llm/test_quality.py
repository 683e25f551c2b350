"""Tests for quality metrics (against a Python reference), rule cascade ordering and accuracy against labels."""

import re
from collections import Counter

from pyspark.sql import functions as F

from keepline.llm import jobs
from keepline.llm.quality import (
    RuleEstimate,
    Rule,
    assess_quality,
    cascade_order,
    estimate_rules,
    filter_by_quality,
)
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    enumerate_texts,
    generate_text,
    read_column_by_doc_id,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
HIGH_QUALITY_TEXT = generate_text(60, 1)
# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "symbols": HIGH_QUALITY_TEXT.replace(" ", "$$ "),
    "repeated_lines": HIGH_QUALITY_TEXT
    + "".join(f"\nmenu\n{generate_text(1, n)}\nhome" for n in range(9)),
    "word_length": " ".join(word * 5 for word in HIGH_QUALITY_TEXT.split()),
    "stutter": " ".join(f"{word} {word} {word}" for word in HIGH_QUALITY_TEXT.split()),
    "shouting": HIGH_QUALITY_TEXT.upper(),
    "few_letters": " ".join(
        f"{word} {i}" for i, word in enumerate(HIGH_QUALITY_TEXT.split())
    ),
}


def compute_expected_metrics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    repeated_text = f"{generate_text(15, 2)} {generate_text(15, 2)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a " * 8,
        "a " * 9,
        "x\nx\n \n \nx\r\nx",
        generate_text(19, 3),
        generate_text(20, 3),
    ]
    texts += [
        f"{repeated_text} {generate_text(70, 4)}",
        f"{repeated_text} {generate_text(69, 4)}",
        generate_text(30_000, 5) * 2,
        HIGH_QUALITY_TEXT,
        HIGH_QUALITY_TEXT,
    ]
    assessed_df = assess_quality(create_documents_df(spark, enumerate_texts(texts)))
    assert collect_sorted_rows(assessed_df, "doc_id", *METRIC_COLUMNS) == [
        (n, *compute_expected_metrics(text or "")) for n, text in enumerate(texts)
    ]
    assert not re.search("Python|Exchange", get_physical_plan(assessed_df))


def test_each_rule_rejects_its_target_text_and_filter_matches_assessment(spark):
    docs_df = create_documents_df(
        spark,
        [
            *enumerate_texts([*LOW_QUALITY_TEXTS.values(), None, HIGH_QUALITY_TEXT]),
            (None, HIGH_QUALITY_TEXT),
            (None, HIGH_QUALITY_TEXT),
        ],
    )
    assessed_df = assess_quality(docs_df)
    assert [
        name for _, name in collect_sorted_rows(assessed_df, "doc_id", "rejected_by")
    ] == [*LOW_QUALITY_TEXTS, "base", None, None, None]
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == collect_sorted_rows(assessed_df.filter("kept"), "doc_id")


def test_rules_are_ordered_by_rejections_per_cost():
    rule_stats = {"a": (9_000, 0.5), "b": (100, 0.1), "c": (50, 0.01)}
    estimates = [
        RuleEstimate(Rule(name, None), *stats) for name, stats in rule_stats.items()
    ]
    assert [rule.name for rule in cascade_order(estimates)] == ["b", "c", "a"]


def test_estimates_distinguish_expensive_and_cheap_rules(spark):
    def expensive_predicate(text, words):
        return F.exists(
            F.sequence(F.lit(1), F.lit(300)),
            lambda n: F.sha2(F.concat(text, n), 256) == "",
        )

    rules = [
        Rule("dear", expensive_predicate),
        Rule("cheap", lambda text, words: F.size(words) < 30),
    ]
    expensive, cheap = estimate_rules(
        create_documents_df(
            spark, enumerate_texts(generate_text(10 + n, n) for n in range(80))
        ),
        rules,
    )
    assert (
        expensive.nanoseconds > cheap.nanoseconds
        and expensive.rejected_share < 0.01 < 0.24 < cheap.rejected_share < 0.26
    )


def test_cascade_short_circuits_on_first_rejection(spark, monkeypatch):
    rules = [
        Rule("first", lambda text, _: text != ""),
        Rule("fatal", lambda text, _: F.raise_error(text).isNull()),
    ]
    monkeypatch.setattr(
        "keepline.llm.quality.estimate_rules",
        lambda *_: [RuleEstimate(rule, 1, 1) for rule in rules],
    )
    assert (
        filter_by_quality(
            create_documents_df(spark, [(1, HIGH_QUALITY_TEXT)]), rules
        ).collect()
        == []
    )


def test_verdicts_match_quality_labels(spark, medium_shop):
    labels = read_column_by_doc_id(medium_shop, "labels", "quality")
    labelled_rows = [
        row
        for row in jobs.quality_verdicts(spark, medium_shop).collect()
        if row.doc_id in labels
    ]
    label_matches = [
        row.kept == labels[row.doc_id] for row in labelled_rows if not row.base_failed
    ]
    assert not any(row.kept for row in labelled_rows if row.base_failed) and sum(
        label_matches
    ) >= 0.99 * len(label_matches)


def test_assess_quality_handles_empty_input(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []
