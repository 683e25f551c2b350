"""Tests for the toxicity CRF: marginals against brute force, span detection and held-out accuracy."""

from itertools import product
from zlib import crc32

import numpy as np
import pytest

from keepline.functions.literals import create_literal_df
from keepline.llm import jobs
from keepline.llm.toxicity.crf import forward_backward
from keepline.llm.toxicity.scoring import (
    ToxicityModel,
    fit_tagger,
    fit_toxicity_model,
    score_toxicity,
)
from tests.helpers import pairwise_auc, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    enumerate_texts,
    generate_text,
    read_column_by_doc_id,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(size=length) * 3
    transitions = rng.normal(size=(2, 2))
    is_first = np.arange(length) % 6 == 0
    tags = np.array(list(product((0, 1), repeat=length)))
    weights = np.exp(
        tags @ scores + transitions[np.roll(tags, 1, axis=1), tags] @ ~is_first
    )
    joint, log_partition = forward_backward(scores, transitions, is_first)
    assert joint[:, 1].sum(axis=0) == pytest.approx(weights @ tags / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic texts whose toxic words start with "zorg". One toxic text is heavily duplicated."""
    toxic_texts = [
        f"{generate_text(6, n)} zorg{generate_text(1, -n)} {generate_text(6, n + 0.5)}"
        for n in range(1, 61)
    ]
    texts = [
        *toxic_texts,
        *[f"{toxic_texts[0]} bystander wug"] * 30,
        *(generate_text(30, 1000 + n) for n in range(200)),
    ]
    labels = [(n, int("zorg" in text)) for n, text in enumerate(texts)] + [
        (0, 0),
        (None, 1),
        (100, None),
        (999, 1),
    ]
    docs_df = create_documents_df(spark, [*enumerate_texts(texts), (999, None)])
    return fit_toxicity_model(docs_df, create_literal_df(spark, labels, LABELS_SCHEMA))


def test_spans_cover_unseen_word_forms_even_at_end_of_long_text(spark, model):
    texts = [
        f"\U0001f600 {generate_text(5, 'a')}, ZORGiest zorgling! {generate_text(5, 'b')}",
        f"{generate_text(60_000, 'c')} zorgful",
    ]
    scored_rows = sorted(
        score_toxicity(
            create_documents_df(spark, enumerate_texts(texts)), model
        ).collect()
    )
    span_texts = [
        [row.text[span.start : span.end] for span in row.spans] for row in scored_rows
    ]
    assert span_texts == [["ZORGiest zorgling"], ["zorgful"]]
    assert (
        all(row.peak == row.spans[0].probability for row in scored_rows)
        and scored_rows[0].score > 0.5
    )


def test_non_toxic_and_edge_case_texts_score_low(spark, model):
    rows = [
        *enumerate_texts(
            [*EDGE_CASE_TEXTS, generate_text(60_000, "d"), "a bystander wug"]
        ),
        (None, "x"),
        (None, "x"),
    ]
    scored_rows = collect_sorted_rows(
        score_toxicity(create_documents_df(spark, rows), model),
        "doc_id",
        "score",
        "spans",
    )
    assert len(scored_rows) == len(rows) and all(
        0 <= score < 0.5 and not spans for _, score, spans in scored_rows
    )
    assert scored_rows[0][1] == scored_rows[1][1] == 0


def test_fit_tagger_accepts_labelled_spans(spark):
    rows = [(f"you zorg {generate_text(9, n)}", [(4, 8)]) for n in range(30)] + [
        (generate_text(9, -1), None),
        (None, None),
    ]
    tagger = fit_tagger(
        create_literal_df(
            spark, rows, "text string, spans array<struct<start:int, end:int>>"
        )
    )
    scored_row = score_toxicity(
        create_documents_df(spark, [(1, "oh you Zorg")]), ToxicityModel(tagger)
    ).first()
    assert scored_row.spans[0][:2] == (7, 11) and scored_row.score == pytest.approx(
        scored_row.peak, abs=1e-5
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    untrained_model = fit_toxicity_model(
        create_documents_df(spark, []), create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(create_documents_df(spark, [(1, "zorg")]), untrained_model)
        .first()
        .score
        < 0.01
    )
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )


def test_classifies_held_out_documents_accurately(spark, test_data):
    input_dir = str(test_data / "sf0.1")
    labels = read_column_by_doc_id(input_dir, "labels", "toxic")
    scored_rows = jobs.toxicity_scores(spark, input_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    y_true, y_score, y_pred = np.array(
        [(labels[row.doc_id], row.score, row.predicted) for row in held_out_rows]
    ).T
    # The thresholds allow for the roughly 5% of toxic documents that are low-quality text with no toxic words left.
    assert pairwise_auc(y_true, y_score) > 0.94
    assert y_pred[y_true == 1].mean() > 0.88 and y_pred[y_true == 0].mean() < 0.01
