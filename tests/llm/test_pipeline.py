"""End-to-end tests of the corpus pipeline on a synthetic corpus that exercises every stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from keepline.functions.literals import create_literal_df
from keepline.llm.tables import DOCUMENTS
from keepline.sources.scratch import materialize
from tests.helpers import collect_sorted_rows, write_inputs
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns

CLEAN_TEXTS = {
    doc_id: generate_text(20_000 if doc_id == 5 else 120, doc_id)
    for doc_id in range(12)
}


@pytest.fixture(scope="module")
def outputs(spark):
    texts = {
        doc_id: f"{text}\nAll rights reserved." for doc_id, text in CLEAN_TEXTS.items()
    }
    texts |= {
        1: f"{CLEAN_TEXTS[1]} kim@example.org",
        20: f"{CLEAN_TEXTS[2]} one more",
        21: CLEAN_TEXTS[3],
        22: generate_text(120, 22).upper(),
    }
    rows = [
        (n, text, None, "a" if n < 20 else None, None)
        for n, text in [*texts.items(), *enumerate(EDGE_CASE_TEXTS, 30)]
    ]
    docs_df = with_clashing_columns(
        create_literal_df(
            spark, [*rows, rows[0], (None, CLEAN_TEXTS[4], "en", "b", 1)], DOCUMENTS.ddl
        )
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, ""))
    return stage_outputs


def test_each_stage_drops_only_expected_documents(outputs):
    ids_by_stage = {
        name: [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
        for name, df in outputs.items()
    }
    assert (
        ids_by_stage["quality_rules"]
        == ids_by_stage["line_dedup"]
        == [0, *CLEAN_TEXTS, 20, 21, None]
    )
    assert ids_by_stage["near_dedup"] == ids_by_stage["pii"] == list(CLEAN_TEXTS)
    assert [df.columns for df in outputs.values()][:-1] == [DOCUMENTS.columns] * 4


def test_packed_sequences_decode_to_cleaned_texts(outputs, byte_tokenizer):
    expected = CLEAN_TEXTS | {1: f"{CLEAN_TEXTS[1]} [EMAIL]"}
    cleaned_rows = collect_sorted_rows(outputs["pii"], "doc_id", "text", "n_chars")
    assert cleaned_rows == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
    chunks = collect_sorted_rows(outputs["packing"], "doc_id", "start", "ids")
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    for expected_id, text in expected.items():
        token_ids = np.frombuffer(
            b"".join(
                packed_ids for doc_id, _, packed_ids in chunks if doc_id == expected_id
            ),
            "<u4",
        ).tolist()
        assert (tokenizer.decode(token_ids[:-1]), token_ids[-1]) == (text, 0)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(tmp_path, (DOCUMENTS, []))).collect()
        == []
    )
