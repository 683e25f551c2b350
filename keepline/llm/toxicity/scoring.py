"""Fitting the toxicity tagger on labelled spans or documents, and scoring a corpus with it."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.llm.support.arrow import to_list_array, map_values
from keepline.llm.support.frames import text_or_empty, with_struct_fields
from keepline.llm.support.optimize import logistic_regression
from keepline.llm.support.words import Words
from keepline.llm.toxicity.crf import Tagger
from keepline.llm.toxicity.token_labels import (
    MAX_DOCUMENTS,
    label_tokens,
    labelled_sample,
)
from keepline.operators.ranking import top_per_group
from keepline.sources.scratch import scratch_scope

EXAMPLES_PER_STRATUM = 8_000
MAX_EXAMPLE_CHARS = 2_000
TOXIC_FROM = 0.5
_TEXT_BATCH_BYTES = 2**17

_SPAN_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}
)
_TAGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "peak": pa.float64(),
        "expected_toxic_words": pa.float64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


class ToxicityModel(NamedTuple):
    """A tagger and the weights that combine ``_document_features`` into a document's log-odds.

    With the default weights, a document's score is the probability of its most toxic word.
    """

    tagger: Tagger
    weights: tuple[float, ...] = (0.0, 1.0, 0.0, 0.0)


def fit_tagger(
    examples: DataFrame, max_per_stratum: int = EXAMPLES_PER_STRATUM
) -> Tagger:
    """Fit a tagger on rows of ``text`` and toxic ``spans``, each with ``start`` and ``end`` code point offsets.

    Training uses a stratified sample: up to ``max_per_stratum`` texts of at most ``MAX_EXAMPLE_CHARS`` per
    ``stratum``. If that column is missing, rows are stratified by whether they have spans. A word is
    toxic if a span overlaps it. If no word is toxic, the tagger predicts clean for every word.
    """
    spans = F.coalesce("spans", F.array())
    stratum = F.col("stratum") if "stratum" in examples.columns else F.size(spans) > 0
    eligible = examples.filter(F.length("text") <= MAX_EXAMPLE_CHARS)
    eligible = eligible.select("text", spans.alias("spans"), stratum.alias("stratum"))
    sample = top_per_group(
        eligible, ["stratum"], [F.xxhash64("text", "spans")], max_per_stratum
    )
    sample = sample.toArrow().sort_by(
        [("stratum", "ascending"), ("position", "ascending")]
    )

    words = Words(sample["text"].to_pylist())
    tags = np.zeros(len(words), np.int64)
    for start, end, text_spans in zip(
        words.text_starts, words.text_starts[1:], sample["spans"].to_pylist()
    ):
        for span in text_spans:
            first_word = words.ends.searchsorted(start + span["start"], "right")
            tags[
                first_word : words.starts.searchsorted(min(start + span["end"], end))
            ] = 1
    return Tagger.fit(words, tags)


def _tag_texts(texts: pa.Array, tagger: Tagger) -> pa.Array:
    words = Words(texts.to_pylist())
    marginals = tagger.marginals(words)
    text_max = np.zeros(len(texts))
    np.maximum.at(text_max, words.owners, marginals)

    toxic_indices = np.flatnonzero(marginals >= TOXIC_FROM)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | words.is_first[
        toxic_indices
    ]
    first = toxic_indices[is_span_start]
    last = toxic_indices[np.roll(is_span_start, -1)]
    offsets = words.text_starts[words.owners[first]]
    span_max = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_span_start)
    )
    spans = pa.StructArray.from_arrays(
        [words.starts[first] - offsets, words.ends[last] - offsets, span_max],
        _SPAN_TYPE.names,
    )
    spans_per_text = to_list_array(
        spans, np.bincount(words.owners[first], minlength=len(texts))
    )
    expected_counts = np.bincount(words.owners, marginals, len(texts))
    return pa.StructArray.from_arrays(
        [words.counts, text_max, expected_counts, spans_per_text], _TAGS_TYPE.names
    )


def _tag_documents(documents: DataFrame, tagger: Tagger) -> DataFrame:
    spark = documents.sparkSession
    broadcast_tagger = spark.sparkContext.broadcast(tagger)

    def tag_batch(texts: pa.Array) -> pa.Array:
        return _tag_texts(texts, broadcast_tagger.value)

    return with_struct_fields(
        documents,
        map_values(spark, text_or_empty(), tag_batch, _TAGS_TYPE, _TEXT_BATCH_BYTES),
    )


def _document_features() -> list[Column]:
    """Return the intercept, the most toxic word's log-odds, and the log-scaled expected toxic word count and rate."""
    peak = F.col("peak")
    expected_count = F.col("expected_toxic_words")
    toxic_rate = expected_count / F.greatest("n_words", F.lit(1))
    return [
        F.lit(1.0),
        F.log((peak + 1e-6) / (1 - peak + 1e-6)),
        F.log1p(expected_count),
        F.log1p(1000 * toxic_rate),
    ]


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> ToxicityModel:
    """Fit a model from document-level ``labels``, on a ``labelled_sample`` of at most ``max_documents``.

    The same sample then calibrates the document score, such as how much one flagged word in a long text counts.
    """
    with scratch_scope():
        sample = labelled_sample(documents, labels, max_documents)
        model = ToxicityModel(fit_tagger(label_tokens(sample)))
        examples = _tag_documents(sample, model.tagger).select(
            F.col("is_toxic").cast("double"), "weight", *_document_features()
        )
        rows = np.array(sorted(examples.collect())).reshape(-1, len(examples.columns))
    weights = logistic_regression(
        rows[:, 2:], rows[:, 0], np.array(model.weights), rows[:, 1], penalty=1.0
    )
    return model._replace(weights=tuple(weights.tolist()))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Tag every word of each ``text``, in one scan, and add or replace:

    - ``n_words``, and the maximum (``peak``) and sum (``expected_toxic_words``) of the word marginals;
    - ``spans``: the runs of words whose marginal is at least 0.5, each with ``start`` and ``end``
      in code points and its highest marginal as ``probability``;
    - ``score``: the probability that the document is toxic.

    A text that is null or has no words scores 0. Only ``text`` is read, so duplicate rows
    get the same score.
    """
    log_odds = sum(
        weight * feature
        for weight, feature in zip(model.weights, _document_features(), strict=True)
    )
    score = F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)
    return _tag_documents(documents, model.tagger).withColumn("score", score)
