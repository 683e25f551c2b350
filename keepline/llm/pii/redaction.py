"""PII detection and redaction using SQL expressions, in a single scan with no shuffle.

Rows are processed independently, so duplicate rows get the same spans. Only the ``text`` column is
read. Null text has no spans and stays null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.llm.pii.classifier import SpanClassifier
from keepline.llm.pii.patterns import (
    HIGH_CONFIDENCE_PATTERNS,
    CANDIDATE_PATTERNS,
    find_all,
)
from keepline.llm.support.expressions import let, running_max_end, with_substring_slicer
from keepline.llm.support.frames import text_or_empty, with_struct_fields

PII_KINDS = tuple(
    dict.fromkeys(
        pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS + CANDIDATE_PATTERNS
    )
)


def _build_span(match: Column, probability: Column, is_certain: Column) -> Column:
    fields = (match[name].alias(name) for name in ("start", "end", "kind"))
    return F.struct(
        *fields, probability.alias("probability"), is_certain.alias("is_certain")
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, then longest first, then high-confidence first."""
    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("shortness"),
            (~span["is_certain"]).alias("is_proposed"),
            span.alias("span"),
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def _detect_pii_spans(text: Column, classifier: SpanClassifier) -> Column:
    def score_match(match: Column) -> Column:
        is_certain = match["pattern"] >= len(CANDIDATE_PATTERNS)
        return _build_span(
            match,
            F.when(is_certain, 1.0).otherwise(classifier.probability(match)),
            is_certain,
        )

    def is_selected(span: Column) -> Column:
        return span["is_certain"] | (
            span["probability"] >= classifier.threshold(span["kind"])
        )

    def drop_nested_candidates(sorted_spans: Column) -> Column:
        return let(
            running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span["is_certain"] | (span["end"] > max_ends[i]),
            ),
        )

    selected = F.filter(
        F.transform(
            find_all(text, CANDIDATE_PATTERNS + HIGH_CONFIDENCE_PATTERNS), score_match
        ),
        is_selected,
    )
    return let(_sort_spans(selected), drop_nested_candidates)


def _redact_spans(text: Column, spans: Column) -> Column:
    def replace_spans(max_ends: Column) -> Column:
        def join_segments(slice_text) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
                return F.when(
                    span["start"] >= max_ends[i],
                    F.concat(slice_text(max_ends[i], span["start"]), placeholder),
                )

            suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
            return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

        return with_substring_slicer(text, join_segments)

    return F.when(
        F.size(spans) > 0, let(running_max_end(spans), replace_spans)
    ).otherwise(text)


def detect_pii(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add or replace ``spans`` with the PII found in the full ``text``, ordered by start offset.

    Each span has ``start`` and ``end`` offsets in code points, a ``kind`` from ``PII_KINDS``, a
    ``probability`` and an ``is_certain`` flag. Emails, IP addresses, card numbers and international
    phone numbers that pass validation are flagged as certain and always reported. Other candidates
    are reported if their calibrated probability meets the threshold for their kind and they are not
    contained in another span.
    """
    return documents.withColumn("spans", _detect_pii_spans(text_or_empty(), classifier))


def redact_pii(documents: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``spans`` as in ``detect_pii`` and replace each in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Offsets in ``spans`` refer to the original text.
    """

    def build_result(spans: Column) -> Column:
        return F.struct(
            _redact_spans(F.col("text"), spans).alias("text"), spans.alias("spans")
        )

    return with_struct_fields(
        documents, let(_detect_pii_spans(text_or_empty(), classifier), build_result)
    )
