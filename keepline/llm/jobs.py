"""Jobs that run each corpus operator on a full table from an input directory, with production settings.

When an operator's output is as large as the corpus, the job reports counts and digests instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.llm.dedup.boilerplate import remove_boilerplate
from keepline.llm.dedup.grid_join import link_embeddings
from keepline.llm.dedup.near_copies import cluster_near_duplicates
from keepline.llm.dedup.passages import remove_repeated_passages
from keepline.llm.pii.patterns import HIGH_CONFIDENCE_PATTERNS
from keepline.llm.pii.redaction import PII_KINDS, detect_pii
from keepline.llm.pii.starter import starter_classifier
from keepline.llm.quality import assess_quality
from keepline.llm.support.frames import text_or_empty
from keepline.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, read_corpus_table
from keepline.llm.tokens.packing import pack_documents
from keepline.llm.tokens.sentence_pieces import encode_pieces
from keepline.llm.tokens.vocabulary import (
    PACKING_TOKENIZER,
    PIECE_MODEL,
    tokenizer_path,
)
from keepline.llm.toxicity.scoring import TOXIC_FROM, fit_toxicity_model, score_toxicity

HOLDOUT_FOLDS = 5


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the toxicity model on 80% of the labels, then score every document and flag its toxic spans."""
    documents = read_corpus_table(spark, input_dir, DOCUMENTS)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_FOLDS).eqNullSafe(
        0
    )
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, input_dir, LABELS).filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "expected_toxic_words",
        "spans",
    )


def piece_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece; report digests of the IDs and decoded text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_corpus_table(spark, input_dir, DOCUMENTS), model_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split every document into unpadded power-of-two sequences; report each with a checksum."""
    documents = read_corpus_table(spark, input_dir, DOCUMENTS)
    return pack_documents(
        documents, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; report removal counts and a digest of each document's remaining bytes."""
    num_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return remove_repeated_passages(
        read_corpus_table(spark, input_dir, DOCUMENTS).select("doc_id", "text")
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the representative to keep in each cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, input_dir, DOCUMENTS))
    is_representative = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return clusters.select(
        "doc_id", "class_id", "class_size", is_representative.alias("kept")
    )


def texts_without_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove lines that repeat across many documents from the same source."""
    cleaned = remove_boilerplate(
        read_corpus_table(spark, input_dir, DOCUMENTS.needing("source"))
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_removed_lines", "text")


def _filter_spans_by_kind(kind: str) -> Column:
    return F.filter("spans", lambda span: span["kind"] == kind)


def _format_spans(kinds: Iterable[str]) -> Column:
    """Format spans of the given kinds as comma-separated ``kind:start:end`` entries, grouped by kind."""
    spans = F.concat(*map(_filter_spans_by_kind, kinds))
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the PII spans in every document, with counts and a digest for the high-confidence kinds."""
    detections = detect_pii(
        read_corpus_table(spark, input_dir, DOCUMENTS), starter_classifier(spark)
    )
    high_confidence_kinds = [pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS]
    return detections.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(_format_spans(high_confidence_kinds), 256).alias("base_sha256"),
        _format_spans(PII_KINDS).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality metrics for every document and flag whether it passes the quality rules."""
    return assess_quality(read_corpus_table(spark, input_dir, DOCUMENTS)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def embedding_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster each label's embeddings at a cosine similarity threshold of 0.98, and flag one to keep per cluster."""
    return link_embeddings(read_corpus_table(spark, input_dir, EMBEDDINGS))
