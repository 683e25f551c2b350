"""Pipeline stages that turn raw documents into training sequences, and the pipeline runner.

Every stage except ``pack`` keeps only the input columns that belong to the ``documents`` schema, and
keeps ``n_chars`` consistent with the text. Empty input produces empty output.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepline.llm.dedup.boilerplate import remove_boilerplate
from keepline.llm.dedup.near_copies import drop_near_duplicates
from keepline.llm.pii.redaction import redact_pii
from keepline.llm.pii.starter import starter_classifier
from keepline.llm.quality import filter_by_quality
from keepline.llm.support.frames import materialize_and_clean_up
from keepline.llm.tables import DOCUMENTS, read_corpus_table
from keepline.llm.tokens.packing import pack_documents
from keepline.llm.tokens.vocabulary import PACKING_TOKENIZER, tokenizer_path
from keepline.sources.scratch import ScratchSpace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*(name for name in DOCUMENTS.columns if name in df.columns))


def _recompute_char_count(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in df.columns
        else df
    )


def keep_good(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty text. Duplicates get the same result."""
    return _select_document_columns(filter_by_quality(docs))


def strip_boilerplate(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines. No rows are dropped; null sources are treated as one source."""
    return _select_document_columns(
        _recompute_char_count(remove_boilerplate(_select_document_columns(docs)))
    )


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest id. Null text counts as empty."""
    return drop_near_duplicates(_select_document_columns(docs))


def redact(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and text without PII is unchanged."""
    return _select_document_columns(
        _recompute_char_count(redact_pii(docs, starter_classifier(spark)))
    )


def pack(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize and pack all rows into token id sequences. Null or empty text yields only the EOS token."""
    sequences = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    return sequences.withColumn("ids_crc32", F.crc32("ids"))


def run_stages(
    spark: SparkSession, input_dir: str, stages: Iterable[Stage]
) -> DataFrame:
    """Run the stages on ``documents`` in ``input_dir``. Each result is released once the next is materialized."""
    docs = read_corpus_table(spark, input_dir, DOCUMENTS)
    previous_scratch = ScratchSpace()
    for stage in stages:
        with ScratchSpace() as current_scratch:
            docs = materialize_and_clean_up(stage, spark, docs, input_dir)
        previous_scratch.release()
        previous_scratch = current_scratch
    return docs
