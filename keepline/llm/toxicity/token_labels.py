"""Weak supervision: deriving token labels for the tagger from document-level labels.

Every word of a clean document is labelled clean. In a toxic document, only *cues* are labelled toxic:
words and stems that are far more frequent in toxic documents, with statistical significance. Occurrences
are deduplicated by their neighbouring words, so that duplicates of a toxic text do not turn its other words into cues.
"""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.llm.support.expressions import let, find_matches
from keepline.llm.support.frames import materialize_with_conf, text_or_empty
from keepline.llm.toxicity.crf import PREFIX_LENGTHS
from keepline.operators.ranking import top_per_group

MAX_DOCUMENTS = 6_000
MAX_CUES = 20_000
MIN_RATE_RATIO = 20
PASSAGE_WORDS = 16

_LETTER = r"\p{L}\p{M}\p{N}"
_WORD = f"[{_LETTER}]++"
_PASSAGE = f"{_WORD}(?:[^{_LETTER}]++{_WORD}){{0,{PASSAGE_WORDS - 1}}}+"


def _word_forms(word: Column) -> Column:
    """Return an array of a lower-case word and its stems, which are prefixes followed by ``*``."""
    stems = (
        F.when(F.length(word) >= size, F.concat(F.left(word, F.lit(size)), F.lit("*")))
        for size in PREFIX_LENGTHS
    )
    return F.array_compact(F.array(word, *stems))


def find_cues(passages: DataFrame) -> list[str]:
    """Find the cues in ``passages`` with a likelihood-ratio test corrected for multiple comparisons."""

    def extract_contexts(words: Column) -> Column:
        def with_context(word: Column, i: Column) -> Column:
            neighbours = F.concat(F.get(words, i - 1), F.lit(" "), F.get(words, i + 1))
            return F.struct(word.alias("word"), F.hash(neighbours).alias("neighbours"))

        return F.transform(words, with_context)

    toxic, clean = F.col("toxic"), F.col("clean")
    word_counts = materialize_with_conf(
        passages.select(
            "is_toxic",
            F.inline(
                let(
                    F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0),
                    extract_contexts,
                )
            ),
        )
        .distinct()
        .groupBy("word")
        .agg(
            F.count_if("is_toxic").alias("toxic"),
            F.count_if(~F.col("is_toxic")).alias("clean"),
        )
    )
    n_toxic, n_clean, n_tests = word_counts.agg(
        F.sum(toxic), F.sum(clean), F.count_if(toxic + clean > 1)
    ).first()
    if not n_toxic or not n_clean:
        return []

    toxic_rate = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = sum(
        F.when(
            count > 0, count * F.log(count / ((toxic + clean) * expected_rate))
        ).otherwise(0)
        for count, expected_rate in ((toxic, toxic_rate), (clean, 1 - toxic_rate))
    )
    cues = (
        word_counts.select(
            F.explode(_word_forms(F.col("word"))).alias("cue"), "toxic", "clean"
        )
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (toxic / n_toxic > MIN_RATE_RATIO * clean / n_clean)
            & (log_likelihood_ratio > log(n_tests + 1))
        )
    )
    return [
        row.cue
        for row in cues.orderBy(log_likelihood_ratio.desc(), "cue")
        .limit(MAX_CUES)
        .collect()
    ]


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Sample up to ``max_documents // 2`` labelled documents per class, as ``text`` and ``is_toxic``.

    Documents are sampled by a hash of ``doc_id``, and ``weight`` is the inverse sampling rate of their
    class. Null labels and ids are ignored, and an id with conflicting labels is treated as toxic.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = materialize_with_conf(
        doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
    )
    max_per_class = max_documents // 2
    is_toxic = F.col("is_toxic")
    n_toxic, n_clean = doc_labels.agg(
        F.count_if(is_toxic), F.count_if(~is_toxic)
    ).first()
    weight = F.greatest(
        F.when(is_toxic, n_toxic).otherwise(n_clean) / max_per_class, F.lit(1.0)
    )
    sampled_labels = top_per_group(
        doc_labels, ["is_toxic"], [F.xxhash64("doc_id")], max_per_class
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize_with_conf(
        texts.select("text", "is_toxic", weight.alias("weight"))
    )


def label_tokens(sample: DataFrame) -> DataFrame:
    """Split a ``labelled_sample`` into short passages, each with ``text``, toxic ``spans`` and a ``stratum``.

    The strata are toxic passages, clean passages, and clean passages that contain a cue (hard negatives).
    Passages from toxic documents are dropped if they have no cue, as they may contain undetected toxic words.
    """
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0))
    passages = materialize_with_conf(
        sample.select("is_toxic", passage.alias("text")).distinct()
    )

    cues = find_cues(passages)

    def is_cue(word: Column) -> Column:
        return F.exists(
            let(F.lower(word["value"]), _word_forms), lambda form: form.isin(cues)
        )

    cue_matches = F.filter(find_matches(F.col("text"), F.lit(_WORD)), is_cue)
    cue_spans = F.transform(
        cue_matches,
        lambda word: F.struct(word["start"].alias("start"), word["end"].alias("end")),
    )
    annotated = materialize_with_conf(passages.withColumn("hits", cue_spans))
    is_toxic = F.col("is_toxic")
    has_cue = F.size("hits") > 0
    return annotated.filter(has_cue | ~is_toxic).select(
        "text",
        F.filter("hits", lambda _: is_toxic).alias("spans"),
        F.when(is_toxic, "toxic")
        .when(has_cue, "misleading")
        .otherwise("clean")
        .alias("stratum"),
    )
