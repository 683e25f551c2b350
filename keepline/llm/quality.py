"""Rule-based quality filtering, with rules applied in a cascade ordered by rejection rate per unit cost.

Every rule is a row-level SQL expression, so a corpus is filtered in a single scan with no shuffle.
Words are delimited by ASCII whitespace. Null text has no words and is rejected like empty text.
Rows are evaluated independently, so duplicates get the same result. Only the ``text`` column is read.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.functions.conditions import first_match
from keepline.llm.support.expressions import let, numbers_below
from keepline.llm.support.frames import text_or_empty, with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 2_000


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. A hash pre-check skips the sort for most documents."""
    starts = numbers_below(F.size(words) - (WINDOW_WORDS - 1))

    def ngram_at(values: Column, start: Column) -> list[Column]:
        return [values[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    hashes = F.transform(starts, lambda start: F.xxhash64(*ngram_at(words, start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *ngram_at(words, start)).alias("words"),
            start.alias("start"),
        ),
    )
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(let(hashes, _count_duplicates) == 0, 0).otherwise(exact_count)


def _is_repetitive(repeated_word_count: Column, word_count: Column) -> Column:
    return 100 * repeated_word_count.cast(
        "bigint"
    ) > MAX_REPEATED_PERCENT * word_count.cast("bigint")


def _count_consecutive_duplicates(words: Column) -> Column:
    return F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1)))


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` takes the text and its word array and is true for documents to drop."""

    name: str
    rejects: Callable[[Column, Column], Column]


BASE_RULES = (
    Rule("too_few_words", lambda text, words: F.size(words) < MIN_WORDS),
    Rule(
        "repeated_passages",
        lambda text, words: _is_repetitive(_count_repeated_words(words), F.size(words)),
    ),
)
STYLE_RULES = (
    Rule(
        "symbols",
        lambda text, words: _count_matches(text, SYMBOL) > 0.1 * F.size(words),
    ),
    Rule(
        "repeated_lines",
        lambda text, words: let(
            _non_blank_lines(text),
            lambda lines: _count_duplicates(lines) > 0.4 * F.size(lines),
        ),
    ),
    Rule(
        "word_length",
        lambda text, words: ~_count_word_chars(words).between(
            2 * F.size(words), 12 * F.size(words)
        ),
    ),
    Rule(
        "stutter",
        lambda text, words: _count_consecutive_duplicates(words) > 0.3 * F.size(words),
    ),
    Rule(
        "shouting",
        lambda text, words: _count_matches(text, r"\p{Lu}{2,}+") > 0.4 * F.size(words),
    ),
    Rule(
        "few_letters",
        lambda text, words: F.size(F.filter(words, lambda word: ~word.rlike(r"\p{L}")))
        > 0.4 * F.size(words),
    ),
)


class RuleEstimate(NamedTuple):
    """A rule's mean evaluation time per document and its rejection rate."""

    rule: Rule
    nanoseconds: float
    rejected_share: float

    @property
    def profit(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


def estimate_rules(
    documents: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Estimate each rule's cost and rejection rate on about ``sample_rows`` rows sampled across the table.

    Executors record a timestamp between rules for each row, so timings exclude scheduling and scan
    overhead. Rejection rates are smoothed so that rules with no rejections are still ordered by cost.
    """
    nano_time = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast(
        "bigint"
    )
    sample = documents.sample(min(1.0, sample_rows / max(documents.count(), 1)), seed=0)
    tokenized = sample.select(
        text_or_empty().alias("text"), _words(text_or_empty()).alias("words")
    )
    predicates = [
        F.lit(False),
        *(rule.rejects(F.col("text"), F.col("words")) for rule in rules),
    ]
    timings = F.array(
        *(
            F.struct(predicate.alias("rejected"), nano_time.alias("at"))
            for predicate in predicates
        )
    )

    def aggregate_stats(index: int) -> Column:
        current = F.col("laps")[index]
        previous = F.col("laps")[index - 1]
        rejection_rate = (F.count_if(current["rejected"]) + 0.5) / (F.count("*") + 1)
        return F.struct(
            F.coalesce(F.avg(current["at"] - previous["at"]), F.lit(0.0)),
            rejection_rate,
        )

    rule_stats = tokenized.select(timings.alias("laps")).agg(
        F.array(*map(aggregate_stats, range(1, len(predicates)))), F.count("*")
    )
    return [
        RuleEstimate(rule, *stats) for rule, stats in zip(rules, rule_stats.first()[0])
    ]


def cascade_order(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost, the optimal order for independent filters."""
    return [
        estimate.rule
        for estimate in sorted(estimates, key=lambda estimate: -estimate.profit)
    ]


def _first_rejection(cascade: Sequence[Rule], text: Column, words: Column) -> Column:
    """Return the name of the first rule that rejects the row, or null. Later rules are not evaluated."""
    return first_match((rule.rejects(text, words), rule.name) for rule in cascade).cast(
        "string"
    )


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule. Sampling affects only the rule order, never the result."""
    cascade = cascade_order(estimate_rules(documents, rules, sample_rows))
    text = text_or_empty()
    return documents.filter(
        let(_words(text), lambda words: _first_rejection(cascade, text, words)).isNull()
    )


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = STYLE_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add quality metrics and filter results to every row, replacing input columns of the same names.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words covered by 8-grams that occur more than once;
    - ``base_failed``: whether the text has fewer than 20 words or more than 30% repeated words;
    - ``rejected_by``: ``base`` if ``base_failed``, otherwise the first of ``rules`` to reject the row,
      or null. If several rules reject it, the estimated cascade order determines which is reported;
    - ``kept``: whether the row passed every rule.
    """
    cascade = cascade_order(estimate_rules(documents, rules, sample_rows))
    text = text_or_empty()

    def build_assessment(words: Column, repeated_word_count: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": _count_word_chars(words),
            "n_symbols": _count_matches(text, SYMBOL),
            "n_dup_lines": let(_non_blank_lines(text), _count_duplicates),
            "n_repeat_words": repeated_word_count,
        }
        base_failed = (F.size(words) < MIN_WORDS) | _is_repetitive(
            repeated_word_count, F.size(words)
        )
        return F.struct(
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
            base_failed.alias("base_failed"),
            F.when(base_failed, "base")
            .otherwise(_first_rejection(cascade, text, words))
            .alias("rejected_by"),
        )

    assessment = let(
        _words(text),
        lambda words: let(
            _count_repeated_words(words), lambda count: build_assessment(words, count)
        ),
    )
    return with_struct_fields(documents, assessment).withColumn(
        "kept", F.col("rejected_by").isNull()
    )
