"""Conversation threading based on quoted text, as found in email and forum replies.

Lines starting with ``>`` are quotations, with one nesting level per marker. Each level is normalised,
hashed and matched against the hashes of earlier messages' unquoted text. The best match is the
message's parent. Only DataFrame functions are used, and matching operates on hashes alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepline.llm.support.expressions import let
from keepline.llm.support.frames import (
    digest,
    pack_rows,
    materialize_with_conf,
    materialize_and_clean_up,
    task_count,
    text_or_empty,
    unpack_rows,
)
from keepline.operators.ranking import RangePartitionedOrder

MIN_SENTENCE_CHARS = 24
MESSAGES_PER_BUCKET = 1_000_000
TURNS_PER_CHAT = 64

_QUOTE_PREFIX = r"^(?:[ \t]*+>)++"
# Attribution lines that email clients insert before a quotation, in English, German, French and Spanish.
_ATTRIBUTION = r"(wrote|writes|schrieb[^:]{0,120}|a écrit|escribió) ?:\s*$"
_SENTENCE_END = r"(?<=[.!?])\s++|\n[^\S\n]*+\n"
_BY_SENTENCE = 1
_BY_WHOLE_TEXT = 2
_BY_TEXT_AND_ITS_QUOTE = 3


def _split_by_quote_depth(text: Column) -> Column:
    """Return the ``text`` at each quote ``depth``: unquoted text at 0, then deeper levels that contain words.

    Lines at other depths are replaced by a paragraph break, and attribution lines are dropped.
    """

    def parse_line(line: Column) -> Column:
        depth = F.regexp_count(F.regexp_extract(line, _QUOTE_PREFIX, 0), F.lit(">"))
        return F.struct(
            depth.alias("depth"),
            F.regexp_replace(line, f"{_QUOTE_PREFIX} ?", "").alias("text"),
        )

    def build_level(lines: Column, depth: Column) -> Column:
        def extract_text(line: Column, i: Column) -> Column:
            next_line = F.get(
                lines,
                i + F.when(F.trim(F.get(lines, i + 1)["text"]) == "", 2).otherwise(1),
            )
            is_attribution = (next_line["depth"] > depth) & line["text"].rlike(
                _ATTRIBUTION
            )
            return (
                F.when(
                    line["depth"] != depth,
                    F.when(F.get(lines, i - 1)["depth"] == depth, ""),
                )
                .when(is_attribution, None)
                .otherwise(line["text"])
            )

        return F.struct(
            depth.alias("depth"),
            F.array_join(F.transform(lines, extract_text), "\n").alias("text"),
        )

    def group_by_depth(lines: Column) -> Column:
        depths = F.sort_array(F.array_union(F.array(F.lit(0)), lines["depth"]))
        levels = F.transform(depths, lambda depth: build_level(lines, depth))
        return F.filter(
            levels,
            lambda level: (level["depth"] == 0) | level["text"].rlike(r"[\p{L}\p{N}]"),
        )

    return let(F.transform(F.split(text, r"\r?\n"), parse_line), group_by_depth)


def _normalise_text(text: Column) -> Column:
    """Reduce text to lowercase words so that matching ignores case, punctuation and line wrapping."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def _hash_passages(level: Column, next_level: Column, by_sentence: Column) -> Column:
    """Return the hash keys for one quote level, each with its match ``strength`` and length in ``chars``."""

    def build_passage(key: Column, strength: int, normalised: Column) -> Column:
        fields = (
            level["depth"].alias("depth"),
            F.lit(strength).alias("strength"),
            F.length(normalised).alias("chars"),
        )
        return F.struct(key.alias("key"), *fields)

    def hash_full_text(normalised: Column) -> Column:
        with_quote = build_passage(
            F.xxhash64(normalised, _normalise_text(next_level["text"])),
            _BY_TEXT_AND_ITS_QUOTE,
            normalised,
        )
        passages = F.array(
            build_passage(F.xxhash64(normalised), _BY_WHOLE_TEXT, normalised),
            F.when(next_level.isNotNull(), with_quote),
        )
        return F.filter(passages, lambda passage: passage["chars"] > 0)

    sentences = F.array_distinct(
        F.transform(F.split(level["text"], _SENTENCE_END), _normalise_text)
    )
    sentence_passages = F.transform(
        F.filter(sentences, lambda sentence: F.length(sentence) >= MIN_SENTENCE_CHARS),
        lambda sentence: build_passage(
            F.xxhash64(F.lit(_BY_SENTENCE), sentence), _BY_SENTENCE, sentence
        ),
    )
    return F.concat(
        let(_normalise_text(level["text"]), hash_full_text),
        F.when(by_sentence, sentence_passages).otherwise(F.array()),
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Return each distinct message's sort key (``order``), ``row`` without quotations, and hashed ``passages``."""
    sort_key = F.struct(
        "sent_at", "message_id", digest(text_or_empty()).alias("digest")
    )
    levels = F.col("levels")
    unquoted_text = F.btrim(
        F.regexp_replace(levels[0]["text"], r"\n{3,}", "\n\n"), F.lit(" \t\n")
    )
    passages = F.transform(
        levels,
        lambda level, i: _hash_passages(
            level, F.get(levels, i + 1), by_sentence=i <= 1
        ),
    )
    return (
        pack_rows(
            messages, order=sort_key, levels=_split_by_quote_depth(text_or_empty())
        )
        .select(
            "order",
            F.col("row").withField("text", unquoted_text).alias("row"),
            F.flatten(passages).alias("passages"),
        )
        .dropDuplicates(["order"])
    )


def _with_position(messages: DataFrame) -> DataFrame:
    parsed = materialize_with_conf(_parse_messages(messages))
    return (
        RangePartitionedOrder(parsed, ["order"])
        .with_rank(parsed, "position")
        .drop("order")
    )


def _find_parents(messages: DataFrame, bucket_size: int) -> DataFrame:
    """Map the ``position`` of each message that quotes a known passage to its ``parent`` position.

    A passage is attributed to the latest earlier message that contains it unquoted. To avoid skew,
    this as-of join runs within buckets of consecutive messages (``era``), with one row per passage
    and bucket carrying the latest position forward. Even a passage that appears in a third of all
    messages is therefore distributed across many tasks.
    """
    depth = F.col("depth")
    bucket = F.floor(F.col("position") / bucket_size)
    occurrences = messages.select("position", bucket.alias("era"), F.inline("passages"))

    latest_source = F.max(F.when(depth == 0, F.col("position")))
    bucket_window = (
        Window.partitionBy("key", "era")
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_buckets_window = (
        Window.partitionBy("key")
        .orderBy("era")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_sources = (
        occurrences.groupBy("key", "era")
        .agg(latest_source.alias("last"))
        .select(
            "key", "era", F.max("last").over(prior_buckets_window).alias("before_era")
        )
        .dropna()
    )
    candidates = (
        occurrences.withColumn("in_era", latest_source.over(bucket_window))
        .filter(depth > 0)
        .join(prior_sources, ["key", "era"], "left")
        .groupBy(
            "position", "depth", F.coalesce("in_era", "before_era").alias("parent")
        )
        .agg(F.max("strength").alias("strength"), F.sum("chars").alias("chars"))
        .dropna()
    )
    ranking_key = F.struct(-depth, "strength", "chars", "parent")
    return candidates.groupBy("position").agg(
        F.max_by("parent", ranking_key).alias("parent")
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Find each reply's ``root`` and ``reply_depth`` by pointer doubling, in O(log depth) iterations."""
    pointers = materialize_with_conf(
        parents.select(
            "position", F.col("parent").alias("root"), F.lit(1).alias("reply_depth")
        )
    )
    pointers = pointers.withColumn("arrived", F.lit(False))
    while not (unresolved := pointers.filter(~F.col("arrived"))).isEmpty():
        ancestors = pointers.toDF("root", "further", "steps", "arrived_above")
        updated = unresolved.join(ancestors, "root", "left").select(
            "position",
            F.coalesce("further", "root"),
            F.col("reply_depth") + F.coalesce("steps", F.lit(0)),
            F.coalesce("arrived_above", F.lit(True)),
        )
        pointers = materialize_with_conf(pointers.filter("arrived").union(updated))
    return pointers.drop("arrived")


def _build_reply_threads(numbered: DataFrame) -> DataFrame:
    """Return each reply's ``position`` with its ``parent``, ``root``, ``reply_depth`` and ``turn``."""
    total = numbered.count()
    parents = materialize_with_conf(
        _find_parents(
            numbered,
            total // task_count(numbered.sparkSession, total, MESSAGES_PER_BUCKET) + 1,
        )
    )
    replies = materialize_with_conf(parents.join(_find_roots(parents), "position"))
    return RangePartitionedOrder(replies, ["position"], ["root"]).with_rank(
        replies, "turn"
    )


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link rows of ``message_id``, ``sent_at`` (any sortable type) and ``text`` into conversation threads.

    Quotations are stripped from ``text`` and the following columns are added, replacing input
    columns of the same names:

    - ``parent_id``: the earlier message being quoted, or null. The shallowest matching quote level is
      used, so a reply to a missing message is linked to its grandparent. A match on the full text and
      its nested quotation ranks highest, followed by the full text alone, then individual sentences
      from the first quote level. Ties resolve to the latest message;
    - ``conversation_id`` and ``reply_depth``: the id of the thread's root message and the distance to it;
    - ``turn``: the zero-based chronological index in the conversation, always greater than the parent's.

    Null text is treated as empty. Null timestamps sort first, and ties are broken by id. Rows are
    deduplicated on id, timestamp and text. Messages with a null id are linked like any other.
    """
    numbered = materialize_and_clean_up(_with_position, messages)
    ids = numbered.select("position", "row.message_id")
    replies = materialize_and_clean_up(_build_reply_threads, numbered)
    replies = replies.join(ids.toDF("parent", "parent_id"), "parent").join(
        ids.toDF("root", "root_id"), "root"
    )
    return unpack_rows(
        numbered.join(replies, "position", "left"),
        "parent_id",
        F.when(F.col("root").isNull(), F.col("row.message_id"))
        .otherwise(F.col("root_id"))
        .alias("conversation_id"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("reply_depth", "turn")),
    )


def build_chats(
    linked_messages: DataFrame, max_turns: int = TURNS_PER_CHAT
) -> DataFrame:
    """Collect linked messages into an ordered list of ``role`` and ``content`` per ``conversation_id`` and ``part``.

    Conversations longer than ``max_turns`` are split into multiple parts to bound the row size.
    """
    message = F.struct("role", F.col("text").alias("content")).alias("message")
    sorted_messages = F.sort_array(F.collect_list(F.struct("turn", message)))["message"]
    part = F.floor(F.col("turn") / max_turns).alias("part")
    return linked_messages.groupBy("conversation_id", part).agg(
        sorted_messages.alias("messages")
    )
