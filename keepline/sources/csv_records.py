"""Parallel record boundary detection for large multiline CSV files.

A task that starts mid-file cannot know whether it is inside a quoted value, so each line's ending
quote state is computed for both starting states: ``if_closed`` and ``if_open``. Window functions
propagate the state within each split, and one summary row per split propagates it across the file.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from keepline.functions.csv_text import ends_in_quotes
from keepline.sources.scratch import materialize


def _with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add a global ``line_no``, plus ``split_no`` (the split's first line) and ``header_no`` (the file's header)."""
    line, row_id = F.col("line"), F.col("place")
    # Materialize the lines, because a second scan might use different split boundaries.
    lines_df = materialize(
        text_df.select(
            "*",
            F.col("_metadata.file_path").alias("file", metadata={}),
            F.col("_metadata.file_block_start").alias("split_start", metadata={}),
            F.monotonically_increasing_id().alias("place"),
            ends_in_quotes(line, starts_in_quotes=False).alias("if_closed"),
            ends_in_quotes(line, starts_in_quotes=True).alias("if_open"),
            (line != "").alias("has_text"),
        )
    )
    first_nonempty_id = F.min(F.when(F.col("has_text"), row_id))
    splits_df = materialize(
        lines_df.groupBy("file", "split_start")
        .agg(
            F.count("*").alias("size"),
            F.min(row_id).alias("base"),
            first_nonempty_id.alias("first_text"),
        )
        .withColumn(
            "split_no",
            F.sum("size").over(Window.orderBy("file", "split_start")) - F.col("size"),
        )
        .withColumn("shift", F.col("split_no") - F.col("base"))
        .withColumn(
            "header_no",
            F.min(F.col("first_text") + F.col("shift")).over(
                Window.partitionBy("file")
            ),
        )
    )
    return lines_df.join(F.broadcast(splits_df), ["file", "split_start"]).withColumn(
        "line_no", row_id + F.col("shift")
    )


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``if_closed`` and ``if_open`` relative to the quote state at the start of the window, not of each row.

    Each row preserves the state, toggles it, or resets it to a fixed value. The current state is
    therefore the last reset value, with all subsequent toggles applied.
    """
    if_closed = F.col("if_closed")
    if_open = F.col("if_open")
    toggled = F.col("flipped")
    reset_state = F.last(
        F.when(if_closed == if_open, if_closed != toggled), ignorenulls=True
    ).over(window)
    start_states = {"if_closed": False, "if_open": True}
    return (
        df.withColumn("flipped", F.count_if(if_closed & ~if_open).over(window) % 2 == 1)
        .withColumns(
            {
                name: F.coalesce(reset_state, F.lit(state)) != toggled
                for name, state in start_states.items()
            }
        )
        .drop("flipped")
    )


def _find_multiline_records(lines_df: DataFrame, source_path: str) -> DataFrame:
    """Map each ``line_no`` in a multiline record to ``record_no``, the record's first line number."""
    split_keys = ["header_no", "split_no"]
    state_cols = ["if_closed", "if_open"]
    split_window = Window.partitionBy(*split_keys).orderBy("line_no")
    file_window = Window.partitionBy("header_no").orderBy("split_no")

    line_states_df = _propagate_quote_state(
        lines_df.filter(F.col("if_closed") | ~F.col("if_open")).select(
            *split_keys, "line_no", *state_cols
        ),
        split_window,
    )
    end_states_df = line_states_df.groupBy(*split_keys).agg(
        *(F.max_by(name, "line_no").alias(name) for name in state_cols)
    )
    start_states_df = _propagate_quote_state(end_states_df, file_window).select(
        *split_keys, F.lag("if_closed", 1, False).over(file_window).alias("starts_open")
    )
    transitions_df = materialize(
        line_states_df.join(F.broadcast(materialize(start_states_df)), split_keys)
        .withColumn(
            "is_open",
            F.when(F.col("starts_open"), F.col("if_open")).otherwise(
                F.col("if_closed")
            ),
        )
        .withColumn(
            "was_open", F.coalesce(F.lag("is_open").over(split_window), "starts_open")
        )
        .filter(F.col("is_open") != F.col("was_open"))
        .select(*split_keys, "line_no", "is_open")
    )

    next_transitions_df = transitions_df.groupBy(*split_keys).agg(
        F.lead(F.min("line_no")).over(file_window).alias("next_turn")
    )
    unclosed_quote_error = F.raise_error(
        F.lit(f"a file of {source_path} leaves a quote open")
    )
    return materialize(
        transitions_df.join(next_transitions_df, split_keys)
        .withColumn(
            "last_no", F.coalesce(F.lead("line_no").over(split_window), "next_turn")
        )
        .filter("is_open")
        .select(
            F.col("line_no").alias("record_no"),
            F.explode(
                F.sequence("line_no", F.coalesce("last_no", unclosed_quote_error))
            ).alias("line_no"),
        )
    )


def assemble_records(text_df: DataFrame, source_path: str) -> DataFrame:
    """Reassemble the ``line`` column of a file scan so that each row contains one complete CSV record.

    Headers and empty lines between records are dropped. Other columns are preserved and must be
    constant within a file. ``source_path`` is used in error messages.
    """
    passthrough_cols = [name for name in text_df.columns if name != "line"]
    lines_df = _with_line_numbers(text_df)
    multiline_index_df = _find_multiline_records(lines_df, source_path)
    lines_df = lines_df.select(*passthrough_cols, "header_no", "line_no", "line")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    assembled_df = (
        lines_df.join(multiline_index_df, "line_no")
        .groupBy(*passthrough_cols, "header_no", "record_no")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    records_df = (
        lines_df.join(multiline_index_df, "line_no", "anti")
        .withColumnRenamed("line_no", "record_no")
        .unionByName(assembled_df)
    )
    return records_df.filter(
        (F.col("record_no") > F.col("header_no")) & (F.col("line") != "")
    ).select(*text_df.columns)
