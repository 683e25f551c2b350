"""Array and string expressions whose cost is near-linear in document length."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK = 256
index_range = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is reused in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def numbers_below(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregates, so element ``i`` combines the values before index ``i``.

    Every append copies the array, so results are accumulated in blocks and then concatenated.
    """

    def append(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value).cast("int")))

    def scan(items: Column) -> Column:
        def append_block(acc: Column, block_index: Column) -> Column:
            block_items = F.slice(items, block_index * SCAN_BLOCK + 1, SCAN_BLOCK)
            block_results = F.aggregate(
                block_items, F.array(F.element_at(acc, -1)), append
            )
            return F.concat(acc, F.slice(block_results, 2, SCAN_BLOCK))

        return F.aggregate(
            numbers_below(F.ceil(F.size(items) / SCAN_BLOCK)),
            F.array(F.lit(0)),
            append_block,
        )

    return let(values, scan)


def find_matches(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match is a struct of ``start`` and ``end`` (code points, end exclusive), the matched ``value``,
    and ``before``, the text between the previous match and this one.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(segment_lengths, add),
            lambda ends: F.transform(
                values,
                lambda value, i: F.struct(
                    (ends[i + 1] - F.length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    gaps[i].alias("before"),
                ),
            ),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` before each span, then the overall maximum. Spans must be sorted by start."""
    return prefix_scan(spans["end"], F.greatest)


def with_substring_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a ``(start, end)`` function that slices ``text`` without rescanning from the beginning."""

    def make_slicer(chunks: Column) -> Callable[[Column, Column], Column]:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                F.floor(position / index_range).cast("int") for position in (start, end)
            )
            chunk_text = F.array_join(
                F.transform(
                    F.sequence(first_chunk, last_chunk), lambda i: F.get(chunks, i)
                ),
                "",
            )
            return F.substring(chunk_text, start % index_range + 1, end - start)

        return slice_text

    chunked = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{index_range}}}+"), 0)
    return let(chunked, lambda chunks: body(make_slicer(chunks)))
