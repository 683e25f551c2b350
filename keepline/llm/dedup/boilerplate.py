"""Remove boilerplate lines, such as menus and footers, that repeat across a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepline.llm.support.expressions import let
from keepline.llm.support.frames import (
    pack_rows,
    salted_join,
    materialize_with_conf,
    unpack_rows,
)
from keepline.operators.lookup import Lookup

BOILERPLATE_RATIO = 0.1
MIN_PAGES = 3
_WHITESPACE = " \t\r"


def extract_host(site: Column) -> Column:
    """Extract the lowercase host from a URL. Other values are used as host names unchanged; null becomes ``""``."""
    site = F.coalesce(site.cast("string"), F.lit(""))
    url_host = F.regexp_extract(
        site, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)", 1
    )
    return F.when(url_host != "", F.lower(url_host)).otherwise(site)


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line. Return null for blank lines, which are only formatting."""
    trimmed = F.btrim(line, F.lit(_WHITESPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def find_boilerplate_lines(
    pages_df: DataFrame, site_col: str, ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host``, ``line`` hash and page ``share`` of lines on more than ``ratio`` of a host's pages.

    Line and page counts come from a single scan: each page also emits one null sentinel line, whose
    count is the host's page total. Only hashes are shuffled, after map-side aggregation.
    """
    line_hashes = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _line_hash)
    line_hash = F.explode(F.array_union(line_hashes, F.array(F.lit(None))))
    counts_df = (
        pages_df.select(
            extract_host(F.col(site_col)).alias("host"), line_hash.alias("line")
        )
        .groupBy("host", "line")
        .count()
    )
    counts_df = materialize_with_conf(counts_df.filter(F.col("count") >= min_pages))
    host_totals_df = counts_df.filter(F.col("line").isNull()).select(
        "host", F.col("count").alias("host_pages")
    )
    return (
        salted_join(
            counts_df.filter(F.col("line").isNotNull()),
            host_totals_df,
            ["host"],
            spread="line",
        )
        .select("host", "line", (F.col("count") / F.col("host_pages")).alias("share"))
        .filter(F.col("share") > ratio)
    )


def remove_boilerplate(
    pages_df: DataFrame,
    site_col: str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``ratio`` of the host's pages.

    ``site_col`` names a column of URLs or host names. A line must also appear on at least ``min_pages``
    pages, so that small sites do not lose all their content. Every row is returned with the cleaned
    ``text``, ``n_lines`` (before cleaning) and ``n_removed_lines``, overwriting any such input columns.

    Every row counts as a page, including empty and duplicate rows. Rows without a site are grouped
    as one host. Null text stays null and has zero lines. Blank lines and lines exactly at the ratio
    are retained.
    """
    if not 0 < ratio <= 1:
        raise ValueError(
            f"the boilerplate ratio must be above 0 and at most 1, not {ratio}"
        )
    # Each host's collected list is bounded by its mean lines per page divided by the ratio.
    lines_by_host = find_boilerplate_lines(
        pages_df, site_col, ratio, min_pages
    ).groupBy("host")
    boilerplate_df = materialize_with_conf(
        lines_by_host.agg(F.collect_list("line").alias("boilerplate"))
    )
    joined_df = Lookup(boilerplate_df, ["host"]).join(
        pack_rows(pages_df, host=extract_host(F.col(site_col))), "left"
    )

    def filter_lines(lines: Column, line_hashes: Column) -> Column:
        return let(
            F.array_intersect(line_hashes, "boilerplate"),
            lambda matches: F.filter(
                lines,
                lambda _, i: ~F.array_contains(matches, line_hashes[i]).eqNullSafe(
                    True
                ),
            ),
        )

    def build_result(lines: Column, retained_lines: Column) -> Column:
        return F.struct(
            F.array_join(retained_lines, "\n").alias("text"),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
            F.coalesce(F.array_size(lines) - F.array_size(retained_lines), F.lit(0))
            .cast("bigint")
            .alias("n_removed_lines"),
        )

    def clean_page(lines: Column) -> Column:
        retained_lines = let(
            F.transform(lines, _line_hash),
            lambda line_hashes: filter_lines(lines, line_hashes),
        )
        return let(retained_lines, lambda retained: build_result(lines, retained))

    return unpack_rows(
        joined_df.withColumn("result", let(F.split("row.text", "\n"), clean_page)),
        "result.*",
    )
