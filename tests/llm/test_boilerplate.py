"""Test per-host boilerplate line removal against handwritten cases and the reference SQL."""

import pytest

from keepline.functions.literals import create_literal_df
from keepline.llm import jobs
from keepline.llm.dedup.boilerplate import remove_boilerplate
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import with_clashing_columns


def run_boilerplate_removal(spark, pages, **options) -> list[tuple]:
    pages_df = create_literal_df(
        spark,
        [(n, *page) for n, page in enumerate(pages)],
        "n int, url string, text string",
    )
    result_df = remove_boilerplate(with_clashing_columns(pages_df), "url", **options)
    return [
        row[1:]
        for row in collect_sorted_rows(
            result_df, "n", "text", "n_lines", "n_removed_lines"
        )
    ]


def test_detects_boilerplate_per_host(spark):
    small_host_pages = [
        (f"https://user@Small.example:80/{n}?x=y", f"menu\n\nstory {n}\n menu\r")
        for n in range(3)
    ]
    large_host_pages = [
        (f"http://large.example/{n}", "menu\nmenu" if n < 3 else None) for n in range(6)
    ]
    tiny_host_pages = [("tiny", "menu")] * 2
    assert run_boilerplate_removal(
        spark, small_host_pages + large_host_pages + tiny_host_pages, ratio=0.5
    ) == [
        *((f"\nstory {n}", 4, 2) for n in range(3)),
        *[("menu\nmenu", 2, 0)] * 3,
        *[(None, 0, 0)] * 3,
        *[("menu", 1, 0)] * 2,
    ]


def test_null_urls_share_one_host_and_long_pages_are_not_truncated(
    spark, without_broadcasts
):
    long_page = "\n".join(f"line {n}" for n in range(50_000))
    pages = [
        (None, "footer"),
        (None, "footer"),
        (None, f"{long_page}\nfooter"),
        (None, ""),
    ]
    assert run_boilerplate_removal(spark, pages) == [
        ("", 1, 1),
        ("", 1, 1),
        (long_page, 50_001, 1),
        ("", 1, 0),
    ]


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    assert run_boilerplate_removal(spark, []) == []
    with pytest.raises(ValueError, match="ratio"):
        run_boilerplate_removal(spark, [], ratio=0)


def test_job_matches_reference_sql(spark, medium_shop):
    result_df = jobs.texts_without_boilerplate(spark, medium_shop)
    assert_matches_sql(result_df, medium_shop, "texts_without_boilerplate")
    assert not result_df.filter("n_removed_lines > 0").isEmpty()
