"""Tests for removing boilerplate lines shared across many sites."""

import pytest

from changeflow.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.helpers import assert_rows, create_df
from tests.llm.corpus import documents


def run_strip_boilerplate(spark, rows, **options):
    docs = remove_boilerplate(documents(spark, rows), min_sites=3, **options)
    return docs.select("doc_id", "text", "n_removed_lines")


def test_counts_distinct_sites_not_occurrences(spark):
    same_site_rows = [(doc_id, "header\nmenu", "a") for doc_id in range(10, 20)]
    rows = [
        (1, " menu\r\n\nstory\nmenu", "b"),
        (2, "Menu\n\nmenu\n", None),
        (3, "header", "b"),
    ]
    expected = [(1, "\nstory", 2), (2, "Menu\n\n", 1), (3, "header", 0)]
    expected += [(doc_id, "header", 1) for doc_id, *_ in same_site_rows]
    assert_rows(run_strip_boilerplate(spark, same_site_rows + rows), expected)


def test_keep_first_preserves_lines_in_first_document(spark):
    rows = [(5, "story", "a"), (-2, "story\nstory", "b"), (None, "story", "c")]
    expected = [(5, "", 1), (-2, "story\nstory", 0), (None, "", 1)]
    assert_rows(run_strip_boilerplate(spark, rows, keep_first=True), expected)


def test_rows_with_duplicate_ids_are_cleaned_independently(spark):
    rows = [
        (1, "menu\nx", "a"),
        (1, "y\nmenu", "b"),
        (1, "y\nmenu", "c"),
        (2, None, "a"),
    ]
    assert_rows(
        run_strip_boilerplate(spark, rows),
        [(1, "x", 1), (1, "y", 1), (1, "y", 1), (2, None, 0)],
    )


def test_removes_all_boilerplate_from_long_document(spark):
    content_lines = [f"line {i}" for i in range(50_000)]
    rows = [
        (0, "\nmenu\n".join(content_lines), "a"),
        (1, "menu", "b"),
        (2, "menu", "c"),
    ]
    assert_rows(
        run_strip_boilerplate(spark, rows),
        [(0, "\n".join(content_lines), 49_999), (1, "", 1), (2, "", 1)],
    )


@pytest.mark.usefixtures("without_broadcast")
def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [1, *range(590, 611), 2000]
    rows = [
        (count, count * 10**6 + site, site)
        for count in site_counts
        for site in range(count)
    ]
    lines_df = create_df(spark, "line_hash long, site_hash long, doc_id long", rows * 2)
    expected = [(count, 0) for count in site_counts if count >= 600]
    assert_rows(
        find_boilerplate_lines(lines_df, min_sites=600, sketch_bits=7), expected
    )
