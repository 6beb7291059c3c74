"""Tests for per-site boilerplate removal against a Python reference implementation."""

from collections import Counter

import pytest

from flatcast.llm.boilerplate import drop_boilerplate_lines, host, shown_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_df,
    make_edge_case_documents,
    generate_text,
    collect_records,
)
from tests.support import evaluate_expression, max_partition_size


def reference_remove_boilerplate(rows, max_ratio, min_pages):
    def split_lines(text):
        return [] if text is None else text.split("\n")

    distinct_pages = {
        (site, frozenset(line.strip() for line in split_lines(text)) - {""})
        for _, text, _, site in rows
    }
    pages_per_site = Counter(site for site, _ in distinct_pages)
    pages_per_line = Counter(
        (site, line) for site, page in distinct_pages for line in page
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if key[1] and n >= min_pages and n / pages_per_site[key[0]] > max_ratio
    }
    for doc_id, text, _, site in rows:
        content_lines = [
            line
            for line in split_lines(text)
            if (site, line.strip()) not in boilerplate
        ]
        yield doc_id, text and "\n".join(content_lines), len(split_lines(text)), len(
            split_lines(text)
        ) - len(content_lines)


@pytest.mark.parametrize("large", [False, True])
def test_detects_boilerplate_per_site(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    menu = "\n".join(f"item {n}" for n in range(37))
    rows = [
        (
            n,
            f"{menu}\n\n{generate_text(n, 5)}\nfifth {n % 5}\nquarter {n % 4}\n  item 3\r",
            "en",
            "a",
        )
        for n in range(94)
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, 5)}\n{'item 1' if n < 3 else ''}\nfooter",
            "en",
            None,
        )
        for n in range(30)
    ]
    rows += [
        (200, "echo\n" * 9, "en", "tiny"),
        *[(300, "all\ncopied", "en", "copies")] * 4,
        *make_edge_case_documents(),
    ]
    cleaned = collect_records(
        drop_boilerplate_lines(
            create_df(spark, rows), "source", max_ratio=0.2, min_pages=3
        )
    )
    actual = Counter(
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped_lines"])
        for row in cleaned
    )
    assert actual == Counter(reference_remove_boilerplate(rows, 0.2, 3))
    assert (0, f"\n{generate_text(0, 5)}\nfifth 0", 42, 39) in actual and (
        100,
        f"{generate_text(0, 5)}\nitem 1",
        3,
        1,
    ) in actual
    assert_extra_columns_preserved(cleaned)


def test_default_thresholds_remove_boilerplate_from_small_sites(spark):
    counts_by_site = {
        "two": (2, 2),
        "three": (3, 3),
        "over the ratio": (39, 2),
        "at the ratio": (40, 2),
    }
    rows = [
        (n, f"only {n}" + "\nfooter" * (n < n_footers), "en", site)
        for site, (n_pages, n_footers) in counts_by_site.items()
        for n in range(n_pages)
    ]
    cleaned_df = drop_boilerplate_lines(create_df(spark, rows), "source").select(
        "source", "doc_id", "text"
    )
    expected = [
        (site, n, text if site == "at the ratio" else f"only {n}")
        for n, text, _, site in rows
    ]
    assert sorted(cleaned_df.collect()) == sorted(expected)


def test_duplicate_pages_count_once(spark):
    rows = [(n, "story\nfooter", "en", "a") for n in range(60)] + [
        (60, "other\nfooter", "en", "a")
    ]
    rows += [
        (61, " story\n\nfooter", "en", "a"),
        *[(62, "story\nfooter", "en", "b")] * 6,
    ]
    cleaned_df = drop_boilerplate_lines(create_df(spark, rows), "source").select(
        "source", "text"
    )
    expected = {
        ("a", "story"): 60,
        ("a", "other"): 1,
        ("a", " story\n"): 1,
        ("b", "story\nfooter"): 6,
    }
    assert Counter(cleaned_df.collect()) == expected


def test_large_site_of_duplicates_does_not_skew_partitions(
    spark, without_skew_handling
):
    rows = [(n, "copied", "en", "large") for n in range(600)]
    rows += [(n, f"only {n}\nfooter", "en", "small") for n in range(600, 608)]
    cleaned_df = drop_boilerplate_lines(create_df(spark, rows, partitions=20), "source")
    assert cleaned_df.filter("text = 'copied'").count() == 600
    assert max_partition_size(cleaned_df) < 400


def test_large_site_without_boilerplate_does_not_skew_partitions(
    spark, without_skew_handling
):
    rows = [(n, f"only {n}", "en", "large") for n in range(600)]
    rows += [(n, f"only {n}\nfooter", "en", "small") for n in range(600, 608)]
    cleaned_df = drop_boilerplate_lines(create_df(spark, rows, partitions=20), "source")
    assert sorted(cleaned_df.select("doc_id", "text").collect()) == [
        (n, f"only {n}") for n in range(608)
    ]
    assert max_partition_size(cleaned_df) < 400


def test_extracts_host_from_url(spark):
    urls = [
        "HTTP://me:pw@WWW.Site.example:80/a b?c",
        "https://[::1]/",
        "//x.example#a",
        "no address",
        None,
    ]
    assert evaluate_expression(spark, host, urls) == [
        "www.site.example",
        "[::1]",
        "x.example",
        None,
        None,
    ]


def test_converts_html_blocks_to_lines(spark):
    page = '<!DOCTYPE html><script>t="</p>"</script><li><a href="/">Home</a></li><!-- a --><P>1 < <b>2</b><br>x'
    pages = [page, f"a{'<br>' * 50_000}b", "<style>open", "", None]
    assert evaluate_expression(spark, shown_lines, pages) == [
        "Home\n1 < 2\nx",
        "a\nb",
        "",
        "",
        None,
    ]
