"""Remove boilerplate lines that appear on too many pages of the same site.

Menus and footers are frequent within a site even when they are rare in the corpus, so each line
is classified by the fraction of its own site's pages that contain it.

Only line hashes are counted, using partial aggregation. Each site's boilerplate hashes are then
joined back to its pages as one sorted array. The array does not grow with the site: its length
is bounded by the site's mean number of lines per page divided by ``max_ratio``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode_outer,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from flatcast.llm.columns import count_at_most, pack_rows, unpack_rows
from flatcast.operators.lookups import join_lookup
from flatcast.sources.workspace import materialize

MAX_RATIO = 0.05
# A line found on only one page is never boilerplate, however small the site. Otherwise the ratio applies.
MIN_PAGES = 2

_WHITESPACE_CHARS = " \t\v\f\r"
_TAG_PATTERN = "<[A-Za-z/][^<>]*>"
# HTML elements whose content is not rendered, and block-level elements that start a new line.
_HIDDEN_ELEMENTS = "script|style|template"
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre"
    "|section|table|td|th|title|tr|ul"
)


def host(url: Column | str) -> Column:
    """Extract a URL's lowercase hostname without user info or port, or null if it has none."""
    hostname = regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)",
        1,
    )
    return nullif(lower(hostname), lit(""))


def shown_lines(html: Column | str) -> Column:
    """Extract the visible text from HTML, one line per block element. Character references are not decoded."""
    hidden_pattern = rf"!--.*?(?:-->|\z)|({_HIDDEN_ELEMENTS})\b.*?(?:</\1\s*>|\z)"
    inline_tag_pattern = rf"(?!/?(?:{_BLOCK_ELEMENTS})\b)[a-z/!?][^<>]*>"
    with_block_tags = regexp_replace(
        html, f"<(?is:{hidden_pattern}|{inline_tag_pattern})", ""
    )
    return btrim(
        regexp_replace(with_block_tags, f"{_TAG_PATTERN}(?:{_TAG_PATTERN})*+", "\n"),
        lit("\n"),
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    site: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Drop lines from ``text`` that appear on more than ``max_ratio`` and at least ``min_pages`` of a site's pages.

    Adds ``n_lines`` (the original line count) and ``n_dropped_lines``. Lines are split on line feeds
    and compared after trimming whitespace. Blank lines and line order are preserved. Pages within a
    site that have the same set of lines are counted once, so duplication alone does not make their
    content boilerplate. No pages are dropped, even duplicates or those left empty. Null text stays
    null and has zero lines. Pages with a null site are treated as one site. The input is scanned twice.
    """
    packed = pack_rows(pages, site=xxhash64(site), lines=split("text", "\n"))
    joined = join_lookup(
        packed,
        _find_boilerplate_hashes(packed, max_ratio, min_pages),
        "site",
        uses="n_rows",
    )

    def is_boilerplate(line_hash: Column) -> Column:
        boilerplate_hashes = col("boilerplate")
        return get(
            boilerplate_hashes, count_at_most(boilerplate_hashes, line_hash) - 1
        ).eqNullSafe(line_hash)

    def is_content(line: Column) -> Column:
        # Bind the hash to a lambda variable so it is computed once, not at every step of the binary search.
        return ~exists(array(_line_hash(line)), is_boilerplate)

    n_lines, n_kept = (
        coalesce(array_size(name), lit(0)).cast("bigint") for name in ("lines", "kept")
    )
    cleaned = joined.withColumn("kept", F.filter("lines", is_content)).withColumns(
        {
            "text": array_join("kept", "\n"),
            "n_lines": n_lines,
            "n_dropped_lines": n_lines - n_kept,
        }
    )
    return unpack_rows(cleaned, "text", "n_lines", "n_dropped_lines")


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_WHITESPACE_CHARS)))


def _find_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return a sorted array of boilerplate line hashes for each site.

    A blank line is added to every page as a sentinel, so its count is the site's page count.
    Sites without boilerplate are included so the join knows their size, unless they have fewer than
    ``min_pages`` rows. That size, ``n_rows``, includes the duplicate pages excluded from the ratio.
    """
    blank_hash = _line_hash(lit(""))
    is_blank = col("line") == blank_hash
    hashes = array_union(
        transform(coalesce("lines", array()), _line_hash), array(blank_hash)
    )
    unique_pages = (
        pages.select("site", sort_array(hashes).alias("hashes"))
        .groupBy("site", "hashes")
        .count()
    )
    occurrences = unique_pages.select(
        "site", col("count").alias("copies"), explode_outer("hashes").alias("line")
    )
    counts = occurrences.groupBy("site", "line").agg(
        count("*").alias("count"), F.sum("copies").alias("n_rows")
    )
    counts = materialize(
        counts.filter(
            when(is_blank, col("n_rows")).otherwise(col("count")) >= min_pages
        )
    )

    site_sizes = counts.filter(is_blank).select(
        "site", col("count").alias("n_pages"), "n_rows"
    )
    line_stats = join_lookup(counts.drop("n_rows"), site_sizes, "site", uses="n_pages")
    by_site = line_stats.filter(
        is_blank | (col("count") / col("n_pages") > max_ratio)
    ).groupBy("site", "n_rows")
    boilerplate_hashes = sort_array(collect_list(when(~is_blank, col("line"))))
    return materialize(by_site.agg(boilerplate_hashes.alias("boilerplate")))
