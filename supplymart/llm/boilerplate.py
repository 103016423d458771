"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and cookie notices."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplymart.operators.joins import skew_aware_join
from supplymart.sources.scratch import materialize

BOILERPLATE_RATIO = 0.01
SITEWIDE_RATIO = 0.05
MIN_PAGES = 5


def strip_boilerplate(
    pages: DataFrame,
    host: Column,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `ratio` of the host's pages and on at least `min_pages`.

    `host` is any expression, such as a source column or `try_parse_url(url, 'HOST')`. `min_pages` protects small hosts,
    where a single page exceeds the ratio. Lines are split on line feeds and compared after trimming spaces, tabs and
    carriage returns. A line counts once per page, blank lines are always kept, and the ratio threshold is exclusive.
    Every row counts as a page, including duplicates and rows with null text. Pages with a null host are unchanged,
    null text stays null, and a page containing only boilerplate is kept with empty text. All rows and columns are
    preserved; empty input gives empty output. Invalid UTF-8 bytes are replaced with U+FFFD.

    Duplicate articles also repeat lines, which should be kept. A page counts as a duplicate if frequent lines make up
    more than half of its bytes. A line is kept if at least half of its pages are duplicates and the remaining pages do
    not meet the thresholds. Lines on more than SITEWIDE_RATIO of the host's pages never get this exemption and are
    excluded from a page's byte count.
    """
    wrapped = pages.select(host.alias("host"), F.struct("*").alias("page"))
    boilerplate_by_host = _find_boilerplate_by_host(
        pages.select(host.alias("host"), "text"), ratio, min_pages
    )
    joined = skew_aware_join(
        wrapped,
        boilerplate_by_host,
        "host",
        "left",
        salt_by=["page.doc_id", "page.text"],
    )

    text = F.col("page.text")
    is_boilerplate = F.arrow_udf(_is_boilerplate, "array<boolean>")(
        _hash_lines(text), F.col("boilerplate")
    )
    content_lines = F.zip_with(
        F.split(text, "\n"),
        is_boilerplate,
        lambda line, should_drop: F.when(~should_drop, line),
    )
    cleaned = joined.select("page", F.array_join(content_lines, "\n").alias("cleaned"))
    return cleaned.select(
        F.col("page").withField("text", F.col("cleaned")).alias("page")
    ).select("page.*")


def _trimmed_lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))


def _hash_lines(text: Column) -> Column:
    """Return a 64-bit hash of (host, line) for each line, or null for a blank line."""
    return F.transform(
        _trimmed_lines(text), lambda line: F.when(line != "", F.xxhash64("host", line))
    )


def _find_boilerplate_by_host(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Return each `host` with its `boilerplate` line hashes.

    A host has fewer than (mean lines per page / `ratio`) such hashes, regardless of its size.
    Only hashes and sizes are shuffled, and a host's lines are distributed across all tasks.
    """
    if not 0 < ratio <= 1:
        raise ValueError("the ratio must be above 0 and at most 1")

    def is_frequent(count_column: str) -> Column:
        return (F.col(count_column) >= min_pages) & (
            F.col(count_column) / F.col("total") > ratio
        )

    summaries = _summarize_pages(pages.filter(F.col("host").isNotNull()))
    host_totals = materialize(
        summaries.groupBy("host").agg(F.count("*").alias("total")), "hosts"
    )
    with_page_size = summaries.withColumn(
        "page_size", F.aggregate("lines.size", F.lit(0), lambda acc, size: acc + size)
    )
    lines = with_page_size.select("host", "page", "page_size", F.inline("lines"))
    line_counts = lines.groupBy("host", "line").agg(F.count("*").alias("pages"))
    repeated_lines = materialize(
        line_counts.filter(F.col("pages") >= min_pages), "lines"
    )
    frequent_lines = skew_aware_join(repeated_lines, host_totals, "host").filter(
        is_frequent("pages")
    )
    frequent_lines = materialize(
        frequent_lines.withColumn(
            "is_sitewide", F.col("pages") / F.col("total") > SITEWIDE_RATIO
        ),
        "lines",
    )

    occurrences = skew_aware_join(
        lines, frequent_lines, ["host", "line"], salt_by=["page"]
    ).withColumn("is_copy", _is_duplicate_page())
    line_stats = occurrences.groupBy(*frequent_lines.columns).agg(
        F.count_if(~F.col("is_copy")).alias("originals")
    )
    boilerplate = line_stats.filter(
        F.col("is_sitewide")
        | is_frequent("originals")
        | (2 * F.col("originals") > F.col("pages"))
    )
    return materialize(
        boilerplate.groupBy("host").agg(F.collect_list("line").alias("boilerplate")),
        "boilerplate",
    )


def _summarize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's `host`, a unique `page` id, and the hash and `size` of each of its distinct `lines`."""
    lines = F.transform(
        F.array_remove(F.array_distinct(_trimmed_lines(F.col("text"))), ""),
        lambda line: F.struct(
            F.xxhash64("host", line).alias("line"), F.octet_length(line).alias("size")
        ),
    )
    summaries = pages.select(
        "host", F.monotonically_increasing_id().alias("page"), lines.alias("lines")
    )
    return materialize(summaries, "outlines")


def _is_duplicate_page() -> Column:
    """Check whether a page's frequent lines make up more than half of its bytes, excluding sitewide lines."""

    def sum_line_sizes(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("size")).otherwise(0)).over(
            Window.partitionBy("page")
        )

    return 2 * sum_line_sizes(~F.col("is_sitewide")) > F.col(
        "page_size"
    ) - sum_line_sizes(F.col("is_sitewide"))


def _is_boilerplate(keys: pa.Array, boilerplate: pa.Array) -> pa.Array:
    """Flag boilerplate lines with a hash lookup, avoiding the per-line scan of `array_contains`.

    Keys include the host, so a single lookup set works for all hosts.
    """
    mask = pc.is_in(keys.values, value_set=boilerplate.flatten())
    return pa.ListArray.from_arrays(keys.offsets, mask)
