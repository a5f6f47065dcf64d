"""Remove boilerplate lines, such as menus and footers, that repeat across a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.operators.joins import lookup_join

_WHITESPACE_CHARS = " \t\r\f\v"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_boilerplate(
    pages_df: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 5,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so small hosts do not lose all their text.
    Lines are split on line feeds and trimmed for comparison. Blank lines are preserved, and each
    line is counted at most once per page.

    Every row is returned with a ``lines_removed`` count, which overwrites any input column of that
    name. Each row counts as a page, including duplicates, and rows with a null host form one group.
    Null text stays null, and text that is entirely boilerplate becomes empty.
    """
    lines = F.split("text", "\n")
    keyed_df = pages_df.select(
        F.struct("*").alias("page"),
        F.xxhash64(host).alias("host"),
        lines.alias("lines"),
    )
    joined_df = lookup_join(
        keyed_df,
        _find_boilerplate_fingerprints(keyed_df, max_ratio, min_pages),
        ["host"],
    )
    # Intersect first to keep the per-line lookup list short. The explode forces one evaluation per page.
    page_boilerplate = F.array_intersect(
        F.transform("lines", _fingerprint), "boilerplate"
    )
    joined_df = joined_df.select(
        "page",
        "lines",
        F.explode(F.array(F.coalesce(page_boilerplate, F.array()))).alias("own"),
    )
    content_lines = F.filter(
        "lines", lambda line: ~F.array_contains("own", _fingerprint(line))
    )
    cleaned_page = (
        F.col("page")
        .withField("text", F.array_join("kept", "\n"))
        .withField(
            "lines_removed",
            F.zeroifnull(F.array_size("lines") - F.array_size("kept")).cast("long"),
        )
    )
    return (
        joined_df.select("page", "lines", content_lines.alias("kept"))
        .select(cleaned_page.alias("page"))
        .select("page.*")
    )


def _find_boilerplate_fingerprints(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Collect each host's boilerplate fingerprints, at most its mean lines per page divided by ``max_ratio``."""
    non_blank_lines = F.filter(
        "lines", lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS)) != ""
    )
    frequent_lines_df = (
        pages_df.select(
            "host",
            F.explode_outer(
                F.array_distinct(F.transform(non_blank_lines, _fingerprint))
            ).alias("line"),
        )
        .groupBy("host", "line")
        .agg(F.count("line").alias("pages"))
        .filter(F.col("pages") >= max(min_pages, 1))
    )
    page_counts_df = pages_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (
        lookup_join(frequent_lines_df, page_counts_df, ["host"])
        .filter(F.col("pages") / F.col("host_pages") > max_ratio)
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def _fingerprint(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_WHITESPACE_CHARS)))
