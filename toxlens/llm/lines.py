"""Removal of lines that a site repeats over its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toxlens.operators.components import stored

#: Share of a line's pages that must consist of other text by half, unless nearly every page of the host holds the line.
OWN_TEXT = 0.25
EVERYWHERE = 0.9


def line_keys(lines: Column) -> Column:
    """A 64-bit key for each line, without surrounding spaces."""
    return F.transform(lines, lambda line: F.xxhash64(F.trim(line)))


def without(lines: Column, keys: str) -> Column:
    """The lines whose key is not among ``keys``."""
    return F.filter(lines, lambda line: ~F.array_contains(keys, F.xxhash64(F.trim(line))))


def boilerplate_lines(docs: DataFrame, host: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    """For each host, the keys of the lines that its pages repeat, but not of copied texts.

    Returns ``line_host`` and ``lines``. A host has at most its mean number of
    lines per page divided by ``max_ratio`` such lines, however many pages.
    """
    lines = F.split(F.col(text), "\n")
    pages = docs.select(F.col(host).alias("host"), F.xxhash64(text).alias("body"), lines.alias("page"))
    totals = pages.select("host", "body").distinct().groupBy(F.col("host").alias("total_host")).agg(F.count("*").alias("total"))
    seen = pages.select("host", "body", F.explode(F.array_distinct(line_keys(F.col("page")))).alias("line"))
    often = (seen.where(F.col("line") != F.xxhash64(F.lit(""))).distinct()
             .groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    often = (often.join(totals, F.col("host").eqNullSafe(F.col("total_host"))).where(F.col("n") > F.col("total") * max_ratio)
             .groupBy(F.col("host").alias("line_host"), "total").agg(F.collect_list("line").alias("lines")))
    often = stored(often, "repeated_lines")

    def size(kept: Column) -> Column:
        return F.length(F.array_join(kept, ""))

    held = pages.join(often, F.col("host").eqNullSafe(F.col("line_host"))).select(
        "line_host", "total", "body", (2 * size(without(F.col("page"), "lines")) >= size(F.col("page"))).alias("own"),
        F.explode(F.array_intersect(line_keys(F.col("page")), "lines")).alias("line")).distinct()
    return (held.groupBy("line_host", "total", "line").agg(F.count("*").alias("n"), F.count_if("own").alias("own"))
            .where((F.col("own") >= F.col("n") * OWN_TEXT) | (F.col("n") >= F.col("total") * EVERYWHERE))
            .groupBy("line_host").agg(F.sort_array(F.collect_list("line")).alias("lines")))


def remove_boilerplate_lines(docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = 0.08,
                             min_pages: int = 3, removed: str | None = None) -> DataFrame:
    """Drop from each page the lines that its host repeats on too many pages.

    A line is boilerplate when more than ``max_ratio`` of the host's pages, and
    at least ``min_pages`` of them, hold it. The second bound only keeps the
    smallest hosts from losing lines to a chance repeat. A line counts once per page, and lines
    compare without surrounding spaces. Menus, notices and footers of a section stand
    on about a tenth of a site's pages or more, sentences of running text on far
    less than a hundredth; the default ratio lies between the two.

    Copied texts are not boilerplate. Pages of a host with the same whole text
    count as one. Near copies share most of their lines, so a line also has to
    stand among other text: on a quarter of its pages, repeated lines make up
    half of the text at most. A line on nine tenths of the pages needs no such
    proof, as pages with little but a menu hold it too. A page that would lose
    all its lines but blank ones stays as it is.

    Lines equal in a 64-bit hash count as
    the same; within one host a clash with a boilerplate line is out of reach.

    Returns the input columns with the text rewritten, and the number of lines
    dropped as a column named ``removed`` if a name is given. Blank lines stay. A
    null text stays null; a host's null texts count as one page without lines. Pages without a
    host are judged together. The boilerplate lists are stored before they are
    joined, so Spark broadcasts them when small and splits a hot host otherwise.
    """
    lists = stored(boilerplate_lines(docs, host, text, max_ratio, min_pages), "boilerplate_lines")
    both = (docs.select(F.struct("*").alias("page"))
            .join(lists, F.col(f"page.{host}").eqNullSafe(F.col("line_host")), "left"))
    rest = without(F.split(F.col(f"page.{text}"), "\n"), "lines")
    both = both.select("page", F.when(F.col("lines").isNotNull(), rest).alias("rest"))
    kept = F.when(F.exists("rest", lambda line: F.trim(line) != ""), F.col("rest"))
    both = both.select("page", kept.alias("kept"))
    body = F.coalesce(F.array_join("kept", "\n"), F.col(f"page.{text}")).alias(text)
    out = [body if c == text else F.col(f"page.{c}") for c in docs.columns if c != removed]
    if removed:
        before = F.size(F.split(F.col(f"page.{text}"), "\n"))
        out.append(F.coalesce(before - F.when(F.col("kept").isNotNull(), F.size("kept")), F.lit(0)).alias(removed))
    return both.select(out)
