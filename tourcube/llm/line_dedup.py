"""Removing the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcube.llm.scratch import Scratch

#: Templates and notices are often on only a few percent of a site's pages, ordinary lines on far fewer.
RATIO = 0.004
#: With fewer pages than this, a line is a coincidence. Sites of more than ``MIN_PAGES / RATIO`` pages are judged by the ratio alone.
MIN_PAGES = 3


def _line_keys(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(F.trim(line)))


def boilerplate_lines(
    pages: DataFrame, scratch: Scratch, site: str = "source", text: str = "text", ratio: float = RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per site, the hashes of the lines found on more than ``ratio`` of its pages.

    Pages of a site with the same text count once, so a page that was mirrored often doesn't turn its
    own lines into boilerplate. A line must also be on ``min_pages`` pages: a site of few pages shows
    no habit. A site has at most (lines a page) / ``ratio`` such lines, whatever its number of pages.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    rows = pages.select(F.col(site).alias("site"), F.col(text).alias("text")).where("text IS NOT NULL")
    rows = rows.select("site", F.xxhash64("text").alias("page"), F.array_distinct(_line_keys(lines)).alias("lines"))
    distinct = scratch.keep(rows.groupBy("site", "page").agg(F.first("lines").alias("lines")), "pages")
    totals = distinct.groupBy(F.col("site").alias("of")).agg(F.count("*").alias("pages"))
    counts = distinct.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("with_line"))
    frequent = counts.where(F.col("with_line") >= min_pages).join(totals, F.col("site").eqNullSafe(F.col("of")))
    frequent = frequent.where(F.col("with_line") / F.col("pages") > ratio)
    return scratch.keep(frequent.groupBy("site").agg(F.collect_set("line").alias("boilerplate")), "boilerplate")


def drop_boilerplate_lines(
    pages: DataFrame, scratch: Scratch, site: str = "source", text: str = "text", ratio: float = RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Drop every site's boilerplate lines from its pages; adds ``dropped_lines``, their number.

    All rows and columns stay. Blank lines are layout and stay; a NULL text stays NULL, and a page of
    nothing but boilerplate becomes an empty text. Pages with a NULL site are a site of their own.
    Lines are compared without leading and trailing spaces.
    """
    found = boilerplate_lines(pages, scratch, site, text, ratio, min_pages).alias("found")
    old = F.col(f"page.`{text}`")
    kept = F.filter(F.split(old, "\n"), lambda line: ~F.array_contains("found.boilerplate", F.xxhash64(F.trim(line))))
    rows = pages.alias("page").join(found, F.col(f"page.`{site}`").eqNullSafe(F.col("found.site")), "left")
    # The page's own columns travel in a struct, apart from the columns added here.
    rows = rows.select(F.struct("page.*").alias("page"), F.when(F.col("found.boilerplate").isNotNull(), kept).alias("kept"))
    dropped = F.when(F.col("kept").isNull(), 0).otherwise(F.size(F.split(old, "\n")) - F.size("kept"))
    rows = rows.withColumn("dropped", dropped)
    new = F.when(F.col("dropped") > 0, F.array_join("kept", "\n")).otherwise(old).alias(text)
    columns = [new if c == text else F.col(f"page.`{c}`") for c in pages.columns if c != "dropped_lines"]
    return rows.select(*columns, F.col("dropped").alias("dropped_lines"))
