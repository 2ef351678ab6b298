"""Removal of lines that a site repeats on many of its pages.

A line is boilerplate of a site if the share of the site's pages that contain it
exceeds a limit. Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.llm.common import staged

#: Largest share of a site's pages that may contain a line.
LARGEST_SHARE = 0.1

#: A line on fewer pages than this stays, however small the site is.
FEWEST_PAGES = 3


def site_of(url: Column) -> Column:
    """The lower-case host name of an address, without ``www.``; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def visible_lines(html: Column) -> Column:
    """The text between the tags of a page, one line per block element."""
    text = F.regexp_replace(html, r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?i)</?(?:a|b|i|u|em|strong|span|small|code|sub|sup)\b[^>]*>", "")
    text = F.regexp_replace(text, r"\s*(?:<[^>]*>\s*)+", "\n")
    return F.regexp_replace(text, r"^\n|\n$", "")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def site_boilerplate(docs: DataFrame, largest_share: float = LARGEST_SHARE, fewest_pages: int = FEWEST_PAGES) -> DataFrame:
    """Per site the hashes of its boilerplate lines, from the columns ``site`` and ``text``.

    Pages with the same text count once, so a page that was copied many times doesn't turn
    into boilerplate. A site has at most (mean lines of a page / ``largest_share``) such lines.
    """
    pages = docs.filter("text is not null").select("site", F.xxhash64("text").alias("page"), F.split("text", "\n").alias("lines"))
    totals = pages.groupBy("site").agg(F.count_distinct("page").alias("total"))
    keys = F.array_distinct(F.transform(F.filter("lines", lambda x: F.trim(x) != ""), _line_key))
    lines = pages.select("site", "page", F.explode(keys).alias("line")).groupBy("site", "line").agg(F.count_distinct("page").alias("n"))
    common = lines.filter(F.col("n") >= fewest_pages).join(totals.withColumnRenamed("site", "_site"), F.col("site").eqNullSafe(F.col("_site")))
    return common.filter(F.col("n") > largest_share * F.col("total")).groupBy("site").agg(F.collect_list("line").alias("boilerplate"))


def drop_boilerplate(docs: DataFrame, site: Column, text: Column, keep: list[str], largest_share: float = LARGEST_SHARE,
                     fewest_pages: int = FEWEST_PAGES) -> DataFrame:
    """Remove each site's boilerplate lines from its texts.

    Returns the columns ``keep`` of ``docs``, then ``text``, ``n_lines`` and ``n_dropped``. Lines are compared without
    outer spaces; blank lines are never boilerplate. Pages without a site form one site. A null text stays null
    with 0 lines, a text of boilerplate only becomes empty, and repeated rows are all kept.
    """
    rows = docs.select(*[F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)], site.alias("site"), text.alias("text"))
    # Written first: its size then tells Spark whether to broadcast it.
    found = staged(site_boilerplate(rows, largest_share, fewest_pages), "boilerplate").withColumnRenamed("site", "_site")
    joined = rows.join(found, F.col("site").eqNullSafe(F.col("_site")), "left")
    lines = F.split("text", "\n")
    kept = F.when(F.col("boilerplate").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains("boilerplate", _line_key(x))))
    joined = joined.withColumns({"_lines": F.coalesce(F.size(lines), F.lit(0)), "_kept": kept})
    return joined.select(*[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], F.array_join("_kept", "\n").alias("text"),
                         F.when(F.col("text").isNull(), 0).otherwise(F.col("_lines")).alias("n_lines"),
                         F.when(F.col("text").isNull(), 0).otherwise(F.col("_lines") - F.size("_kept")).alias("n_dropped"))
