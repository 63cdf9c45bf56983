"""Site-relative line deduplication.

A line that many different pages of a site repeat is furniture (menus, footers,
notices), however rare it is elsewhere.  For each site the pages that contain a
line are counted, lowered by what chance may have added, and divided by the site's
pages; lines above the limit are removed from all pages of that site.

A count of n is uncertain by its square root.  Taking off ``SPREADS`` of these leaves
nothing of two pages and little of three, but most of a hundred, so that one rule
serves sites of any size: 4 of 6 pages are enough, 2 of 40 are not.

Lines are compared without surrounding blanks; blank lines are never counted or
removed.  Null texts stay null and null sites form one site.  Pages with the same
lines count once, or every line of a page with many copies would be furniture and
its text would be lost; pages without lines do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import materialize

MAX_SHARE = 0.02
SPREADS = 2 ** 0.5
# Pages of a site with more than one in so many of all pages are dealt to as many tasks.
SPLIT = 100
BLANKS = " \t\n\x0b\f\r"

# Markup whose content is not text, tags that end a line, and all other tags.
HIDDEN = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)"
LINE_ENDS = r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
TAG = r"<[^<>]*>"


def page_text(html: Column) -> Column:
    """The text of a page, one line per block of its markup, without blank lines."""
    shown = F.regexp_replace(html, HIDDEN, "")
    lines = F.regexp_replace(F.regexp_replace(shown, LINE_ENDS, "\n"), TAG, "")
    return F.btrim(F.regexp_replace(lines, r"\s*\n\s*", "\n"), F.lit(BLANKS))


def _key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def count_lines(pages: DataFrame) -> DataFrame:
    """From (site, text): the pages of each site and line key; a null line counts all pages.

    A page names each of its lines once and counts are combined before they are shuffled.
    """
    keys = F.array_distinct(F.transform(F.filter(
        F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""), _key))
    unique = pages.select("site", keys.alias("keys")).where(F.size("keys") > 0).withColumn(
        "page", F.xxhash64("keys")).dropDuplicates(["site", "page"])
    # A page's own count travels as one more key, so that the pages are read once.
    every = unique.select("site", F.explode(F.concat(F.array(F.lit(None).cast("long")), "keys")).alias("line"))
    return materialize(every.groupBy("site", "line").agg(F.count("*").alias("pages")).where(
        F.col("line").isNull() | (F.col("pages") > 2)))


def frequent_lines(counts: DataFrame, max_share: float = MAX_SHARE) -> DataFrame:
    """From counted lines: each site with the keys of its boilerplate lines.

    Lines are collected after the limit is applied, so a site gathers at most
    (lines per page / ``max_share``) keys, since every key takes up that share of its pages.
    """
    totals = counts.where(F.col("line").isNull()).select(F.col("site").alias("total_site"), F.col("pages").alias("total"))
    sure = F.col("pages") - SPREADS * F.sqrt("pages")
    found = counts.where(F.col("line").isNotNull()).join(totals, F.col("site").eqNullSafe(F.col("total_site"))).where(
        sure > max_share * F.col("total"))
    return found.groupBy("site").agg(F.collect_list("line").alias("boilerplate"))


def large_sites(pages: DataFrame) -> DataFrame:
    """The sites, less than ``SPLIT`` of them, that hold more than one in ``SPLIT`` of all ``pages``."""
    sizes = materialize(pages.groupBy("site").agg(F.count("*").alias("rows")))
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    return sizes.where(SPLIT * F.col("rows") > total).select(F.col("site").alias("large_site"), F.lit(SPLIT).alias("parts"))


def remove_frequent_lines(pages: DataFrame, text: str, site: str | Column, max_share: float = MAX_SHARE,
                          removed: str | None = None) -> DataFrame:
    """``pages`` with boilerplate lines cut out of ``text``; other columns and
    rows are unchanged.  ``removed`` names a column for the number of lines cut."""
    group = F.col(f"`{site}`") if isinstance(site, str) else site
    large = F.broadcast(large_sites(pages.select(group.alias("site"))))
    split = lambda rows, part: rows.join(large, F.col("site").eqNullSafe(F.col("large_site")), "left").withColumn(
        "part", part)
    found = frequent_lines(count_lines(pages.select(group.alias("site"), F.col(f"`{text}`").alias("text"))), max_share)
    found = split(found, F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).select(
        F.col("site").alias("found_site"), F.col("part").alias("found_part"), "boilerplate")
    hashed = [F.col(f"row.`{f.name}`") for f in pages.schema if "map<" not in f.dataType.simpleString()]
    rows = split(pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), group.alias("site")),
                 F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(*hashed), F.lit(SPLIT))).cast("int"))
    joined = rows.join(found, F.col("site").eqNullSafe(F.col("found_site")) & (F.col("part") == F.col("found_part")), "left")
    kept = F.filter(F.split(F.col(f"row.`{text}`"), "\n"), lambda x: ~F.array_contains(F.col("boilerplate"), _key(x)))
    cleaned = joined.select("row", F.when(F.col("boilerplate").isNotNull(), kept).alias("kept"))
    body = F.when(F.col("kept").isNull(), F.col(f"row.`{text}`")).otherwise(F.array_join("kept", "\n"))
    columns = [body.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in pages.columns if c != removed]
    if removed:
        before = F.size(F.split(F.col(f"row.`{text}`"), "\n"))
        columns.append(F.coalesce(before - F.size("kept"), F.lit(0)).cast("long").alias(removed))
    return cleaned.select(*columns)
