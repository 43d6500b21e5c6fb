"""Line dedup: drop the lines that recur on too large a share of a site's pages."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.common import saved, small_side
from tickmart.llm.simhash import smallest_reachable
from tickmart.sources.tables import read_table

#: Pages that a line must be on to be looked at; on fewer it can't be told from a coincidence.
FEW = 3
#: Least share of a near copy that other pages have too: two pages that share 8/9 of each have a
#: Jaccard similarity of 0.8. A page with a large menu shares less.
COPIED = 8 / 9
#: Log-likelihood ratio from which a line's share is surely greater than allowed (an error in 1000 lines).
EVIDENCE = math.log(1000)
#: Names of passing columns that no table has.
HOST, LINES = "host of the lines", "lines of the host"


def line_key(line: Column) -> Column:
    """A line's hash without the white space around it; null for a blank line."""
    bare = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def words_about(line: Column) -> Column:
    """How many words a line has, counted by its spaces."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.length(bare) - F.length(F.replace(bare, F.lit(" "), F.lit(""))) + 1


def surely_over(n: Column, total: Column, ratio: float) -> Column:
    """Whether a line on ``n`` of ``total`` pages is on a greater share of a site's pages than ``ratio``.

    One of the pages only shows that the line exists; the others are the trial. Their share must be
    greater, by a Chernoff bound that a coincidence would pass once in 1000 lines.
    """
    k, m = (n - 1).cast("double"), (total - 1).cast("double")
    share = k / m
    rest = F.when(share < 1, (m - k) * F.ln((1 - share) / (1 - ratio))).otherwise(0.0)
    return F.when((m > 0) & (share > ratio), k * F.ln(share / ratio) + rest > EVIDENCE).otherwise(False)


def boilerplate(docs: DataFrame, max_ratio: float, host: str = "source") -> DataFrame:
    """``host`` and ``lines``: the keys of the lines that make up a host's boilerplate.

    A line is boilerplate if surely more than ``max_ratio`` of the host's pages have it. Pages of
    a host with the same text count as one, and so do near copies, so that a page that was copied
    often does not make its own lines boilerplate. At most (lines a page / ``max_ratio``) lines of
    a host can be boilerplate, which bounds ``lines``.
    """
    spark = docs.sparkSession
    keys = F.transform(F.split("text", "\n"), lambda line: F.struct(line_key(line).alias("line"), words_about(line).alias("size")))
    pages = docs.where("text is not null").select(
        F.col(host).alias("host"), F.xxhash64(host).alias("site"), F.xxhash64("text").alias("page"),
        F.array_distinct(F.filter(keys, lambda k: k["line"].isNotNull())).alias("lines"))
    pages = saved(spark, pages.dropDuplicates(["site", "page"]), "pages")
    seen = pages.select("site", "page", F.size("lines").alias("of_lines"),
                        F.aggregate("lines", F.lit(0), lambda n, k: n + k["size"]).alias("of_size"), F.inline("lines"))
    often = saved(spark, seen.groupBy("site", "line").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= FEW), "shared-lines")
    shared = saved(spark, seen.join(small_side(often), ["site", "line"]), "pages-of-shared-lines")
    copies = near_copies(shared)
    fewer = copies.groupBy("site").agg((F.count("*") - F.count_distinct("original")).alias("fewer"))
    totals = pages.groupBy("site").agg(F.first("host").alias("host"), F.count("*").alias("all")).join(fewer, "site", "left")
    totals = saved(spark, totals.select("site", "host", (F.col("all") - F.coalesce("fewer", F.lit(0))).alias("total")), "hosts")
    counts = (shared.join(small_side(copies), ["site", "page"], "left")
              .groupBy("site", "line").agg(F.count_distinct(F.coalesce("original", "page")).alias("n")))
    often_enough = (F.col("n") >= FEW) & surely_over(F.col("n"), F.col("total"), max_ratio)
    return saved(spark, counts.join(small_side(totals), "site").where(often_enough)
                 .groupBy("site").agg(F.first("host").alias("host"), F.collect_list("line").alias("lines")).select("host", "lines"), "boilerplate")


def near_copies(shared: DataFrame) -> DataFrame:
    """``site``, ``page`` and ``original`` (the same for all copies) of the pages that are near copies of others.

    Such a page has at least ``COPIED`` of its lines and of its words in common with other pages.
    Its two rarest common lines link it with the copies that lack one of them.
    """
    spark = shared.sparkSession
    rare = F.slice(F.array_sort(F.collect_list(F.struct("n", "line"))), 1, 2)
    mostly = (F.count("*") >= COPIED * F.first("of_lines")) & (F.sum("size") >= COPIED * F.first("of_size"))
    copied = shared.groupBy("site", "page").agg(rare.alias("rare"), mostly.alias("mostly")).where("mostly")
    ends = (F.xxhash64("site", F.element_at("rare", i)["line"]).alias(name) for i, name in ((1, "a"), (-1, "b")))
    copied = saved(spark, copied.select("site", "page", *ends), "copied-pages")
    roots = smallest_reachable(spark, copied.select("a", "b").distinct()).toDF("a", "original")
    return saved(spark, copied.join(small_side(roots), "a").select("site", "page", "original"), "near-copies")


def drop_boilerplate(docs: DataFrame, max_ratio: float = 0.02, host: str = "source") -> DataFrame:
    """``docs`` with the boilerplate lines of each row's host taken out of ``text``.

    Other lines stay as they are and in order; blank lines always stay. A null text stays
    null, and a text of nothing but boilerplate becomes empty. Rows without a host form a host
    of their own. Repeated rows stay; an empty table stays empty; all columns stay.
    """
    drop = boilerplate(docs, max_ratio, host).toDF(HOST, LINES)
    joined = docs.join(small_side(drop, F.size(LINES) + 1), docs[host].eqNullSafe(drop[HOST]), "left")
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains(LINES, line_key(line)), F.lit(False)))
    text = F.when(F.col(LINES).isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return joined.withColumn("text", text).select(*docs.columns)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that are on over 2 % of their source's pages."""
    return drop_boilerplate(read_table(spark, root, "documents"))
