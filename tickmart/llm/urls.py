"""URL filter: rules first, then the ratio of two character language models.

One variable-order Markov model learns from URLs that the rules allow, one from those they
block. A URL without a rule is judged by the difference of its log-likelihoods under the two,
divided by its length. The limit is set on URLs that the models have not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.common import saved, small_side
from tickmart.sources.tables import read_table

#: Verdict, host and path. A rule holds for its host and all subdomains, below its path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Longest context in characters.
ORDER = 5
#: Characters that begin and end each URL.
START, END = "\x02", "\x03"
#: Parts of one that steps are counted in.
UNITS = 1 << 32


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path; both empty for null or if there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def by_rule(rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``; null without one."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams_until(url: Column, end: Column) -> Column:
    """The n-grams of a marked URL that end at a place, the longest first."""
    return F.transform(F.sequence(F.greatest(F.lit(1), end - ORDER), end), lambda start: url.substr(start, end - start + 1))


def fit(labelled: DataFrame) -> DataFrame:
    """``gram``, ``a`` and ``b``: how often each n-gram is in allowed and in blocked URLs.

    All n-grams of the rows of ``labelled`` (url, allowed) are kept, in a table that grows with them.
    """
    marked = F.concat(F.lit(START), "url", F.lit(END))
    grams = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.length(marked)), lambda end: grams_until(marked, end))))
    return saved(labelled.sparkSession, labelled.select("allowed", grams.alias("gram")).groupBy("gram").agg(
        F.count_if("allowed").alias("a"), F.count_if(~F.col("allowed")).alias("b")), "url-grams")


def steps(wanted: DataFrame, grams: DataFrame) -> DataFrame:
    """``gram`` and ``step``: how much likelier its last character is among allowed URLs, after the others.

    The step is a logarithm in units of 1 / ``UNITS``; whole numbers add up to the same sum in any
    order. Each order is smoothed by the next lower one, as if that had been seen twice.
    """
    spark = grams.sparkSession
    alphabet = max(1, grams.where(F.length("gram") == 1).count())
    before = F.col("gram").substr(F.lit(1), F.length("gram") - 1)
    contexts = saved(spark, grams.groupBy(before.alias("context")).agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b")), "url-contexts")
    size = F.explode(F.sequence(F.lit(1), F.length("gram")))
    orders = wanted.select("gram", size.alias("n")).withColumn("end", F.col("gram").substr(F.length("gram") - F.col("n") + 1, F.col("n")))
    orders = orders.withColumn("context", F.col("end").substr(F.lit(1), F.col("n") - 1))
    found = (orders.join(small_side(contexts), "context")
             .join(small_side(grams.withColumnRenamed("gram", "end")), "end", "left")
             .groupBy("gram").agg(F.array_sort(F.collect_list(F.struct(
                 "n", *(F.coalesce(x, F.lit(0)).alias(x) for x in ("a", "b")), "all_a", "all_b"))).alias("orders")))
    even = F.struct(F.lit(1 / alphabet).alias("a"), F.lit(1 / alphabet).alias("b"))
    step = F.aggregate("orders", even, lambda p, x: F.struct(
        *(((x[i] + 2 * p[i]) / (x[f"all_{i}"] + 2)).alias(i) for i in ("a", "b"))), lambda p: F.log(p["a"] / p["b"]))
    return found.select("gram", F.round(step * UNITS).cast("bigint").alias("step"))


def scored(urls: DataFrame, grams: DataFrame) -> DataFrame:
    """Each different ``url`` and its ``score``, the mean step over all characters and the end; above 0: likelier allowed."""
    spark = grams.sparkSession
    marked = F.concat(F.lit(START), "url", F.lit(END))
    longest = F.transform(F.sequence(F.lit(2), F.length(marked)), lambda end: marked.substr(F.greatest(F.lit(1), end - ORDER), F.least(end, F.lit(ORDER + 1))))
    places = urls.select(F.coalesce("url", F.lit("")).alias("url")).distinct().select("url", F.explode(longest).alias("gram"))
    known = saved(spark, steps(places.select("gram").distinct(), grams), "url-steps")
    return (places.join(small_side(known), "gram", "left").groupBy("url")
            .agg((F.coalesce(F.sum("step"), F.lit(0)) / F.count("*") / UNITS).alias("score")))


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES, false_blocks: float = 0.01) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every page.

    A URL without a rule is blocked if its score is under the limit, which is where
    ``false_blocks`` of the allowed URLs kept back would be blocked, but never above 0. Without
    URLs of both kinds to learn from, it is allowed. A null URL is judged as an empty one.
    Repeated rows each get a row; an empty table gives none; other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path"), "url").withColumn("found", by_rule(rules))
    labelled = ruled.where("found is not null").select("url", (F.col("found.verdict") == "allow").alias("allowed")).distinct()
    labelled = saved(spark, labelled, "ruled-urls")
    kept_back = F.pmod(F.xxhash64("url"), F.lit(10)) == 0
    scores = saved(spark, scored(ruled.select("url"), fit(labelled.where(~kept_back))), "url-scores")
    limit = scores.join(labelled.where(kept_back & F.col("allowed")), "url", "left_semi").agg(
        F.percentile_approx("score", false_blocks, 10_000)).first()[0]
    limit = min(0.0, limit if limit is not None else 0.0)
    columns = ruled.select("page_id", "host", "path", "found.rule", "found.verdict", F.coalesce("url", F.lit("")).alias("url"))
    guess = F.when(F.col("score") < limit, "block").otherwise("allow")
    return columns.join(scores, "url").select("page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"), "score")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every page's URL."""
    return judge(read_table(spark, root, "pages"))
