"""Benchmark decontamination by templates, with DataFrame functions only.

Numbers, units and names are replaced by typed placeholders. What is left is a template, which
a question shares with its copies that have other numbers or names in it. Five-word windows of
these templates are hashed and joined. A document holds a benchmark item if it has most of the
item's windows and if the values in the places of the placeholders are consistent: a value that
the item uses twice has one counterpart. Each occurrence in the document is judged by itself, as
two copies may have different values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.common import ROW, numbered, saved, small_side
from tickmart.sources.tables import read_table

#: Placeholders, from a range of characters that texts do not use.
NUMBER, UNIT, NAME = "\ue000", "\ue001", "\ue002"
#: Units of measurement that may follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb lbs ml l s sec min h hr hrs ms hz khz mhz ghz kb mb gb tb"
         " w kw v a k c f usd eur gbp dollars euros pounds cents percent seconds minutes hours days weeks months"
         " years meters metres kilometers kilometres miles feet inches grams kilograms liters litres degrees").split()
#: The range that holds all offsets.
ALL = -1 << 62


def words(text: Column) -> Column:
    """Runs of letters and runs of digits, in order; decimal marks between digits are dropped."""
    joined = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    return F.regexp_extract_all(joined, F.lit(r"(\p{L}+|\d+|[\x{E000}-\x{E002}])"), F.lit(1))


def template(text: Column) -> Column:
    """The words of a text, lower-case, with placeholders; as many as ``words`` gives.

    A capitalised word counts as a name if it follows a lower-case letter, a digit or a comma
    and one space, so not at the start of a sentence.
    """
    joined = F.regexp_replace(text, r"(?<=\d)[.,](?=\d)", "")
    named = F.regexp_replace(joined, r"(?<=[\p{Ll}\d,] )\p{Lu}\p{Ll}+", NAME)
    numbers = F.regexp_replace(named, r"\d+", NUMBER)
    units = F.regexp_replace(numbers, rf"(?<={NUMBER} ?)(?:{'|'.join(UNITS)})(?!\p{{L}})", UNIT)
    return F.regexp_extract_all(F.lower(units), F.lit(r"(\p{L}+|[\x{E000}-\x{E002}])"), F.lit(1))


def windows(df: DataFrame, key: str, width: int) -> DataFrame:
    """``key``, ``at`` (the first word's place) and ``window`` (a hash) for each window of the templates.

    A text with fewer words is one window. Windows of placeholders alone say nothing and are
    left out.
    """
    hashes = F.transform("words", lambda w: F.when(~w.isin(NUMBER, UNIT, NAME), F.xxhash64(w)).otherwise(F.ascii(w).cast("bigint")))
    # ids of placeholders are small numbers, which a hash of a word practically never is
    df = df.select(key, hashes.alias("w"))
    last = F.greatest(F.size("w") - width, F.lit(0))
    parts = [F.get("w", F.col("at") + i) for i in range(width)]
    literal = F.greatest(*(F.coalesce(F.abs(p), F.lit(0)) for p in parts)) > 100_000
    return (df.select(key, "w", F.explode(F.sequence(F.lit(0), last)).alias("at"))
            .where(literal).select(key, "at", F.xxhash64(*parts).alias("window")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, min_contained: float = 0.8,
                    min_consistent: float = 0.8) -> DataFrame:
    """(doc_id, item_id, contained, consistent) for each document that holds a benchmark item.

    ``contained`` is the share of the item's different windows that an occurrence has;
    ``consistent`` the share of its slot values that have one counterpart each there (1 without
    slots). The best occurrence that reaches both limits counts. Null and empty texts and items match nothing, nor do rows with a null id. Repeated
    documents give one row for each ``doc_id``. Empty tables give no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = benchmark.where("item_id is not null").select("item_id", "text").dropDuplicates(["item_id"])
    sought = saved(spark, windows(items.select("item_id", template(F.col("text")).alias("words")), "item_id", width)
                   .withColumnRenamed("at", "item_at"), "benchmark-windows")
    totals = saved(spark, sought.groupBy("item_id").agg(F.count_distinct("window").alias("total")), "benchmark-items")
    found = windows(docs.select("doc_id", template(F.col("text")).alias("words")), "doc_id", width)
    matches = saved(spark, found.join(small_side(sought), "window"), "benchmark-matches")
    shares = (matches.groupBy("doc_id", "item_id").agg(F.count_distinct("window").alias("n"))
              .join(small_side(totals), "item_id")
              .select("doc_id", "item_id", (F.col("n") / F.col("total")).alias("contained"))
              .where(F.col("contained") >= min_contained))
    candidates = saved(spark, shares, "benchmark-candidates")

    # occurrences: a copy's matches have nearly one offset. Each range of offsets, half as wide as the item is
    # long, overlaps the next by half; one more range holds all matches, for copies with much text put in between
    asked = items.select("item_id", words(F.col("text")).alias("item_words"), template(F.col("text")).alias("slots"))
    step = F.greatest(F.lit(1), F.floor(F.size("slots") / 4))
    offset = F.col("at") - F.col("item_at")
    part = F.floor(offset / step)
    near = (matches.join(candidates.select("doc_id", "item_id"), ["doc_id", "item_id"]).join(asked.select("item_id", "slots"), "item_id")
            .select("doc_id", "item_id", "item_at", "at", "window", offset.alias("offset"),
                    F.explode(F.array(part, part - 1, F.lit(None).cast("bigint"))).alias("range")))
    near = saved(spark, near.withColumn("range", F.coalesce("range", F.lit(ALL))), "benchmark-ranges")
    group = ["doc_id", "item_id", "range"]
    whole = (near.groupBy(group).agg(F.count_distinct("window").alias("n"), F.mode("offset", True).alias("usual"))
             .join(small_side(totals), "item_id").withColumn("contained", F.col("n") / F.col("total"))
             .where(F.col("contained") >= min_contained).select(*group, "usual", "contained"))
    # of several places for one window of the item, the one that fits the others counts
    places = (near.join(whole, group).groupBy(*group, "contained", "item_at")
              .agg(F.min_by("at", F.struct(F.abs(F.col("offset") - F.col("usual")), "at")).alias("at"))
              .groupBy(*group, "contained").agg(F.collect_list(F.struct("item_at", "at")).alias("places")))

    # slots: the words behind the placeholders of matching windows, in the few candidates only
    texts = docs.join(small_side(saved(spark, candidates.select("doc_id").distinct(), "candidate-ids")), "doc_id", "left_semi")
    originals = texts.dropDuplicates(["doc_id"]).select("doc_id", words(F.col("text")).alias("doc_words"))
    pairs = F.array_distinct(F.flatten(F.transform("places", lambda p: F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.get("slots", p["item_at"] + i).isin(NUMBER, UNIT, NAME)),
        lambda i: F.struct(F.get("item_words", p["item_at"] + i).alias("asked"), F.get("doc_words", p["at"] + i).alias("given"))))))
    values = F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"])))
    return (places.join(originals, "doc_id").join(asked, "item_id").withColumn("pairs", pairs)
            .select("doc_id", "item_id", "contained",
                    F.when(F.size("pairs") == 0, 1.0).otherwise(values / F.size("pairs")).alias("consistent"))
            .where(F.col("consistent") >= min_consistent)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("contained", "consistent")).alias("best"))
            .select("doc_id", "item_id", "best.contained", "best.consistent"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whether or not they have an id of their own."""
    rows = numbered(docs)
    leaks = benchmark_leaks(rows.select(F.col(ROW).alias("doc_id"), "text"), benchmark)
    leaks = saved(docs.sparkSession, leaks.select(F.col("doc_id").alias(ROW)).distinct(), "leaks")
    return rows.join(small_side(leaks), ROW, "left_anti").select(*docs.columns)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold an item of the benchmark, as it is or with other numbers and names."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
