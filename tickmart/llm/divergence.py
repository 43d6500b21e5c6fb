"""Source divergence audit: which sources of a language use other words than the rest.

Every group (a source within a language) gives each term a smoothed share of its words. Two groups
differ by the sum over all terms of ``(p - q)^2 / q``. A term's share depends only on how often the
group has it, so terms are kept as bitsets for each (group, count): a bitwise AND and a population
count tell how many terms two groups have that often each, and that number multiplies the value.
Terms that a group lacks are the complement of its bitsets and are never listed.

The bitsets are cut into words of 64 terms, ordered by frequency, so a word of rare terms has few
different counts. All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickmart.llm.common import saved, small_side
from tickmart.sources.tables import read_table

#: Shares are parts of this whole.
SCALE = 1_000_000_000
#: Documents of a language that a term must be in.
LEAST_DOCUMENTS = 3
#: Terms listed for each group.
TOP_TERMS = 200
#: Different terms that a worker counts before it passes the counts on.
COUNTED_TERMS = 400_000
#: Sources of a language that one task compares with as many others.
TILE = 400
#: Bytes of terms (ASCII letters in lower case, everything from 0x80 on) as they are, others as spaces.
TERM_BYTES = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n`` occurrences and ``documents`` with the term, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, documents) in groups.items():
                size = len(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(list(n), pa.binary()),
                     pa.array(list(n.values()), pa.int64()), pa.array([documents[t] for t in n], pa.int64())],
                    ["lang", "source", "term", "n", "documents"])
            groups.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = text.translate(TERM_BYTES).split()
                n, documents = groups[lang, source]
                n.update(terms)
                documents.update(set(terms))
            if sum(len(n) for n, _ in groups.values()) > COUNTED_TERMS:
                yield from counted()
        yield from counted()

    found = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        run, "lang string, source string, term binary, n bigint, documents bigint")
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group's words, in parts of ``SCALE``, at least 1."""
    return F.call_function("div", F.lit(SCALE) * (n + 1), total + terms) + 1


def excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def paired_values(words: DataFrame, tiles: int) -> DataFrame:
    """``lang, a, b, value``: over the terms that groups ``a`` and ``b`` both have, the excess of ``a``
    over ``b`` beyond what it would be if only one of them, or neither, had them.

    ``words`` has a row for each (language, word of 64 terms, group, count) with the terms' bits, the
    group's share ``p`` at that count and its share ``p0`` of a term it lacks.
    """
    here, other = F.col("a") % tiles, F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    sides = words.select("*", here.alias("tile"), other.alias("other"))
    left = sides.select("*", F.col("tile").alias("rows"), F.col("other").alias("columns"))
    right = sides.where("tile != other").select("*", F.col("other").alias("rows"), F.col("tile").alias("columns"))
    dealt = left.union(right).repartition("lang", "word", "rows", "columns").sortWithinPartitions("lang", "rows", "columns", "word")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], int] = defaultdict(int)
        key, waiting = None, []

        def compare(rows: np.ndarray) -> None:
            a, p, p0, bits, tile = rows
            bits = bits.view(np.uint64)
            mine, yours = np.flatnonzero(tile == key[1]), np.flatnonzero(tile == key[2])
            step = max(1, 2_000_000 // max(1, len(yours)))
            for k in range(0, len(mine), step):
                some = mine[k:k + step]
                i, j = np.nonzero(bits[some][:, None] & bits[yours][None, :])
                i, j = some[i], yours[j]
                i, j = i[a[i] != a[j]], j[a[i] != a[j]]
                n = np.bitwise_count(bits[i] & bits[j]).astype(np.int64)
                value = n * (over(p[i], p[j]) - over(p0[i], p[j]) - over(p[i], p0[j]) + over(p0[i], p0[j]))
                pairs, at = np.unique(np.stack([a[i], a[j]]), axis=1, return_inverse=True)
                total = np.zeros(pairs.shape[1], np.int64)
                np.add.at(total, at.reshape(-1), value)
                for x, y, v in zip(*pairs.tolist(), total.tolist()):
                    sums[x, y] += v

        def summed() -> pa.RecordBatch:
            a, b = zip(*sums) if sums else ((), ())
            arrays = [pa.array(c, pa.int64()) for c in (a, b, list(sums.values()))]
            sums.clear()
            return pa.RecordBatch.from_arrays(arrays, ["a", "b", "value"])

        for batch in batches:
            columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("a", "p", "p0", "bits", "tile")]
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("lang", "rows", "columns", "word"))))
            starts = [k for k in range(len(keys)) if k == 0 or keys[k] != keys[k - 1]]
            for k, end in zip(starts, [*starts[1:], len(keys)]):
                if keys[k] != key:
                    if waiting:
                        compare(np.concatenate(waiting, axis=1))
                        if keys[k][:3] != key[:3]:
                            yield summed()
                    key, waiting = keys[k], []
                waiting.append(np.stack([c[k:end] for c in columns]))
        if waiting:
            compare(np.concatenate(waiting, axis=1))
        yield summed()

    return dealt.mapInArrow(run, "a bigint, b bigint, value bigint").groupBy("a", "b").agg(F.sum("value").alias("value"))


def over(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def audit(docs: DataFrame) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language.

    Part ``pair`` ranks all other sources by the value summed over all terms; part ``term`` ranks the
    terms that the source has more of than its language, the first ``TOP_TERMS`` of them. A null text,
    language or source counts as empty; repeated rows count as often as they come. A language
    without terms has pairs of value 0, and an empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = saved(spark, term_counts(docs), "term-counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents"))
    terms = terms.where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents")
    terms = saved(spark, terms.repartitionByRange("lang", F.desc("in_lang"), "term").sortWithinPartitions(
        "lang", F.desc("in_lang"), "term").withColumn("id", F.monotonically_increasing_id()), "terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    kept = saved(spark, counts.drop("documents").join(terms, ["lang", "term"]), "kept-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn("a", F.monotonically_increasing_id())
    groups = saved(spark, groups.withColumn("p0", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms")))), "groups")
    narrow = small_side(groups)

    known = kept.join(narrow, ["lang", "source"])
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    more = known.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    more = more.where("p > q").select("lang", "source", "part", "item", excess(F.col("p"), F.col("q")).alias("value"))

    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("id") % 64).cast("int"))
    words = known.groupBy("lang", F.floor(F.col("id") / 64).alias("word"), "a", "n").agg(
        F.bit_or(bit).alias("bits"), F.first("total").alias("total"), F.first("terms").alias("terms"), F.first("p0").alias("p0"))
    words = saved(spark, words.select("lang", "word", "a", p.alias("p"), "p0", "bits"), "term-bits")
    largest = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    both = paired_values(words, -(-largest // TILE) or 1)

    # what only one side has: as many terms at each count as its bitsets hold, against the other's share of a missing term
    levels = words.groupBy("lang", "a", "p", "p0").agg(F.sum(F.bit_count("bits")).cast("bigint").alias("n"))
    others = narrow.select("lang", F.col("a").alias("b"), F.col("p0").alias("q0"))
    p, p0, q0, n = map(F.col, ("p", "p0", "q0", "n"))
    one = levels.join(others, "lang").where("a != b").groupBy("a", "b").agg(
        F.sum(n * (excess(p, q0) - excess(p0, q0))).alias("left"), F.sum(n * (excess(q0, p) - excess(q0, p0))).alias("right"))
    one = one.select("a", "b", F.col("left").alias("value")).union(one.select("b", "a", "right"))
    more_or_less = both.union(one).groupBy("a", "b").agg(F.sum("value").alias("value"))

    pairs = groups.select("lang", "source", "a", "p0", "terms").join(
        narrow.select("lang", F.col("source").alias("item"), F.col("a").alias("b"), F.col("p0").alias("q0")), "lang").where("a != b")
    neither = F.when(F.col("terms") > 0, F.col("terms") * excess(p0, q0)).otherwise(0)
    pairs = pairs.join(more_or_less, ["a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (neither + F.coalesce("value", F.lit(0))).alias("value"))

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = more.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= TOP_TERMS)
    return top.union(pairs.withColumn("rank", F.row_number().over(ranked)))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents."""
    return audit(read_table(spark, root, "documents"))
