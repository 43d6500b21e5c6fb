"""Secret scan, with DataFrame functions only.

Three kinds of secrets have a known form: assignments to names like ``password``, cloud access
keys, and long runs of hex digits. Other secrets are found by their randomness: the Shannon
entropy of a window that slides over each candidate string. The window's character counts are
kept up step by step, adding the character that enters and taking off the one that leaves. How
random a window must be depends on the character class of the candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and least length of the part that holds the secret. A run of hex digits and an
#: access key are as long as possible, so their least length can stand in the pattern.
KNOWN = [("assign", ASSIGN, 12), ("access", "AKIA[A-Z0-9]{14,}", 18), ("hex", "[0-9a-f]{16,}+", 16)]
#: Strings of 20 characters or more that hold both a letter and a digit may be secrets.
CANDIDATE = "(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
#: A name of a passing column that no table has.
MAYBE = "candidates for secrets"
#: Character classes, the narrowest first, with the entropy in bits from which a window is random:
#: 99 % of the windows of random strings with 16, 36 and 62 or more different characters reach it.
CLASSES = [("[0-9a-fA-F]+", 2.9), ("[a-z0-9]+|[A-Z0-9]+", 3.4), (".+", 3.64)]
#: Harmless strings that look random: UUIDs, placeholders, alphabets and counting, paths of words.
ALLOWED = ("(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}|.*(example|sample|dummy|placeholder|your[_-]|x{6}).*"
           "|.*(0123456789|123456789|abcdefghij).*|([a-z]{2,}|[0-9]+)([/_=-]++([a-z]{2,}+|[0-9]++))++[/_=-]*")


def matches(text: Column, pattern: str) -> Column:
    """(start, end, found) of each match, leftmost first; code points, the end exclusive."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        return F.when(part["found"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(
            state["all"], F.array(F.struct(start.alias("start"), end.alias("end"), part["found"].alias("found")))).alias("all")))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("all")), add, lambda s: s["all"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def peak_entropy(text: Column, width: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits a character, of any window of an ASCII string.

    With n characters of which c are alike, a window's entropy is log2(n) - sum(c log2(c)) / n,
    so each step changes two terms of the sum.
    """
    def term(c: Column) -> Column:
        return F.when(c > 1, c * F.log2(c)).otherwise(0.0)

    def step(state: Column, now: Column) -> Column:
        enters, leaves = now["enters"], now["leaves"]
        more, less = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        change = F.when(enters == leaves, 0.0).otherwise(
            term(more + 1) - term(more) + F.when(leaves >= 0, term(less - 1) - term(less)).otherwise(0.0))
        total = state["total"] + change
        counts = F.transform(state["counts"], lambda c, k: c + (k == enters).cast("int") - (k == leaves).cast("int"))
        bits = F.when(now["full"], F.log2(F.lit(float(width))) - total / width).otherwise(0.0)
        return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["peak"], bits).alias("peak"))

    # the string is taken apart once; each step then has the codes that enter and leave at hand
    codes = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), F.ascii)
    lagged = F.concat(F.array_repeat(F.lit(-1), width), codes)
    full = F.concat(F.array_repeat(F.lit(False), width - 1), F.array_repeat(F.lit(True), F.greatest(F.length(text) - width + 1, F.lit(0))))
    steps = F.slice(F.arrays_zip(codes.alias("enters"), lagged.alias("leaves"), full.alias("full")), F.lit(1), F.length(text))
    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("peak"))
    return F.aggregate(steps, start, step, lambda s: s["peak"])


def random_enough(text: Column) -> Column:
    """Whether the peak entropy reaches the threshold of the string's character class."""
    threshold = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        threshold = F.when(text.rlike(f"^({pattern})$"), bits).otherwise(threshold)
    return peak_entropy(text) >= threshold


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: (start, rank, end, kind, found) of each secret, in order.

    ``kind`` is assign, access, hex or, where none of these has any part of it, entropy; ``rank``
    is its place in this list. Harmless strings in ``ALLOWED`` are no entropy secrets, but the
    known forms always count. A null text counts as empty and has no secrets. Repeated rows
    each get theirs; an empty table stays empty. All other columns stay; one named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def spans(found: Column, kind: str, rank: int) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                                                     F.lit(kind).alias("kind"), m["found"].alias("found")))

    base = []
    for rank, (kind, pattern, least) in enumerate(KNOWN):
        found = matches(text, pattern)
        if kind == "assign":
            found = F.filter(found, lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= least)
        base.append(spans(found, kind, rank))
    out = docs.withColumn("secrets", F.concat(*base)).withColumn(MAYBE, matches(text, CANDIDATE))
    fresh = F.filter(MAYBE, lambda m: ~m["found"].rlike(f"^({ALLOWED})$")
                     & ~F.exists("secrets", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    fresh = F.filter(fresh, lambda m: random_enough(m["found"]))
    return out.withColumn("secrets", F.array_sort(F.concat("secrets", spans(fresh, "entropy", len(KNOWN))))).drop(MAYBE)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many secrets of each known form it has, and where all its secrets are.

    ``base_sha256`` is a digest of the places of the known forms.
    """
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["rank"] < len(KNOWN))
    return found.select("doc_id", *(count(kind) for kind, _, _ in KNOWN),
                        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
