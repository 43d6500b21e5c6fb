"""Toxicity: gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are densities of two lexicons and of ways to write. One lexicon is a short list of common
insults; the other is learned: words that labelled toxic documents use far more often than others do.
No document is scored with words learned from its own fold, so the trees see what new documents show.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.common import in_fold, saved
from tickmart.sources.tables import read_table

#: Words that insult a person, that run something down, and that threaten.
INSULTS = frozenset(
    "idiot idiots moron morons loser losers scum clown clowns fool fools imbecile jerk coward pig liar creep"
    " bastard bitch asshole dumbass retard freak parasite vermin idiota imbécil tonto estúpido"
    " idioten trottel dummkopf arschloch abschaum crétin connard abruti".split())
CONTEMPT = frozenset(
    "stupid pathetic worthless disgusting trash garbage dumb useless ugly crap shit fucking damn filthy"
    " ridiculous vile revolting shameful dumm wertlos widerlich erbärmlich inútil basura asqueroso"
    " nul stupide pathétique dégoûtant".split())
THREATS = frozenset("kill die hurt destroy shut hate burn beat punch choke hang töten hass matar odio tuer haine".split())
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine tu te ti tus usted vous toi ton votre".split())
#: Characters that stand in for letters, and the letters.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"(?<![a-z])[a-z]++(?:[*@$!013457.\-_]++[a-z]++)+")
#: Folds of the documents for the learned lexicon.
FOLDS = 5
#: Labelled documents that a learned word must be in, and log-odds from which it counts as toxic.
LEAST_DOCUMENTS, TELLING = 3, 2.0
FEATURES = ["strongest", "three_strongest", "learned", "learned_near_you", "insults", "contempt", "threats", "any_word", "near_you", "capitals", "shouted", "punctuation", "exclamations", "disguised", "length"]


def features(text: str, learned: dict[str, float] | None = None) -> tuple[float, ...]:
    """The dense features of a text, in the order of ``FEATURES``; ``learned`` has log-odds of words."""
    low = text.lower()
    words = WORD.findall(low)
    n = max(1, len(words))
    hits = [(i, w) for i, w in enumerate(words) if w in INSULTS or w in CONTEMPT or w in THREATS]
    weights = (learned or {}).keys() & set(words)
    strongest = sorted((learned[w] for w in weights), reverse=True)[:3] if weights else []
    telling = {w for w in weights if learned[w] >= TELLING}
    found = [i for i, w in enumerate(words) if w in telling] if telling else []
    addressed = sum(1 for i in found if not SECOND_PERSON.isdisjoint(words[max(0, i - 4):i + 5]))
    near = sum(1 for i, _ in hits if not SECOND_PERSON.isdisjoint(words[max(0, i - 4):i + 5]))
    hidden = 0
    for w in DISGUISED.findall(low):
        plain = re.sub(r"[^a-z]", "", w.translate(DISGUISE)), re.sub(r"[^a-z]", "", w)
        hidden += any(p in INSULTS or p in CONTEMPT for p in plain)
    kinds = [sum(w in kind for _, w in hits) for kind in (INSULTS, CONTEMPT, THREATS)]
    letters, upper = max(1, sum(map(len, words))), sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = sum(map(text.count, ".,;:!?"))
    return (max(strongest, default=0.0), float(sum(strongest)), 1000 * len(found) / n, 1000 * addressed / n, *(1000 * k / n for k in kinds), math.log1p(len(hits)), 1000 * near / n, upper / letters,
            float(upper > letters / 2), marks / n, text.count("!") / n, 1000 * hidden / n, math.log1p(len(words)))


def fold_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("lexicon"), key), F.lit(FOLDS)).cast("int")


def learn_words(labelled: DataFrame) -> list[dict[str, float]]:
    """For each fold, the words that tell toxic documents of the other folds, with their log-odds.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic`` (0 or 1) and should be a bounded sample. Only
    words that toxic documents use more often are kept.
    """
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))))
    rows = labelled.select(fold_of(F.col("doc_id")).alias("fold"), "toxic", words.alias("word"))
    by_fold = rows.groupBy("word").pivot("fold", list(range(FOLDS))).agg(F.sum("toxic").alias("toxic"), F.count("toxic").alias("all"))
    seen = sum(F.coalesce(f"{k}_all", F.lit(0)) for k in range(FOLDS))
    bad = sum(F.coalesce(f"{k}_toxic", F.lit(0)) for k in range(FOLDS))
    totals = {r["fold"]: r for r in labelled.groupBy(fold_of(F.col("doc_id")).alias("fold")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).collect()}
    toxic = sum(r["toxic"] for r in totals.values())
    share = toxic / max(1, sum(r["all"] for r in totals.values()))
    table = by_fold.where((seen >= LEAST_DOCUMENTS) & (bad > share * seen)).na.fill(0).toPandas()
    lexicons = []
    for left_out in range(FOLDS):
        others = [k for k in range(FOLDS) if k != left_out]
        t, n = (table[[f"{k}_{c}" for k in others]].sum(axis=1).to_numpy(float) for c in ("toxic", "all"))
        all_toxic, everything = (sum(totals[k][c] for k in others if k in totals) for c in ("toxic", "all"))
        odds = np.log((t + 0.5) / (all_toxic + 1)) - np.log((n - t + 0.5) / (everything - all_toxic + 1))
        kept = (n >= LEAST_DOCUMENTS) & (odds > 0)
        lexicons.append(dict(zip(table["word"][kept], odds[kept].tolist())))
    return lexicons


def document_features(docs: DataFrame, lexicons: list[dict[str, float]] | None = None) -> DataFrame:
    """``doc_id`` and the features of each text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicons or [{}] * FOLDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                rows = [features(t or "", shared.value[k]) for t, k in zip(b.column("text").to_pylist(), b.column("fold").to_pylist())]
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    folded = docs.select("doc_id", "text", fold_of(F.col("doc_id")).alias("fold"))
    return folded.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def score(rows: DataFrame, labelled: DataFrame, max_rows: int = 20_000, trees: int = 20) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of each row of features.

    The trees learn from ``labelled`` (features and ``toxic``), from about ``max_rows`` of its
    rows at most, chosen by a hash of the key; a fifth of these are kept back to calibrate the
    scores. Rows with a null label teach nothing. If all labels are alike, or there are none,
    every score is the label's value, or 0.
    """
    spark = rows.sparkSession
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    labelled = saved(spark, labelled.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("double").alias("label"), *FEATURES), "labelled-features")
    total, toxic = labelled.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == total:
        return rows.select("doc_id", F.lit(1.0 if toxic else 0.0).alias("score"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    chosen = vectors.transform(labelled.where(draw < max_rows / total).coalesce(8))
    back = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5)) == 0
    train, rest = chosen.where(~back), chosen.where(back)
    if train.select("label").distinct().count() < 2 or rest.isEmpty():
        train = rest = vectors.transform(labelled)
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.2, seed=7).fit(train)

    def raw(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("raw", vector_to_array("probability")[1])

    steps = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(raw(rest))
    calibrated = steps.transform(raw(vectors.transform(rows)))
    # the steps are flat, so a little of the trees' own score keeps the order within a step
    return calibrated.select("doc_id", (0.98 * F.col("calibrated") + 0.02 * F.col("raw")).alias("score"))


def document_toxicity(spark: SparkSession, root: str, max_rows: int = 20_000) -> DataFrame:
    """Every document's toxicity, learned from four of five folds of the labelled documents.

    The lexicon, like the trees, learns from about ``max_rows`` labelled documents at most.
    """
    docs = read_table(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, root, "labels").where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / F.lit(1 << 20)
    chosen = labels.where(draw < max_rows / max(1, labels.count()))
    sample = saved(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled-texts")
    rows = saved(spark, document_features(docs, learn_words(sample)), "toxicity-features")
    return score(rows, rows.join(labels, "doc_id"), max_rows).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
