"""Language identification: words first, then ever shorter character n-grams.

Each word of a text gives every language a score, the log of its relative frequency there. A
word that was never seen is scored by its known character n-grams of the greatest length that
has any, from five letters down to one. A text goes to the language with the best mean score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.llm.common import in_fold, saved
from tickmart.sources.tables import read_table

UNDETERMINED = "und"
#: Greatest n-gram length. A word has a space at each end, so that its ends count.
LONGEST = 5
WORD = re.compile(r"[^\W\d_]+")
RESULT = "lang_pred string, score double"


@dataclass
class Model:
    """Log frequencies: ``rows`` maps a word (length 0) or an n-gram to its row of ``scores``."""

    languages: list[str]
    rows: list[dict[str, int]]
    scores: np.ndarray


def fit(labelled: DataFrame, per_language: int = 1000) -> Model:
    """Learn from rows with ``text`` and ``lang``; rows where either is null are left out.

    The model learns from a sample of about ``per_language`` different texts of each language (all,
    if it has no more), chosen by their hash, and keeps all their words and n-grams. Its size is
    bounded by the sample.
    """
    spark = labelled.sparkSession
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    texts = labelled.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], [{} for _ in range(LONGEST + 1)], np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    chosen = chosen.select("lang", "text").distinct()
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counts = saved(spark, chosen.select("lang", words.alias("word")).groupBy("lang", "word").count(), "words")
    features_of = counts.select("lang", "count", F.lit(0).alias("n"), F.col("word").alias("gram"))
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    for n in range(1, LONGEST + 1):
        grams = F.regexp_extract_all(padded, F.lit(f"(?=(.{{{n}}}))"), F.lit(1))
        features_of = features_of.union(counts.select("lang", "count", F.lit(n), F.explode(grams)))
    by_language = [F.sum(F.when(F.col("lang") == lang, F.col("count")).otherwise(0)).alias(f"k{i}") for i, lang in enumerate(languages)]
    learned = saved(spark, features_of.groupBy("n", "gram").agg(*by_language), "language-features").toArrow()

    lengths = learned["n"].to_numpy()
    seen = np.stack([learned[f"k{i}"].to_numpy() for i in range(len(languages))], axis=1).astype(float)
    rows: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    for number, (n, gram) in enumerate(zip(lengths.tolist(), learned["gram"].to_pylist())):
        rows[n][gram] = number
    scores = np.zeros(seen.shape, np.float32)
    for n in range(LONGEST + 1):  # each length is a distribution of its own
        own = np.flatnonzero(lengths == n)
        # what a language never shows is as rare in all of them: half an occurrence in the one with most text
        totals = np.maximum(seen[own].sum(axis=0), 1)
        scores[own] = np.log(np.maximum(seen[own] / totals, 0.5 / totals.max(initial=1)))
    return Model(languages, rows, scores)


def word_scores(words: list[str], model: Model) -> np.ndarray:
    """One row of language scores for each word; zeros for a word without a known letter."""
    known, offsets = [], []
    whole = model.rows[0].get
    for w in words:
        offsets.append(len(known))
        row = whole(w)
        if row is not None:
            known.append(row)
            continue
        w = f" {w} "
        for n in range(min(LONGEST, len(w)), 0, -1):
            get = model.rows[n].get
            found = [r for r in (get(w[i:i + n]) for i in range(len(w) - n + 1)) if r is not None]
            if found:
                known += found
                break
    sizes = np.diff([*offsets, len(known)])
    out = np.zeros((len(words), len(model.languages)))
    full = np.flatnonzero(sizes)
    if len(full):
        out[full] = np.add.reduceat(model.scores[known], np.array(offsets)[full], axis=0) / sizes[full, None]
    return out


def predict(texts: list[str | None], model: Model) -> tuple[list[str], list[float]]:
    """Language and score of each text; the score is the language's share of the mean likelihood of a word."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    found = [np.fromiter(map(numbers.__getitem__, WORD.findall((t or "").lower())), np.int64) for t in texts]
    if not model.languages or not numbers:
        return [UNDETERMINED] * len(texts), [0.0] * len(texts)
    by_word = word_scores(list(numbers), model)
    # signs like ½ are word characters, but a word has a letter
    lettered = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in numbers])
    if not lettered.all():
        found = [f[lettered[f]] for f in found]
    languages, scores = [], []
    for f in found:
        if not len(f):
            languages.append(UNDETERMINED)
            scores.append(0.0)
            continue
        mean = by_word[f].mean(axis=0)
        share = np.exp(mean - mean.max())
        languages.append(model.languages[int(mean.argmax())])
        scores.append(float(1 / share.sum()))
    return languages, scores


def with_languages(rows: DataFrame, text_of: Callable[[pa.RecordBatch], pa.Array], model: Model) -> DataFrame:
    """``rows`` with ``lang_pred`` and ``score``; ``text_of`` finds the texts in a batch, so they are sent only once."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                b = whole.slice(k, 500)
                found = predict(text_of(b).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([*b.columns, *map(pa.array, found)], [*names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInArrow(run, f"{fields}, {RESULT}")


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for every row, from its whole ``text`` alone.

    A null text or one without a letter is ``und`` with score 0; so is every text if the model
    has learned no language. Ties go to the language that sorts first. Columns of ``docs`` with
    the two result names are replaced.
    """
    return with_languages(docs.drop("lang_pred", "score"), lambda batch: batch.column("text"), model)


def keep_identified(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` in one of the languages they are labelled with themselves.

    Rows go if they are null, have no letter, or if no language stands out (``score`` under
    ``min_score``). Without any labelled row, all go. Repeated rows stay, and all columns stay as they are.
    """
    place = docs.columns.index("text")
    checked = with_languages(docs.select(F.struct("*").alias("row")), lambda batch: batch.column(0).field(place), fit(docs))
    return checked.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select("row.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = fit(docs.where(~held_out))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
