"""Vector-similarity retrieval of per-symbol summaries for analyst questions.

Texts become sparse TF-IDF vectors over their tokens; cosine similarity is computed as a
sparse dot product through an inverted index: question tokens join document tokens on
the token itself, so only pairs sharing a weighted token are ever formed (no pairing of
every question with every document). Tokens found in every document have IDF 0 and
contribute nothing, so they are left out of the join exactly. The k best documents per
question come from ``row_number`` over the scored pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.session import checkpoint_root

TOKEN_SPLIT = r"[^\p{L}\p{N}.\-]+"


def tokens(text_col: str) -> F.Column:
    """Lower-cased word tokens; symbols such as 'pelika.ns' stay whole."""
    words = F.split(F.lower(F.col(text_col)), TOKEN_SPLIT)
    cleaned = F.transform(words, lambda w: F.regexp_replace(w, r"^[.\-]+|[.\-]+$", ""))
    return F.filter(cleaned, lambda w: F.length(w) > 0)


def _tf(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    exploded = df.select(F.col(id_col).alias("id"), F.explode(tokens(text_col)).alias("token"))
    return exploded.groupBy("id", "token").agg(F.count(F.lit(1)).cast("double").alias("tf"))


def typical(vectors: DataFrame, norms: DataFrame, k: int) -> list:
    """The k documents nearest to the mean of all document vectors (k values on the driver)."""
    unit = vectors.join(norms, "id").select("id", "token", (F.col("w") / F.col("dn")).alias("u"))
    mean = unit.groupBy("token").agg(F.sum("u").alias("m"))
    near = unit.join(mean, "token").groupBy("id").agg(F.sum(F.col("u") * F.col("m")).alias("near"))
    return [r["id"] for r in near.orderBy(F.desc("near"), "id").limit(k).collect()]


def top_k_similar(questions: DataFrame, docs: DataFrame, k: int = 3) -> DataFrame:
    """Per question the k documents of highest TF-IDF cosine similarity.

    ``questions(question_id, question)``, ``docs(doc_id, text)``. Output:
    ``question_id, rank, doc_id, score``. The k most typical documents stand in, with score 0,
    where fewer than k share a weighted token with the question, so that a general question
    gets context too.
    """
    d_tf = _tf(docs, "doc_id", "text")
    n_docs = float(docs.count())  # one scalar: the document count of the IDF formula
    df = d_tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("token", F.log((F.lit(n_docs) + 1.0) / (F.col("df") + 1.0)).alias("idf"))
    idf = idf.filter(F.col("idf") > 0)
    d_vec = d_tf.join(idf, "token").select("id", "token", (F.col("tf") * F.col("idf")).alias("w"))
    d_norm = d_vec.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("dn"))
    q_vec = _tf(questions, "question_id", "question").join(idf, "token").select(
        "id", "token", (F.col("tf") * F.col("idf")).alias("w")
    )
    q_norm = q_vec.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("qn"))
    pairs = q_vec.alias("q").join(d_vec.alias("d"), "token").groupBy(
        F.col("q.id").alias("question_id"), F.col("d.id").alias("doc_id")
    ).agg(F.sum(F.col("q.w") * F.col("d.w")).alias("dot"))
    scored = pairs.join(q_norm.withColumnRenamed("id", "question_id"), "question_id").join(
        d_norm.withColumnRenamed("id", "doc_id"), "doc_id"
    ).select("question_id", "doc_id", (F.col("dot") / (F.col("qn") * F.col("dn"))).alias("score"))
    general = typical(d_vec, d_norm, k)
    if general:
        scored = scored.union(questions.select("question_id", F.explode(F.array(*map(F.lit, general))), F.lit(0.0)))
        scored = scored.groupBy("question_id", "doc_id").agg(F.max("score").alias("score"))
    w = Window.partitionBy("question_id").orderBy(F.col("score").desc(), F.col("doc_id"))
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def summary_context(questions: DataFrame, summaries: DataFrame, k: int = 3) -> DataFrame:
    """For every question, the k most similar per-symbol summaries with their text.

    The summaries (one row per symbol) are checkpointed to the shared checkpoint folder
    so the several branches of the similarity plan read them instead of recomputing the
    feature pipeline.
    """
    checkpoint_root(summaries.sparkSession)
    docs = summaries.select(F.col("symbol").alias("doc_id"), F.col("summary_text").alias("text")).checkpoint()
    best = top_k_similar(questions.select("question_id", "question"), docs, k)
    return best.join(docs, "doc_id").select(
        "question_id", F.col("rank").cast("int").alias("rank"), F.col("doc_id").alias("symbol"), "score",
        F.col("text").alias("context"),
    )
