"""Retrieval against a brute-force cosine ranking; the classifier's held-out metrics."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tickmart.operators.model import train_and_score
from tickmart.operators.retrieval import tokens, top_k_similar
from tickmart.plans import jobs


def test_top_k_matches_brute_force(spark):
    # made-up texts for the test
    docs = [
        (1, "NOVX rallied on strong volume, RSI near overbought"),
        (2, "ZEDC-USD fell sharply; oversold bounce possible"),
        (3, "SARVO.NS flat week, low volume and narrow range"),
        (4, "volume spike on NOVX after earnings"),
    ]
    questions = [(10, "Is NOVX overbought after the volume spike?"), (11, "What about SARVO.NS range?"),
                 (12, "nothing in common zzz")]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    q = spark.createDataFrame(questions, "question_id long, question string")
    got = {(r.question_id, r.rank): (r.doc_id, r.score) for r in top_k_similar(q, d, k=2).collect()}

    dtok = {r.doc_id: r.t for r in d.select("doc_id", tokens("text").alias("t")).collect()}
    qtok = {r.question_id: r.t for r in q.select("question_id", tokens("question").alias("t")).collect()}
    n = len(dtok)
    df = Counter(t for ts in dtok.values() for t in set(ts))
    idf = {t: math.log((n + 1) / (c + 1)) for t, c in df.items()}

    def vec(ts):
        tf = Counter(ts)
        return {t: c * idf[t] for t, c in tf.items() if idf.get(t, 0) > 0}

    for qid, qt in qtok.items():
        qv = vec(qt)
        scores = []
        for did, dt_ in dtok.items():
            dv = vec(dt_)
            dot = sum(w * dv.get(t, 0.0) for t, w in qv.items())
            if dot > 0:
                scores.append((-(dot / (math.sqrt(sum(x * x for x in qv.values())) * math.sqrt(sum(x * x for x in dv.values())))), did))
        scores.sort()
        for rank, (neg, did) in enumerate(scores[:2], start=1):
            g_doc, g_score = got[(qid, rank)]
            assert g_doc == did and abs(g_score + neg) < 1e-12
        # typical documents fill up, so every question gets two
        assert all(got[(qid, rank)][1] == 0 for rank in range(len(scores[:2]) + 1, 3)) and (qid, 3) not in got


def test_model_reports_held_out_metrics(spark, sf001):
    scores, metrics = train_and_score(jobs.feature_rows(spark, sf001))
    assert 0.0 <= metrics["test_accuracy"] <= 1.0 and 0.0 <= metrics["test_roc_auc"] <= 1.0
    labelled = scores.agg(F.count("*"), F.min("trade_date")).first()
    assert labelled[0] > 0 and str(labelled[1]) >= "2024-01-01"
