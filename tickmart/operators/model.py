"""Next-day direction classifier on the daily feature table (Spark ML).

Label: whether the same symbol's next trading row closes above its open (return > 0).
Features: the day's return and the 13 indicators, mean-imputed and standardised, fed to
a logistic regression. Training and scoring are distributed Spark ML stages.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickmart.schema import INDICATOR_COLUMNS
from tickmart.session import checkpoint_root

FEATURES = ["daily_return_pct"] + INDICATOR_COLUMNS
SPLIT_DATE = dt.date(2024, 1, 1)


def labelled(features: DataFrame) -> DataFrame:
    """Rows whose next row (same symbol) exists and has a return; label 1 when it is > 0."""
    nxt = F.lead("daily_return_pct").over(Window.partitionBy("symbol").orderBy("trade_date"))
    has_next = F.lead("trade_date").over(Window.partitionBy("symbol").orderBy("trade_date")).isNotNull()
    out = features.select("symbol", "trade_date", *FEATURES, nxt.alias("_next"), has_next.alias("_has_next"))
    out = out.filter(F.col("_has_next") & F.col("_next").isNotNull())
    return out.withColumn("label", F.when(F.col("_next") > 0, 1).otherwise(0).cast("int")).drop("_next", "_has_next")


def build_pipeline() -> Pipeline:
    imputed = [f"{c}_imp" for c in FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
            VectorAssembler(inputCols=imputed, outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=50, regParam=0.01),
        ]
    )


def train_and_score(features: DataFrame, model_path: str | None = None,
                    split: dt.date = SPLIT_DATE) -> tuple[DataFrame, dict]:
    """Fit on rows before ``split``; score rows on or after it.

    Returns (scores, metrics) with test accuracy and area under the ROC curve. Features
    are cast to double so columns that are all NULL in a split still impute.
    """
    data = labelled(features)
    data = data.select(
        "symbol", "trade_date", *[F.col(c).cast("double").alias(c) for c in FEATURES], "label",
        F.col("label").cast("double").alias("label_d"),
    )
    # fitting, both metrics and the scores read the same rows; they are built once
    checkpoint_root(features.sparkSession)
    data = data.checkpoint()
    known = data.filter(F.col("trade_date") < F.lit(split)).agg(*[F.count(c).alias(c) for c in FEATURES]).first()
    # a feature without a value to learn from says nothing
    data = data.withColumns({c: F.lit(0.0) for c in FEATURES if not known[c]})
    train = data.filter(F.col("trade_date") < F.lit(split))
    test = data.filter(F.col("trade_date") >= F.lit(split))
    model: PipelineModel = build_pipeline().fit(train)
    if model_path:
        model.write().save(model_path)
    scored = model.transform(test)
    prob = vector_to_array("probability")[1]
    out = scored.select(
        "symbol", "trade_date", "label", prob.alias("probability"),
        F.when(prob >= 0.5, 1).otherwise(0).cast("int").alias("prediction"),
    )
    metrics = {}
    if not test.isEmpty():
        metrics["test_accuracy"] = MulticlassClassificationEvaluator(
            labelCol="label_d", predictionCol="prediction", metricName="accuracy"
        ).evaluate(scored)
        metrics["test_roc_auc"] = BinaryClassificationEvaluator(
            labelCol="label_d", rawPredictionCol="rawPrediction", metricName="areaUnderROC"
        ).evaluate(scored)
    if model_path:
        spark = features.sparkSession
        spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.mode(
            "errorifexists"
        ).text(model_path.rstrip("/") + "_metrics")
    return out, metrics
