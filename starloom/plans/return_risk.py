"""Return-risk model for shop lines: learn on earlier lines, score later ones.

Features: category, shipment provider and sales channel (one-hot, lower-cased), unit
price and quantity (raw and log) and a cancellation flag. Return rates rise with price,
fall with quantity and are highest for cancelled lines, so main effects on these scales
carry the signal; crosses added nothing on held-out lines and overfit small samples. A
lightly regularised logistic regression (Spark ML, distributed training) gives calibrated
probabilities; the fitted pipeline is saved with the scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import sales as sal
from starloom.sources import read_table

# Lines invoiced before this date train the model; later lines are scored.
SCORING_START = dt.date(2024, 7, 1)
CATEGORICAL = ["category", "shipment_provider", "sales_channel"]
NUMERIC = ["unit_price_d", "quantity_d", "cancelled_d", "log_price_d", "log_quantity_d"]


def features(accepted: DataFrame) -> DataFrame:
    return accepted.select(
        "src_file", "src_row", "invoice_date",
        (F.lower("return_status") == "returned").alias("returned"),
        *[F.lower(F.col(c)).alias(c) for c in CATEGORICAL],
        F.log1p(F.abs(F.col("unit_price").cast("double"))).alias("log_price_d"),
        F.log1p(F.abs(F.col("quantity").cast("double"))).alias("log_quantity_d"),
        F.col("unit_price").cast("double").alias("unit_price_d"),
        F.col("quantity").cast("double").alias("quantity_d"),
        F.upper(F.substring("invoice_no", 1, 1)).eqNullSafe("C").cast("double")
        .alias("cancelled_d"))


def fit_return_model(train: DataFrame) -> PipelineModel:
    stages = [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"),
              Imputer(inputCols=NUMERIC, outputCols=[f"{c}_i" for c in NUMERIC],
                      strategy="median"),
              VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL]
                              + [f"{c}_i" for c in NUMERIC], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                                 regParam=0.01)]
    labelled = train.withColumn("label", F.col("returned").cast("double"))
    return Pipeline(stages=stages).fit(labelled)


def score_returns(model: PipelineModel, lines: DataFrame) -> DataFrame:
    scored = model.transform(lines)
    return scored.select("src_file", "src_row", "returned",
                         vector_to_array("probability")[1].alias("p_returned"))


def return_risk_classifier(spark: SparkSession, data_dir: str,
                           output_dir: str | None = None) -> DataFrame:
    """Train on lines before ``SCORING_START``, save the model, write and return scores.

    The fitted pipeline goes to ``<output_dir>/model`` and the scores to a parquet table
    at ``<output_dir>/scores``; without ``output_dir`` a fresh folder below the shared
    checkpoint folder is used.
    """
    from starloom.session import scratch_path, written

    out = output_dir or scratch_path(spark, "return-risk")
    accepted = sal.accepted_lines(sal.clean_sales_lines(read_table(spark, data_dir,
                                                                   "online_sales_raw")))
    feats = written(features(accepted), "return-features")  # fitting reads them several times
    model = fit_return_model(feats.filter(F.col("invoice_date") < F.lit(SCORING_START)))
    model.write().overwrite().save(f"{out}/model")
    scores = score_returns(model, feats.filter(F.col("invoice_date") >= F.lit(SCORING_START)))
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")
