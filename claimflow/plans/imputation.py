"""Predicting the claim type of lines whose type is missing or invalid.

Lines typed 1 (private) or 2 (corporate) are labelled; every other line is to be predicted. Of
the labelled lines, those with ``line_no`` divisible by 5 are held out for evaluation and never
used in training. Features come from the claim line and its contract, never from other claims:

* the tidied contract type of the matched contract key (one value per key, so contract
  duplicates do not multiply lines);
* the log magnitude and sign of the amount, and the claim id's prefix and direction.

The model is a Spark ML logistic regression. Feature tables are built with joins on aggregated
keys, and training and scoring are distributed.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.conform import id_prefix, transaction_direction
from claimflow.session import run_dir
from claimflow.sources import landed

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5


def _features(claims: DataFrame, contracts: DataFrame) -> DataFrame:
    labelled = F.coalesce(F.col("CLAIM_TYPE").isin(1, 2), F.lit(False))
    lines = claims.select(
        "file_name",
        "line_no",
        "CONTRACT_SOURCE_SYSTEM",
        "CONTRACT_ID",
        F.when(labelled, (F.col("CLAIM_TYPE") == 2).cast("double")).alias("label"),
        F.coalesce(labelled & (F.pmod(F.col("line_no"), F.lit(HOLD_OUT_EVERY)) == 0), F.lit(False)).alias("held_out"),
        F.log1p(F.abs(F.col("AMOUNT").cast("double"))).alias("log_amount"),
        F.when(F.col("AMOUNT") < 0, 1.0).otherwise(0.0).alias("negative_amount"),
        F.coalesce(F.nullif(id_prefix("CLAIM_ID"), F.lit("")), F.lit("<none>")).alias("prefix"),
        F.coalesce(transaction_direction("CLAIM_ID"), F.lit("<none>")).alias("direction"),
    )
    tidy = F.lower(F.trim("CONTRACT_TYPE"))
    contract_type = (
        contracts.where(F.col("SOURCE_SYSTEM").isNotNull() & F.col("CONTRACT_ID").isNotNull())
        .groupBy(F.col("SOURCE_SYSTEM").alias("__sys"), F.col("CONTRACT_ID").alias("__cid"))
        .agg(F.max(F.when(tidy != "", tidy)).alias("contract_type"))
    )
    lines = lines.join(
        contract_type,
        (F.col("CONTRACT_SOURCE_SYSTEM") == F.col("__sys")) & (F.col("CONTRACT_ID") == F.col("__cid")),
        "left",
    ).drop("__sys", "__cid")
    return lines.select(
        "file_name", "line_no", "label", "held_out", "negative_amount", "prefix", "direction",
        F.coalesce(F.col("log_amount"), F.lit(0.0)).alias("log_amount"),
        F.col("log_amount").isNull().cast("double").alias("no_amount"),
        F.coalesce(F.col("contract_type"), F.lit("<none>")).alias("contract_type"),
    )


def _pipeline() -> Pipeline:
    cats = ["contract_type", "prefix", "direction"]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats])
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in cats]
        + ["log_amount", "no_amount", "negative_amount"],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def claim_type_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted type (1 private, 2 corporate) for lines to predict and for held-out lines.

    The accuracy on held-out lines is logged.
    """
    claims = landed.read_typed_claims(spark, tables_dir)
    contracts = landed.read_typed_contracts(spark, tables_dir)
    path = run_dir(spark, "claim-type-features")
    _features(claims, contracts).write.parquet(path)
    features = spark.read.parquet(path)
    train = features.where(F.col("label").isNotNull() & ~F.col("held_out"))
    # Loaded again, the model has no training summary, which would take the session to the tasks.
    model = run_dir(spark, "claim-type-model")
    _pipeline().fit(train).write().save(model)
    fitted = PipelineModel.load(model)
    scored = fitted.transform(features.where(F.col("label").isNull() | F.col("held_out")))
    p = vector_to_array("probability")[1]
    predictions = scored.select(
        "file_name",
        "line_no",
        "held_out",
        F.when(p >= 0.5, 2).otherwise(1).cast("bigint").alias("predicted_type"),
        p.cast("double").alias("p_corporate"),
    )
    right = ((p >= 0.5) == (F.col("label") == 1)).cast("double")
    report = scored.where("held_out").agg(F.count("*").alias("lines"), F.avg(right).alias("accuracy")).first()
    log.info("claim types: accuracy %s on %s held-out lines", report.accuracy, report.lines)
    return predictions


def held_out_accuracy(predictions: DataFrame, claims: DataFrame) -> DataFrame:
    """Accuracy on held-out lines and the share of their most common type."""
    truth = claims.select("file_name", "line_no", F.col("CLAIM_TYPE").alias("__truth"))
    held = predictions.where("held_out").join(truth, ["file_name", "line_no"]).where(
        F.col("__truth").isin(1, 2)
    )
    return held.agg(
        F.avg((F.col("predicted_type") == F.col("__truth")).cast("double")).alias("accuracy"),
        F.greatest(F.avg((F.col("__truth") == 1).cast("double")), F.avg((F.col("__truth") == 2).cast("double"))).alias(
            "majority_share"
        ),
    )
