"""Results over whole test tables: near duplicates against all pairs, learned scores on documents kept from training."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.llm import language, quality_model, toxicity
from tests.conftest import data_dir


def auc(scores, labels):
    """Chance that a positive document scores above a negative one; equal scores count half."""
    positive, negative = np.sort(scores[labels]), np.sort(scores[~labels])
    below = np.searchsorted(negative, positive, "left") + np.searchsorted(negative, positive, "right")
    return below.sum() / 2 / len(positive) / len(negative)


@pytest.mark.parametrize(
    "scored, label, kept_back, least",
    [(quality_model.document_quality, "quality", (5, 0), 0.98), (toxicity.toxic_documents, "toxic", (3, 1), 0.88)],
    ids=["quality", "toxicity"],
)
def test_scores_of_documents_kept_from_training(spark, scored, label, kept_back, least):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).cast("int").alias("label"))
    found = scored(spark, folder).where("held_out").join(labels.where("label IS NOT NULL"), "doc_id").toPandas()
    divisor, rest = kept_back
    assert (spark.createDataFrame(found[["doc_id"]]).where(F.crc32(F.col("doc_id").cast("string")) % divisor != rest).count()) == 0
    assert auc(found["score"].to_numpy(), found["label"].to_numpy() == 1) >= least


def test_languages_of_documents_kept_from_training(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out AND lang_pred <> 'und'").join(docs, "doc_id")
    row = found.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")).first()
    assert row.n > 1000 and row.right >= 0.99
