"""A bounded sample of labelled documents, to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """(text, label) of about ``per_class`` documents of each label, or all if there are fewer.

    ``labels`` has doc_id and label; rows with a null are left out. The choice hangs on doc_id alone,
    so it's the same in every run.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labels.join(F.broadcast(sizes), "label").where(place * F.col("n") < per_class).select("doc_id", "label")
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "label")
