"""Text quality: a regularised quadratic discriminant over transformed document statistics.

Means and covariances of each class come from all labelled documents, by one aggregate. Covariances are
shrunk towards their diagonal; a score compares the log-densities of the two classes, by Mahalanobis
distances from Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.storage import stored
from claimflow.llm.texts import LOWER, byte_chunks, map_batches, prefix_hash, span_hash, texts_only, word_spans

SHRINKAGE = 0.1
#: Log-densities of dependent statistics overstate what they know.
TEMPER = 0.25
ACCEPT = 0.3
STATISTICS = 9


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of transformed statistics for each text."""
    starts, stops, first = word_spans(data, offsets)
    words = span_hash(prefix_hash(LOWER[data]), starts, stops)
    count = np.diff(first)

    def share(which: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(which)]
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(1, np.diff(offsets))

    unique, top = np.zeros(len(count)), np.zeros(len(count))
    for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b > a:
            times = np.unique(words[a:b], return_counts=True)[1]
            unique[k], top[k] = len(times) / (b - a), times.max() / (b - a)
    letters = np.r_[0, np.cumsum(stops - starts)]
    mean = (letters[first[1:]] - letters[first[:-1]]) / np.maximum(1, count)
    upper, marks = (data >= 65) & (data <= 90), (data > 32) & (data < 127) & ~np.isin(LOWER[data], np.arange(97, 123))
    shares = [share(upper), share(marks), share((data >= 48) & (data <= 57)), share(data == 10), top]
    return np.stack([np.log1p(count), np.log1p(mean), unique, unique * np.log1p(count)] + [np.sqrt(x) for x in shares], axis=1)


@dataclass
class QualityModel:
    means: np.ndarray
    inverse_factors: np.ndarray  # of each class's Cholesky factor
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if not len(self.means):
            return np.full(len(x), 0.5)
        density = [c - 0.5 * np.square((x - m) @ f.T).sum(axis=1) for m, f, c in zip(self.means, self.inverse_factors, self.constants)]
        return 1 / (1 + np.exp(-np.clip(TEMPER * (density[1] - density[0]), -30, 30)))


def document_statistics(docs: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, last, data, offsets in byte_chunks(batch["text"]):
            yield {"doc_id": batch["doc_id"].slice(first, last - first), "x": list(statistics(data, offsets))}

    return map_batches(texts_only(docs), work, "doc_id long, x array<double>")


def fit(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Class moments over all rows of ``labels`` (doc_id, label 0 or 1); rows with a null don't count."""
    rows = stats.join(labels.where("label in (0, 1)").dropDuplicates(["doc_id"]), "doc_id")
    x = [F.col("x")[k] for k in range(STATISTICS)]
    sums = [F.sum(a).alias(f"s{i}") for i, a in enumerate(x)]
    products = [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(STATISTICS) for j in range(i + 1)]
    found = sorted(rows.groupBy("label").agg(F.count("*").alias("n"), *sums, *products).collect(), key=lambda row: row.label)
    if len(found) < 2:
        return QualityModel(np.zeros((0, STATISTICS)), np.zeros((0, STATISTICS, STATISTICS)), np.zeros(0))
    means, factors, constants = [], [], []
    for row in found:
        mean = np.array([row[f"s{i}"] for i in range(STATISTICS)]) / row.n
        second = np.array([[row[f"p{max(i, j)}_{min(i, j)}"] for j in range(STATISTICS)] for i in range(STATISTICS)]) / row.n
        spread = second - np.outer(mean, mean)
        spread = (1 - SHRINKAGE) * spread + SHRINKAGE * np.diag(np.diag(spread)) + 1e-4 * np.eye(STATISTICS)
        factor = np.linalg.cholesky(spread)
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        constants.append(np.log(row.n) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(constants))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score): how likely each document has label 1, learned from ``labels``.

    Null and empty texts have all statistics at 0 and score like any other. Repeated rows keep their
    own scores. If the labels are of one kind only, all score 0.5. Columns other than doc_id and text
    are ignored.
    """
    stats = stored(document_statistics(docs), "statistics")
    model = fit(stats, labels)

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        x = batch["x"].flatten().to_numpy().reshape(-1, STATISTICS)
        yield {"doc_id": batch["doc_id"], "score": model.scores(x)}

    return map_batches(stats, work, "doc_id long, score double")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = quality_scores(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
