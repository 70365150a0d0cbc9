"""Language of a text: sparse multinomial logistic regression on TF-IDF weights of character n-grams.

Trained by follow-the-regularised-leader with an elastic-net penalty, which leaves most weights at
zero, and calibrated by a temperature. Once trained, the model is one table of logits per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.sampling import labelled_sample
from claimflow.llm.texts import byte_chunks, map_batches, texts_only

ORDERS = (2, 3, 4)
BUCKETS = 1 << 16
#: Texts of each language that the model is trained on, at most. Document frequencies count all.
SAMPLE = 1500
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
#: By code point: letters in lower case, all else as a blank. Characters beyond this table stay as they are.
LETTERS = np.array([ord(chr(k).lower()[0]) if chr(k).isalpha() else 32 for k in range(0x600)], np.uint32)
#: Blanks after each text, so that its last n-grams hold nothing of the next text.
PADDING = " " * (max(ORDERS) - 1)


@dataclass
class LanguageModel:
    languages: list[str]
    logits: np.ndarray  # per n-gram and language
    bias: np.ndarray


def characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each character of UTF-8 texts, and the texts' offsets in characters."""
    first = (data & 0xC0) != 0x80
    if first.all():
        return LETTERS[data], offsets
    points = np.frombuffer(data.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32)
    symbols = np.where(points < len(LETTERS), LETTERS[np.minimum(points, len(LETTERS) - 1)], points)
    return symbols, np.minimum(np.r_[0, np.cumsum(first)][offsets], len(symbols))


def gram_chunks(texts: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray], np.ndarray, np.ndarray]]:
    """Rows [first, last) with the buckets of the n-grams that begin at each character, an array for each order, and
    where each row's characters start and stop."""
    whole = pc.fill_null(texts, "").cast(pa.large_string())
    padded = pc.binary_join_element_wise(whole, pa.scalar("", whole.type), pa.scalar(PADDING, whole.type))
    for first, last, data, offsets in byte_chunks(padded):
        symbols, at = characters(data, offsets)
        grams, code, length = [], np.zeros(len(symbols) - len(PADDING), np.uint32), len(symbols) - len(PADDING)
        for k in range(max(ORDERS)):
            code = code * np.uint32(16777619) + symbols[k : k + length]
            if k + 1 in ORDERS:
                grams.append(((code + np.uint32(k)) * np.uint32(2654435769)) >> np.uint32(16))
        yield first, last, grams, at[:-1], at[1:] - len(PADDING)


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each bucket occurs."""

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for _, _, grams, starts, stops in gram_chunks(batch["text"]):
            for a, b in zip(starts, stops):
                seen = np.zeros(BUCKETS, bool)
                for gram in grams:
                    seen[gram[a:b]] = True
                counts[:-1] += seen
        counts[-1] = len(batch)
        found = np.flatnonzero(counts)
        yield {"bucket": found, "n": counts[found]}

    counts = np.zeros(BUCKETS + 1)
    for row in map_batches(docs, work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return int(counts[-1]), counts[:-1]


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: np.ndarray, classes: int, idf: np.ndarray, epochs: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Weights per n-gram and class, and biases, divided by the best temperature for unseen texts."""
    rows = []
    for text in texts:
        grams = np.concatenate(next(gram_chunks(pa.array([text])))[2])
        found, counts = np.unique(grams, return_counts=True)
        rows.append((np.r_[found, BUCKETS], np.r_[counts * idf[found] / max(1, len(grams)), 1.0]))
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA * 0.01 + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(3).permutation(len(rows))
    kept, fresh = order[len(order) // 5 :], order[: len(order) // 5]
    for _ in range(epochs):
        for k in kept:
            at, x = rows[k]
            w = weights(at)
            miss = softmax(x @ w)
            miss[labels[k]] -= 1
            step = x[:, None] * miss
            more = n[at] + step**2
            z[at] += step - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
    w = weights(slice(None))
    best = 1.0
    if len(fresh):
        logits = np.array([rows[k][1] @ w[rows[k][0]] for k in fresh])
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(fresh)), labels[fresh]] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
        best = min(loss, key=loss.get)
    return w[:-1] / best, w[-1] / best


def train_on(docs: DataFrame) -> LanguageModel:
    """Fit on the ``text`` and ``lang`` of ``docs``; rows with a null in either are left out."""
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    rows = labelled_sample(known.select("doc_id", "text"), known.select("doc_id", F.col("lang").alias("label")), SAMPLE).collect()
    languages = sorted({row.label for row in rows})
    if not languages:
        return LanguageModel(["und"], np.zeros((BUCKETS, 1), np.float32), np.zeros(1))
    size, counts = document_frequencies(known)
    idf = np.log((1 + size) / (1 + counts)) + 1
    labels = np.array([languages.index(row.label) for row in rows])
    weights, bias = fit([row.text for row in rows], labels, len(languages), idf)
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias)


def languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row; score is the predicted language's probability.

    Texts that are null or without any letter are "und" with score 0, as are all if nothing was
    learned. Repeated rows keep their own results. Columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        model = shared.value
        for first, last, grams, starts, stops in gram_chunks(batch["text"]):
            sums = np.zeros((last - first, len(model.languages)))
            for k, (a, b) in enumerate(zip(starts, stops)):
                # Whole texts, in blocks that fit the processor's cache.
                for at in range(a, b, 1 << 14):
                    sums[k] += sum(model.logits[gram[at : min(b, at + (1 << 14))]].sum(axis=0) for gram in grams)
            chances = softmax(sums / np.maximum(1, len(ORDERS) * (stops - starts))[:, None] + model.bias)
            names = np.array(model.languages, object)[chances.argmax(axis=1)]
            yield {"doc_id": batch["doc_id"].slice(first, last - first), "lettered": batch["lettered"].slice(first, last - first), "lang_pred": names, "score": chances.max(axis=1)}

    lettered = texts_only(docs).withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = map_batches(lettered, work, "doc_id long, lettered boolean, lang_pred string, score double")
    return found.select(
        "doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages(docs, train_on(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
