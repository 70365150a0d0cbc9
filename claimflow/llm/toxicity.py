"""Toxic documents: a support vector machine over a string kernel, on sentences.

The kernel counts common subsequences of four letters that lie within ``SPAN`` characters, each
character skipped halving the weight, so "id-iot" and "i d i o t" stay close to "idiot". Nyström
landmarks are words of the training texts. Once trained, the machine is a table of weights per
subsequence. A sentence scores as its worst fragment of ``FRAGMENT`` places, a sum of lookups, so that
long sentences gather no noise; a document scores as its worst sentence.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.sampling import labelled_sample
from claimflow.llm.texts import byte_chunks, map_batches, texts_only

ORDER, SPAN, DECAY = 4, 6, 0.5
FRAGMENT = 8
BUCKETS = 1 << 20
PATTERNS = [(0, *rest) for rest in combinations(range(1, SPAN), ORDER - 1)]
#: Documents of each label that the machine is trained on, at most.
SAMPLE = 2000
LANDMARKS = 256
#: A document is rejected from this score on.
REJECT = 0.7
#: Letters as 1-26 in either case, bytes of other alphabets as 32-63, all else as 0.
LETTERS = np.zeros(256, np.uint8)
LETTERS[65:91] = LETTERS[97:123] = np.arange(1, 27)
LETTERS[128:] = 32 + np.arange(128) % 32
STOPS = np.isin(np.arange(256), [10, 33, 46, 63])


@dataclass
class ToxicityModel:
    weights: np.ndarray  # per subsequence bucket
    slope: float
    offset: float


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all rows with single gaps between words, the sentences' starts, and each row's first
    sentence. Letters that stand alone one after another become a word."""
    letters = LETTERS[data]
    stop = STOPS[data]
    # A full stop inside "i.d.i.o.t" ends nothing.
    stop[:-1] &= (letters[1:] == 0)
    stop[offsets[1:][offsets[1:] > 0] - 1] = True
    edge = np.pad(letters, 2)
    gap = letters == 0
    alone = (edge[1:-3] == 0) & (edge[3:-1] == 0) & ~gap
    around = np.pad(alone, 1)
    keep = ~gap | ((edge[1:-3] != 0) & ~(around[:-2] & around[2:]))
    place = np.r_[0, np.cumsum(keep)]
    starts = np.unique(np.r_[offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(stop[:-1]) + 1].astype(np.int64))
    return letters[keep], place[starts], np.searchsorted(starts, offsets)


def buckets(letters: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For each way to skip characters: its weight, and the bucket of the subsequence at each place."""
    padded = np.pad(letters, (0, SPAN)).astype(np.uint32)
    for pattern in PATTERNS:
        code = np.zeros(len(letters), np.uint32)
        for k, at in enumerate(pattern):
            code |= padded[at : at + len(letters)] << np.uint32(6 * k)
        yield DECAY ** (pattern[-1] + 1 - ORDER), (code * np.uint32(2654435769)) >> np.uint32(12)


def fragment_scores(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of the fragment from each place on."""
    total = np.zeros(len(letters) + FRAGMENT)
    np.cumsum(sum(weight * weights[bucket] for weight, bucket in buckets(letters)), out=total[1 : len(letters) + 1])
    total[len(letters) + 1 :] = total[len(letters)]
    return total[FRAGMENT:] - total[:-FRAGMENT]


def sentence_scores(letters: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    if not len(letters):
        return np.zeros(len(starts))
    # A sentence without letters takes the next one's first fragment, or the last of all.
    return np.maximum.reduceat(fragment_scores(letters, weights), np.minimum(starts, len(letters) - 1))


def worst(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each row's highest sentence score; 0 for rows without sentences."""
    result = np.zeros(len(first) - 1)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        result[filled] = np.maximum.reduceat(scores, first[filled])
    return result


def kernel_rows(texts: list[np.ndarray], places: list[tuple[int, int]], known: np.ndarray) -> np.ndarray:
    """Weights of the ``known`` buckets in the fragment at each (text, place)."""
    rows = np.zeros((len(places), len(known)), np.float32)
    for row, (text, place) in enumerate(places):
        for weight, bucket in buckets(texts[text][place : place + FRAGMENT + SPAN]):
            at = np.minimum(np.searchsorted(known, bucket[:FRAGMENT]), len(known) - 1)
            hit = known[at] == bucket[:FRAGMENT]
            np.add.at(rows[row], at[hit], weight)
    return rows


def landmark_words(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Words that mark toxic texts most, and as many that are merely common."""
    seen: dict[str, list[int]] = {}
    for text, label in zip(texts, toxic):
        for word in set(text.lower().split()):
            if 3 < len(word) < 30:
                seen.setdefault(word, [0, 0])[int(label)] += 1
    clean, bad = max(1, int((~toxic).sum())), max(1, int(toxic.sum()))
    odds = {w: np.log((b + 0.5) / bad) - np.log((a + 0.5) / clean) for w, (a, b) in seen.items()}
    telling = sorted(seen, key=lambda w: (-odds[w] * np.sqrt(seen[w][1]), w))[: LANDMARKS // 2]
    common = sorted(set(seen) - set(telling), key=lambda w: (-sum(seen[w]), w))[: LANDMARKS // 2]
    return telling + common


def support_vectors(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum())) * len(y) * cost
    w = np.zeros(x.shape[1])
    for _ in range(20):
        active = y * (x @ w) < 1
        a = x[active] * share[active, None]
        after = np.linalg.solve(a.T @ x[active] + np.eye(len(w)), a.T @ y[active])
        if np.allclose(after, w, atol=1e-6):
            break
        w = after
    return w


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of label 1, with smoothed targets."""
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    x, w = np.c_[x, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def train(texts: list[str], toxic: np.ndarray, rounds: int = 3) -> ToxicityModel:
    """Fit on whole texts; only a toxic text's worst sentence by the machine so far counts as toxic."""
    if not len(texts) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, -3.0)
    words = landmark_words(texts, toxic)
    encoded = [LETTERS[np.frombuffer(word.encode(), np.uint8)] for word in words]
    # Subsequences with a gap or an end in them are none.
    found = [[(w, b[: max(0, len(e) - p[-1])]) for p, (w, b) in zip(PATTERNS, buckets(e))] for e in encoded]
    known = np.unique(np.concatenate([b for one in found for _, b in one] + [np.zeros(1, np.uint32)]))
    marks = np.zeros((len(words), len(known)), np.float64)
    for row, one in enumerate(found):
        for weight, bucket in one:
            np.add.at(marks[row], np.searchsorted(known, bucket), weight)
    marks /= np.maximum(np.linalg.norm(marks, axis=1, keepdims=True), 1e-9)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    kept = values > 1e-4
    project = marks.T @ (vectors[:, kept] / np.sqrt(values[kept]))  # from buckets to Nyström features

    # Text by text, which keeps the arrays small.
    data = [np.frombuffer(text.encode(), np.uint8) for text in texts]
    letters = [sentences(text, np.array([0, len(text)]))[0] for text in data]
    weights = np.zeros(BUCKETS, np.float32)
    half = len(words) // 2
    weights[known] = marks[:half].sum(axis=0) - marks[half:].sum(axis=0)
    filled = [row for row, text in enumerate(letters) if len(text)]
    chance = np.random.default_rng(5)
    clean = [row for row in filled if not toxic[row]]
    chosen = {(row, int(chance.integers(len(letters[row])))): -1.0 for _ in range(3) for row in clean}
    features: dict[tuple[int, int], np.ndarray] = {}
    for _ in range(rounds):
        for row in filled:
            top = int(np.argmax(fragment_scores(letters[row], weights)))
            chosen[row, top] = 1.0 if toxic[row] else -1.0
        new = [k for k in chosen if k not in features]
        for at in range(0, len(new), 1000):
            part = new[at : at + 1000]
            features |= zip(part, (kernel_rows(letters, part, known) @ project).astype(np.float32))
        machine = support_vectors(np.array([features[k] for k in chosen]), np.array(list(chosen.values())))
        weights[known] = project @ machine[:-1]
        chosen = {k: v for k, v in chosen.items() if v < 0}
    margins = np.zeros(len(texts))
    for row in filled:
        margins[row] = fragment_scores(letters[row], weights).max()
    return ToxicityModel(weights, *fit_logistic(margins, toxic))


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a sample of ``docs`` that ``labels`` (doc_id, label 0 or 1) covers.

    One task fits the machine, as the sample is bounded; only the finished model comes to the driver.
    """
    sample = labelled_sample(texts_only(docs), labels, SAMPLE).where("text is not null")
    sample = sample.withColumn("place", F.monotonically_increasing_id()).repartition(1).sortWithinPartitions("place")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += batch["text"].to_pylist()
            toxic += [label == 1 for label in batch["label"].to_pylist()]
        model = pickle.dumps(train(texts, np.array(toxic, bool)))
        yield pa.RecordBatch.from_pydict({"model": pa.array([model], pa.binary())})

    fitted = sample.mapInArrow(fit, "model binary").first()
    # An empty sample can have no task at all.
    return pickle.loads(fitted.model) if fitted else train([], np.zeros(0, bool))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row, from 0 to 1.

    Null, empty and letterless texts score as one clean sentence. Repeated rows keep their own scores.
    Without labels of both kinds to learn from, all score alike, near 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        model = shared.value
        for first, last, data, offsets in byte_chunks(batch["text"]):
            margins = np.zeros(last - first)
            if len(data):
                letters, starts, rows = sentences(data, offsets)
                margins = worst(sentence_scores(letters, starts, model.weights), rows)
            score = 1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30)))
            yield {"doc_id": batch["doc_id"].slice(first, last - first), "score": score}

    return map_batches(texts_only(docs), work, "doc_id long, score double")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_on(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted")
    )
