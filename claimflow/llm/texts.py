"""Whole texts as byte arrays inside Spark tasks, and hashes of their words and shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
#: For work that keeps a dozen numbers for each byte.
SMALL_CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
SYMBOLS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def map_batches(
    docs: DataFrame, work: Callable[[pa.RecordBatch], Iterator[dict]], schema: str
) -> DataFrame:
    """Run ``work`` on each Arrow batch of ``docs``; it yields dicts of columns in schema order."""
    target = docs.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(target)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in work(batch):
                arrays = [pa.array(columns[f.name], type=f.type) for f in arrow]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return docs.mapInArrow(run, target)


def byte_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows [first, last) with their UTF-8 bytes end to end and each row's offset; null is empty.

    A chunk holds about ``chunk_bytes``, or one text if that is longer.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(at, at[first] + chunk_bytes, "right")) - 1
        last = min(len(texts), max(last, first + 1))
        yield first, last, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    for base in (BASE, _INVERSE):
        if len(_powers.get(base, ())) < n:
            steps = np.full(max(n, CHUNK_BYTES + 4096), base, np.uint64)
            steps[0] = 1
            _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[BASE][:n], _powers[_INVERSE][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` reads the hash of any span from it."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(SYMBOLS[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of the bytes in [start, stop), equal for equal bytes wherever they stand."""
    return mixed((sums[stop] - sums[start]) * powers(len(sums))[1][start] + (stop - start).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every run of non-blank bytes, and each row's first word number."""
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = ~SPACE[data]
    here, edge = word[1:-1], np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(here & (~word[:-2] | edge[:-1]))
    stops = np.flatnonzero(here & (~word[2:] | edge[1:])) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its shingles of ``size`` words, A-Z lower-cased.

    A row with fewer words has one shingle of all its words; one without words has none.
    """
    data = LOWER[data]
    starts, stops, first = word_spans(data, offsets)
    words = span_hash(prefix_hash(data), starts, stops)
    shingles = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        shingles = mixed(shingles + words[k : k + len(shingles)] + np.uint64(k))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            yield np.unique(shingles[a : b - size + 1])
        else:
            whole = np.zeros(min(1, b - a), np.uint64)
            for k in range(b - a):
                whole = mixed(whole + words[a + k : a + k + 1] + np.uint64(k + 1000 * (b - a)))
            yield whole


def texts_only(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` as a long and ``text``, whatever other columns the table carries."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
