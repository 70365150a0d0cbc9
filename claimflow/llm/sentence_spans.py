"""Repeated runs of sentences: every run but its first occurrence in the corpus is removed.

A run starts at every sentence and takes the fewest sentences, two at least, that hold
``RUN_WORDS`` words. One more run ends with each text; it's the whole text if that is shorter. Sentences end at a full
stop, ! or ?, also in their East Asian forms, or at a line end; very long ones count as several. In scripts without
blanks each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.storage import stored, with_ids
from claimflow.llm.texts import byte_chunks, map_batches, mixed, powers, prefix_hash, span_hash, texts_only, word_spans

RUN_WORDS = 20
LONGEST = 16
ENDS = np.isin(np.arange(256), [33, 46, 63])
WIDE_ENDS = [int.from_bytes(sign.encode()) for sign in "。！？"]


def counted_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_spans``, but East Asian characters (three bytes, the first from E3 to ED) begin words of their own."""
    starts, stops, first = word_spans(data, offsets)
    wide = np.flatnonzero((data >= 0xE3) & (data <= 0xED))
    if not len(wide):
        return starts, stops, first
    begun = np.union1d(starts, wide)
    ended = np.minimum(stops[np.searchsorted(stops, begun, "right")], np.r_[begun[1:], len(data)])
    return begun, ended, np.searchsorted(begun, offsets)


def closing(data: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether the words that end at ``stops`` end a sentence."""
    wide = sum(data[np.maximum(stops - k - 1, 0)].astype(np.int64) << (8 * k) for k in range(3))
    return ENDS[data[stops - 1]] | np.isin(wide, WIDE_ENDS)


def sentence_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each sentence's first byte; and of each run its row, its first sentence in the row, the number of
    sentences and the name of its words."""
    starts, stops, first = counted_words(data, offsets)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    lines = np.r_[0, np.cumsum(data == 10)]
    new = np.r_[True, closing(data, stops[:-1]) | (lines[starts[1:]] != lines[starts[:-1]])]
    new[first[first < len(starts)]] = True
    opening = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    sentence = np.flatnonzero(new | ((np.arange(len(new)) - opening) % LONGEST == 0))
    row = np.searchsorted(first, sentence, "right") - 1
    edges = np.r_[sentence, len(starts)]
    stop = np.maximum(np.searchsorted(edges, sentence + RUN_WORDS), np.arange(len(sentence)) + 2)
    inside = edges[np.minimum(stop, len(edges) - 1)] <= first[row + 1]
    inside &= stop < len(edges)
    begin = np.flatnonzero(inside)
    # The last run of each row with words: as short as the others can be, or the whole row.
    rows = np.unique(row)
    opens, ends = np.searchsorted(row, rows), np.searchsorted(row, rows, "right")
    last = np.searchsorted(sentence, first[rows + 1] - RUN_WORDS, "right") - 1
    begin = np.r_[begin, np.maximum(np.minimum(last, ends - 2), opens)]
    stop = np.r_[stop[inside], ends]
    words = span_hash(prefix_hash(data), starts, stops)
    sums = np.r_[np.uint64(0), np.cumsum(words * powers(len(words))[0])]
    name = mixed((sums[edges[stop]] - sums[sentence[begin]]) * powers(len(sums))[1][sentence[begin]])
    return starts[sentence], row[begin], begin - np.searchsorted(row, row[begin]), stop - begin, name.view(np.int64)


def all_runs(docs: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for first, last, data, offsets in byte_chunks(batch["text"]):
            _, row, sentence, n, name = sentence_runs(data, offsets)
            yield {"doc_id": ids[first:last][row], "sentence": sentence.astype(np.int32), "n": n.astype(np.int32), "name": name}

    return map_batches(docs, work, "doc_id long, sentence int, n int, name long")


def without_repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_removed): every document without the sentences of repeated runs.

    A run's first occurrence, by doc_id and then place, stays. n_removed counts sentences. Null and
    empty texts stay as they are. Rows that repeat a doc_id lose the same sentences. Other columns are
    ignored.
    """
    docs = texts_only(docs)
    runs = all_runs(docs)
    # A name can stand very often. Joined from written tables, its runs can be split over tasks.
    firsts = runs.groupBy("name").agg(F.count("*").alias("found"), F.min(F.struct("doc_id", "sentence")).alias("first"))
    firsts = stored(firsts.where("found > 1").select("name", "first"), "names")
    later = runs.join(firsts, "name").where(F.struct("doc_id", "sentence") > F.col("first"))
    lists = stored(later.groupBy("doc_id").agg(F.collect_list(F.struct("sentence", "n")).alias("runs")), "lists")

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"]):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            start = sentence_runs(data, np.array([0, len(data)]))[0]
            at, n = (x.to_numpy() for x in runs.values.flatten())
            depth = np.zeros(len(start) + 1, np.int64)
            np.add.at(depth, np.minimum(at, len(start)), 1)
            np.add.at(depth, np.minimum(at + n, len(start)), -1)
            gone = np.cumsum(depth[:-1]) > 0
            lengths = np.diff(np.r_[start, len(data)])
            lead = start[0] if len(start) else len(data)
            kept = data[np.r_[np.ones(lead, bool), np.repeat(~gone, lengths)]].tobytes()
            yield {"doc_id": [doc_id.as_py()], "text": [kept.decode()], "n_removed": [int(gone.sum())]}

    changed = with_ids(docs, lists).join(lists.hint("merge"), "doc_id").select("doc_id", "text", "runs")
    changed = map_batches(changed, work, "doc_id long, text string, n_removed long")
    return with_ids(docs, lists, "left_anti").select("doc_id", "text", F.lit(0).cast("long").alias("n_removed")).union(changed)


def repeated_sentences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without runs of sentences that stood in the corpus before."""
    return without_repeated_runs(spark.read.parquet(f"{sf_dir}/documents.parquet"))
