"""Exact removal of long strings that stand more than once in the corpus, by prefix doubling.

Plain prefix doubling sorts every position's pair of ranks at offsets 1, 2, 4, ... and drops a position
once its rank is unique. Here a task names strings of half the wanted length at once, at positions
that the text itself picks (the smallest name within reach), so that equal strings pick the same
positions. Spark sorts these names; unique ones drop out with every string around them. The rest are
renamed over longer strings, for ever fewer neighbours at a time, up to the full length. Names are
64-bit hashes, which needs no order between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.storage import stored, with_ids
from claimflow.llm.texts import SMALL_CHUNK_BYTES, byte_chunks, map_batches, mixed, prefix_hash, span_hash, texts_only

#: So many neighbouring strings share a name in each round after the first.
ROUNDS = (16, 1)
PIECE = 1 << 20
GROUPS = "doc_id long, version int, start int, n int, pick int, inner long, outer long"
#: A text is known by its doc_id and a hash, as rows can repeat a doc_id with another text.
ROW = ["doc_id", "version"]


def versioned(docs: DataFrame) -> DataFrame:
    return texts_only(docs).withColumn("version", F.hash("text"))


def names(sums: np.ndarray, start: np.ndarray, stop: np.ndarray, extra: np.ndarray | int = 0) -> np.ndarray:
    return mixed(span_hash(sums, start, stop) + np.asarray(extra).astype(np.uint64)).view(np.int64)


def picked_groups(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring ``length``-byte strings that share their smallest half-length part.

    Returns start, count, pick (where that part stands), inner (its name) and outer (the name of all
    the group's bytes).
    """
    half = length // 2
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums, at = prefix_hash(data), np.arange(len(data) - half + 1)
    place = np.uint64((1 << 24) - 1)
    least = (span_hash(sums, at, at + half) & ~place) | at.astype(np.uint64)
    reach, width = length - half + 1, 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    pick = (least & place).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)  # strings that end in their own text
    lengths = np.diff(offsets)
    whole = lengths >= length
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, offsets[1:][whole] - length + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside)[: len(pick)])
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    pick = pick[starts]
    first = np.flatnonzero(np.r_[True, pick[1:] != pick[:-1]])
    count = np.diff(np.r_[first, len(starts)])
    start, pick = starts[first], pick[first]
    outer = names(sums, start, start + count - 1 + length, pick - start)
    return start, count, pick, names(sums, pick, pick + half), outer


def first_groups(docs: DataFrame, length: int) -> DataFrame:
    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, versions = (batch[c].to_numpy(zero_copy_only=False) for c in ROW)
        for first, last, data, offsets in byte_chunks(batch["text"], SMALL_CHUNK_BYTES):
            for at in range(0, max(1, len(data)), PIECE):  # one very long text comes in pieces
                piece = data[at : at + PIECE + length - 1]
                start, count, pick, inner, outer = picked_groups(piece, np.clip(offsets - at, 0, len(piece)), length)
                row = np.searchsorted(offsets, start + at, "right") - 1
                move = at - offsets[row]
                yield {
                    "doc_id": ids[first:last][row], "version": versions[first:last][row], "start": (start + move).astype(np.int32),
                    "n": count.astype(np.int32), "pick": (pick + move).astype(np.int32), "inner": inner, "outer": outer,
                }

    return map_batches(docs, work, GROUPS)


def split_groups(texts: DataFrame, groups: DataFrame, length: int, width: int) -> DataFrame:
    """The groups' strings in smaller groups of up to ``width``, aligned to the picked part."""
    lists = groups.groupBy(*ROW).agg(F.collect_list(F.struct("start", "n", "pick")).alias("groups"))

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, last, data, offsets in byte_chunks(batch["text"]):
            for k in range(first, last):
                text = data[offsets[k - first] : offsets[k - first + 1]]
                at = batch["groups"][k].values.flatten()
                start, count, pick = (x.to_numpy().astype(np.int64) for x in at)
                which = np.repeat(np.arange(len(start)), count)
                string = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + start[which]
                block = (pick[which] - string) // width
                edge = np.flatnonzero(np.r_[True, (which[1:] != which[:-1]) | (block[1:] != block[:-1])])
                n = np.diff(np.r_[edge, len(which)])
                start, high = string[edge], pick[which[edge]] - block[edge] * width
                # What all strings of an unclipped block have in common.
                inner, sums = high, prefix_hash(text)
                stop = np.minimum(high - width + 1 + length, len(text))
                yield {
                    **{c: np.full(len(edge), batch[c][k].as_py()) for c in ROW}, "start": start.astype(np.int32),
                    "n": n.astype(np.int32), "pick": high.astype(np.int32), "inner": names(sums, inner, stop),
                    "outer": names(sums, start, start + n - 1 + length, high - start),
                }

    return map_batches(texts.join(lists.hint("merge"), ROW).select(*ROW, "text", "groups"), work, GROUPS)


def repeated_groups(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(groups whose strings all stand elsewhere too, groups to look into).

    An inner name that stands once rules its group out. Where all groups of an inner name are equal,
    they are repeated as a whole. Else one group of each kind is looked into.
    """
    inner = groups.groupBy("inner").agg(
        F.count("*").alias("found"), F.min("outer").alias("low"), F.max("outer").alias("high")
    )
    # A name can stand very often. Joined from a written table, its groups can be split over tasks.
    inner = stored(inner.where("found > 1").drop("found"), "names")
    alive = stored(groups.join(inner, "inner"), "groups")
    kinds = alive.where("low <> high").groupBy("inner", "outer").agg(
        F.count("*").alias("copies"), F.min(F.struct(*ROW, "start", "n", "pick")).alias("one")
    )
    kinds = stored(kinds, "kinds")
    copied = alive.where("low <> high").join(kinds.where("copies > 1").select("inner", "outer"), ["inner", "outer"])
    whole = alive.where("low = high").select(*ROW, "start", "n").union(copied.select(*ROW, "start", "n"))
    return whole, kinds.select("one.*")


def cut_texts(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, version, kept, text, n_removed, n_spans) of the documents that lose bytes.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere else as well, in this or
    another text; overlaps count. kept holds the remaining bytes, which may split a character, text the whole characters. Null,
    empty and shorter texts lose nothing and aren't listed. Rows that repeat a doc_id count as texts
    of their own; version, a hash of the text as it was, tells them apart. Columns other than doc_id and text are
    ignored, and so are rows without a doc_id.
    """
    docs = versioned(docs).where("doc_id is not null")
    found, inside = repeated_groups(first_groups(docs, length))
    texts = stored(with_ids(docs, found.select("doc_id").union(inside.select("doc_id"))), "texts")
    for width in ROUNDS:
        more, inside = repeated_groups(split_groups(texts, inside, length, width))
        found = found.union(more)
    lists = found.groupBy(*ROW).agg(F.collect_list(F.struct("start", "n")).alias("found"))

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for k, text in enumerate(batch["text"]):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            start, n = (x.to_numpy().astype(np.int64) for x in batch["found"][k].values.flatten())
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, np.minimum(start, len(data)), 1)
            np.add.at(depth, np.minimum(start + n - 1 + length, len(data)), -1)
            gone = np.cumsum(depth[:-1]) > 0
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            yield {
                **{c: [batch[c][k].as_py()] for c in ROW}, "kept": [kept := data[~gone].tobytes()],
                "text": [kept.decode(errors="ignore")], "n_removed": [int(gone.sum())],
                "n_spans": [spans],
            }

    cut = texts.join(lists.hint("merge"), ROW).select(*ROW, "text", "found")
    return map_batches(cut, work, "doc_id long, version int, kept binary, text string, n_removed long, n_spans long")


def without_repeated_text(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with the repeated strings cut from ``text``; a character cut in two goes whole.

    A document that loses all of its text stays, with an empty one.
    """
    cut = stored(cut_texts(docs, length).select(*ROW, F.col("text").alias("left")).dropDuplicates(ROW), "cut")
    changed = with_ids(docs, cut).select(F.struct("*").alias("row"), F.col("doc_id"), F.hash(F.col("text").cast("string")).alias("version"))
    changed = changed.join(cut, ROW, "left").select(
        *(F.coalesce("left", "row.text").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns)
    )
    return with_ids(docs, cut, "left_anti").select(docs.columns).union(changed)


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to strings of 400 bytes that stand more than once in the corpus."""
    docs = versioned(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    cut = cut_texts(docs).select(*ROW, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    whole = docs.select(*ROW, F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return whole.join(cut.dropDuplicates(ROW), ROW, "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )
