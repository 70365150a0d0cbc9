"""Phrases whose words stand together more often than their parts would by chance, for each language.

Tasks count the phrases of their own texts, Spark adds the counts up. Phrases of three words are counted only where
both pairs inside are frequent, which leaves out no frequent one. The counted phrases are then kept as two sorted
streams. In prefix order a phrase follows its own beginnings, in suffix order its own endings, so one pass over
each stream finds the counts of all left or right parts and the most frequent extension. A merge join brings the two
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import stored
from claimflow.llm.texts import LOWER, byte_chunks, map_batches, mixed, prefix_hash, span_hash

#: A task adds up the counts of about so many bytes before it sends them on.
COUNTED_BYTES = 1 << 22
#: Bits of the filter of frequent pairs, which has this size for any corpus.
FILTER_BITS = 1 << 26
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
INSIDE = ~BREAK
INSIDE[[*b" \t"]] = False
COUNTS = "lang string, phrase string, n long"


class Words:
    """The words of some texts: ``known`` holds each once, ``codes`` says which stands where, and ``joined`` whether
    the next one belongs to the same piece of text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        data = LOWER[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1], edge = INSIDE[data], np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        sizes = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1 - starts
        breaks = np.flatnonzero(BREAK[data])
        piece = np.searchsorted(breaks, starts) + np.searchsorted(offsets, starts, "right")
        at = np.r_[0, np.cumsum(sizes)]
        letters = data[inside[1:-1]]
        words = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(at), pa.py_buffer(letters))
        words = words.dictionary_encode()
        self.known, self.codes = words.dictionary, words.indices.to_numpy().astype(np.int64)
        self.joined = piece[1:] == piece[:-1]

    def pairs(self) -> np.ndarray:
        """A code for each word with the next one."""
        return self.codes[:-1] * len(self.known) + self.codes[1:]

    def texts(self, *codes: np.ndarray) -> pa.Array:
        words = [self.known.take(pa.array(code)) for code in codes]
        return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string()))


def by_language(docs: DataFrame, count) -> DataFrame:
    """``count`` yields (phrases, numbers) for the words of some texts; added up for each language."""

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, _, data, offsets in byte_chunks(texts, COUNTED_BYTES):
                words = Words(data, offsets)
                for phrases, numbers in count(words) if len(words.codes) else ():
                    yield {"lang": pa.repeat(lang, len(phrases)), "phrase": phrases.cast(pa.string()), "n": numbers}

    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return map_batches(docs, work, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def words_and_pairs(words: Words) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Counts of single words and pairs; an empty phrase counts all words."""
    yield pa.array([""]), np.array([len(words.codes)])
    yield words.known, np.bincount(words.codes, minlength=len(words.known))
    pairs, numbers = np.unique(words.pairs()[words.joined], return_counts=True)
    yield words.texts(*np.divmod(pairs, len(words.known))), numbers


def word_hashes(words: pa.Array) -> np.ndarray:
    _, _, data, offsets = next(byte_chunks(words, 1 << 62))
    return span_hash(prefix_hash(data), offsets[:-1], offsets[1:])


def filter_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (mixed(mixed(first) + second) % np.uint64(FILTER_BITS)).astype(np.int64)


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for the hash of each pair; others can share it, which costs time but no phrase."""

    def places(batch: pa.RecordBatch) -> Iterator[dict]:
        if len(batch):
            words = pc.split_pattern(batch["phrase"], " ")
            yield {"place": filter_places(*(word_hashes(pc.list_element(words, k)) for k in (0, 1)))}

    place = map_batches(pairs.select("phrase"), places, "place long")
    # At most FILTER_BITS / 64 rows come to the driver.
    bits = place.groupBy((F.col("place") / 64).cast("int").alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))
    found, filled = bits.toArrow(), np.zeros(FILTER_BITS // 64, np.int64)
    filled[found["at"].to_numpy()] = found["bits"].to_numpy()
    return filled.view(np.uint8)


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, words, n) of all phrases of up to three words that occur ``least`` times, and (lang, total)."""
    short = stored(by_language(docs, words_and_pairs).where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")
    frequent = docs.sparkSession.sparkContext.broadcast(pair_filter(short.where("phrase like '% %'")))

    def triples(words: Words) -> Iterator[tuple[pa.Array, np.ndarray]]:
        hashes, bits = word_hashes(words.known)[words.codes], frequent.value
        place = filter_places(hashes[:-1], hashes[1:])
        held = words.joined & (bits[place >> 3] >> (place & 7) & 1).astype(bool)
        at = np.flatnonzero(held[:-1] & held[1:])
        # Pairs are numbered anew, so that a triple's code fits into 64 bits.
        pairs, pair = np.unique(words.pairs()[at], return_inverse=True)
        codes, numbers = np.unique(pair * len(words.known) + words.codes[at + 2], return_counts=True)
        pair, third = np.divmod(codes, len(words.known))
        yield words.texts(*np.divmod(pairs[pair], len(words.known)), third), numbers

    long = by_language(docs, triples).where(F.col("n") >= least)
    phrases = short.where("phrase <> ''").union(long).select("lang", F.split("phrase", " ").alias("words"), "n")
    return stored(phrases, "phrases"), short.where("phrase = ''").select("lang", F.col("n").alias("total"))


def parts_in_order(phrases: DataFrame, *, reverse: bool) -> DataFrame:
    """(lang, words, n, one, two, longest): the counts of each phrase's first word and first two words, and of the
    most frequent phrase of three words that begins with it; with ``reverse`` the last ones, and that ends with it."""
    key = F.reverse("words") if reverse else F.col("words")
    stream = phrases.select("lang", "words", "n", *(F.try_element_at(key, F.lit(k)).alias(f"w{k}") for k in (1, 2, 3)))
    rest = [F.asc_nulls_first("w2"), F.asc_nulls_first("w3")]
    # Both windows read the same sorted stream; a part comes just before what it begins.
    first, pair = Window.partitionBy("lang", "w1"), Window.partitionBy("lang", "w1", "w2")
    return stream.select(
        "lang", "words", "n", F.first("n").over(first.orderBy(*rest)).alias("one"),
        F.first("n").over(pair.orderBy(rest[1])).alias("two"),
        F.max(F.when(F.col("w3").isNotNull(), F.col("n"))).over(pair).alias("longest"),
    )


def collocations(docs: DataFrame, least: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words for each lang: lang, rank, phrase, a, l, r, n, score.

    Texts are split into pieces at ``.,;:!?`` and line breaks, and these into words at blanks and tabs; A-Z are
    lower-cased. a counts the phrase (``least`` times or more), l and r its parts at the weakest cut, n all words of the
    language, and score is a * a / (l * r) in millionths. A phrase inside a longer one that has at least ``absorbed``
    percent of its count is left out. A null lang is ``und``; null and empty texts count nothing; repeated rows count
    each time. Columns other than text and lang are ignored.
    """
    phrases, totals = frequent_phrases(docs, least)
    left = parts_in_order(phrases, reverse=False).where("size(words) > 1")
    right = parts_in_order(phrases, reverse=True).where("size(words) > 1").select(
        "lang", "words", F.col("one").alias("last_one"), F.col("two").alias("last_two"), F.col("longest").alias("longest_before")
    )
    both = left.join(right.hint("merge"), ["lang", "words"])

    def cut(k: int, l: str, r: str) -> str:
        square = "cast(n as decimal(18, 0)) * cast(n as decimal(18, 0)) * 1000000"
        score = f"({square}) div (cast({l} as decimal(18, 0)) * cast({r} as decimal(18, 0)))"
        return f"named_struct('score', {score}, 'k', {k}, 'l', {l}, 'r', {r})"

    weakest = f"if(size(words) = 2, {cut(1, 'one', 'last_one')}, least({cut(1, 'one', 'last_two')}, {cut(2, 'two', 'last_one')}))"
    longer = F.greatest("longest", "longest_before")
    alone = (F.size("words") == 3) | F.coalesce(100 * longer < absorbed * F.col("n"), F.lit(True))
    scored = both.where(alone).select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.expr(weakest).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 2000 phrases of every language in the documents table."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
