"""Benchmark passages inside documents: SimHash fingerprints of item-sized windows.

Windows are laid wherever a document shares a shingle with an item, so a document without any
costs one lookup per word. A window is compared with an item if their 64-bit fingerprints agree in at
least one of ``RADIUS + 1`` blocks, which every pair within ``RADIUS`` bits does; the exact similarity
of the weighted shingles decides. Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.storage import stored, with_ids
from claimflow.llm.texts import texts_only

WORDS = 5
#: Windows at similarity 0.8 differ in 9.7 bits on average, and in more than 20 about once in 5,000.
RADIUS = 20
#: Up to so many benchmark shingles (about 40 bytes each) are sent to every task.
BROADCAST_SHINGLES = 2_000_000


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words (letters and digits, lower-cased) in order; [] if fewer."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    runs = F.transform(  # an array of one binds the words once, not once per run
        F.array(words),
        lambda w: F.when(
            F.size(w) >= WORDS,
            F.transform(F.sequence(F.lit(1), F.size(w) - (WORDS - 1)), lambda k: F.xxhash64(F.slice(w, k, WORDS))),
        ),
    )
    return F.coalesce(runs[0], F.array().cast("array<bigint>"))


def fingerprint(keys: list[str], frame: DataFrame) -> DataFrame:
    """64-bit SimHash of the ``shingle`` rows of each key; repeated shingles weigh more."""
    # Each sum counts two bits at once, in lanes of 32.
    lane = F.lit(0x0000000100000001)
    sums = [F.sum(F.shiftrightunsigned("shingle", k).bitwiseAND(lane)).alias(f"s{k}") for k in range(32)]
    counted = frame.groupBy(*keys).agg(F.count("*").alias("n"), *sums)
    bits = [
        F.when(F.shiftrightunsigned(f"s{k}", 32 * q).bitwiseAND(F.lit(0xFFFFFFFF)) * 2 > F.col("n"), F.shiftleft(F.lit(1).cast("long"), k + 32 * q)).otherwise(F.lit(0).cast("long"))
        for k in range(32) for q in range(2)
    ]
    return counted.select(*keys, reduce(Column.bitwiseOR, bits).alias("print"))


def blocks(column: str) -> Column:
    """The fingerprint cut into RADIUS + 1 blocks."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(
        *(F.shiftrightunsigned(column, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:]))
    )


def benchmark_matches(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, similarity, first_word): each document's best window for each item in it.

    Similarity is the multiset Jaccard similarity of five-word shingles, ``percent`` or more. Null and
    empty texts, and texts or items under five words, match nothing. Rows that repeat a
    doc_id are all searched, and the best window of them is listed. Rows without a doc_id and other columns are ignored.
    """
    # Within this function a text's id has a hash of the text, so that rows which share a doc_id stay apart.
    docs = texts_only(docs).where("doc_id is not null")
    docs = docs.select(F.struct("doc_id", F.hash("text").alias("version")).alias("doc_id"), "text")
    items = items.select("item_id", F.posexplode(shingles(F.col("text"))).alias("place", "shingle"))
    items = stored(items, "items")
    sizes = items.groupBy("item_id").agg(F.count("*").alias("size"))
    wanted = stored(items.groupBy("item_id", "shingle").agg(F.min("place").alias("place")).join(sizes, "item_id"), "wanted")
    small = wanted.count() <= BROADCAST_SHINGLES
    found = docs.select("doc_id", F.posexplode(shingles(F.col("text"))).alias("at", "shingle"))
    found = found.join(wanted.hint("broadcast" if small else "merge"), "shingle")
    start = F.greatest(F.col("at") - F.col("place"), F.lit(0)).alias("start")
    windows = stored(found.select("doc_id", "item_id", "size", start).distinct(), "windows")

    lists = windows.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    texts = with_ids(docs, windows).dropDuplicates(["doc_id"]).select("doc_id", shingles(F.col("text")).alias("all"))
    texts = texts.join(lists, "doc_id").select("doc_id", "all", F.explode("windows").alias("w"))
    inside = texts.select("doc_id", "w.start", "w.size", F.explode(F.slice("all", F.col("w.start") + 1, F.col("w.size"))).alias("shingle"))
    inside = stored(inside, "inside")

    prints = fingerprint(["doc_id", "start", "size"], inside)
    left = windows.join(prints, ["doc_id", "start", "size"]).withColumnRenamed("print", "left")
    left = left.select("*", F.posexplode(blocks("left")).alias("block", "value"))
    right = fingerprint(["item_id"], items).withColumnRenamed("print", "right")
    right = right.select("*", F.posexplode(blocks("right")).alias("block", "value"))
    near = left.join(right, ["item_id", "block", "value"])
    near = near.where(F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= RADIUS)
    near = near.select("doc_id", "item_id", "start", "size").distinct()

    weights = items.groupBy("item_id", "shingle").agg(F.count("*").alias("there"))
    counts = inside.groupBy("doc_id", "start", "size", "shingle").agg(F.count("*").alias("here"))
    pairs = near.join(counts, ["doc_id", "start", "size"]).join(weights, ["item_id", "shingle"], "left")
    pairs = pairs.groupBy("doc_id", "item_id", "start", "size").agg(
        F.sum("here").alias("held"), F.sum(F.least("here", F.coalesce("there", F.lit(0)))).alias("common")
    )
    similarity = F.col("common") / (F.col("held") + F.col("size") - F.col("common"))
    best = pairs.where(100 * F.col("common") >= percent * (F.col("held") + F.col("size") - F.col("common")))
    best = best.groupBy("doc_id.doc_id", "item_id").agg(F.max(F.struct(similarity, -F.col("start"))).alias("best"))
    return best.select("doc_id", "item_id", F.col("best.col1").alias("similarity"), (-F.col("best.col2")).alias("first_word"))


def without_benchmark(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return with_ids(docs, benchmark_matches(docs, items, percent), "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_matches(docs, items)
