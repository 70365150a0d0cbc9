"""Documents packed into sequences of fixed length, by a grouping genetic algorithm.

Pieces are dealt at random to shards of about ``SHARD`` pieces. Each shard is evolved on several
islands: a child takes whole well-filled sequences from one parent, keeps the other parent's sequences
that share no piece with them, and best-fits the displaced pieces. Between epochs each island's best
packing migrates to the next island. Poorly filled sequences of all shards are then packed again together.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import stored
from claimflow.llm.texts import map_batches, texts_only
from claimflow.llm.tokens import encoder

SHARD = 4000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 6, 4
#: Sequences filled less than this are packed once more.
GOOD = 0.99
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): texts as ids plus ``end_id``, cut only beyond ``size``."""
    end = end_id.to_bytes(4, "little")

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        encode = encoder(tokenizer)
        rows: list[tuple] = []
        texts = (text.as_py() for text in batch["text"])
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(texts)):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at : at + 4 * size]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        if rows:
            yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows)))

    return map_batches(texts_only(docs), work, PIECES)


def best_fit(lengths: list[int], items: list[int], free: np.ndarray, bins: np.ndarray, size: int) -> None:
    """Put ``items``, longest first, where the least room is left over. ``free`` is the room by
    sequence number, ``bins`` each item's sequence; empty sequences are used last."""
    rooms = sorted((int(room), int(k)) for k, room in enumerate(free) if 0 < room < size)
    empty = np.flatnonzero(free == size)[::-1].tolist()
    for item in items:
        need = lengths[item]
        at = bisect_left(rooms, (need, -1))
        room, k = rooms.pop(at) if at < len(rooms) else (size, empty.pop())
        bins[item], free[k] = k, room - need
        if room > need:
            insort(rooms, (room - need, k))


def fitness(bins: np.ndarray, lengths: np.ndarray, size: int) -> tuple[int, float]:
    """Fewer sequences first, then fuller ones."""
    fill = np.bincount(bins, lengths)
    return int(np.count_nonzero(fill)), -float(np.square(fill / size).sum())


def crossed(giver: np.ndarray, taker: np.ndarray, lengths: np.ndarray, size: int, chance: np.random.Generator) -> np.ndarray:
    """``taker`` with some of the giver's well-filled sequences; what they displace is best-fitted."""
    fill = np.bincount(giver, lengths, len(lengths))
    full = np.flatnonzero(fill >= np.quantile(fill[fill > 0], 0.5))
    given = np.isin(giver, full[chance.random(len(full)) < 0.4])
    broken = np.isin(taker, taker[given])
    _, child = np.unique(np.where(broken, -1, taker), return_inverse=True)
    _, block = np.unique(giver[given], return_inverse=True)
    child = child + len(lengths)  # the kept sequences, then the given ones, then the displaced pieces'
    child[given] = block
    displaced = np.flatnonzero(broken & ~given)
    child[displaced] = -1
    _, child = np.unique(child, return_inverse=True)
    child = child - (1 if len(displaced) else 0)
    free = np.full(len(lengths) + 1, size)
    placed = child >= 0
    free -= np.bincount(child[placed], lengths[placed], len(free)).astype(int)
    best_fit(lengths.tolist(), displaced.tolist(), free, child, size)
    return child


def evolved(lengths: np.ndarray, packings: list[np.ndarray], size: int, seed: int) -> list[np.ndarray]:
    """The island's packings after some generations, best first. ``lengths`` fall."""
    chance = np.random.default_rng(seed)
    while len(packings) < POPULATION:
        # The first is plain best-fit decreasing; the others see the pieces slightly out of order.
        order = np.argsort(-lengths * (1 + 0.2 * len(packings) * chance.random(len(lengths))), kind="stable")
        start = np.zeros(len(lengths), np.int64)
        best_fit(lengths.tolist(), (order if packings else np.arange(len(lengths))).tolist(), np.full(len(lengths) + 1, size), start, size)
        packings.append(start)
    ranked = sorted(packings, key=lambda p: fitness(p, lengths, size))
    for _ in range(GENERATIONS):
        a, b = chance.choice(len(ranked), 2, replace=False)
        ranked.append(crossed(ranked[a], ranked[b], lengths, size, chance))
        ranked = sorted(ranked, key=lambda p: fitness(p, lengths, size))[:POPULATION]
    return ranked


def packed(pieces: DataFrame, size: int) -> DataFrame:
    """``pieces`` with shard and bin, which together name a sequence."""
    shards = -(-pieces.count() // SHARD) or 1
    columns = [name for name in pieces.columns if name != "length"]
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    dealt = dealt.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("length", *columns)), asc=False).alias("items"))
    dealt = stored(dealt, "shards")
    islands = dealt.select("shard", F.col("items.length").alias("lengths"), F.explode(F.lit(list(range(ISLANDS)))).alias("island"))
    population = islands.withColumn("packings", F.array().cast("array<array<int>>"))

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], np.int64)
            before = [np.array(p, np.int64) for p in row["packings"]]
            after = evolved(lengths, before, size, 1000 * row["island"] + len(before))
            count, waste = fitness(after[0], lengths, size)
            yield {"shard": [row["shard"]], "island": [row["island"]], "packings": [[p.astype(np.int32) for p in after]], "bins": [count], "waste": [waste]}

    for _ in range(EPOCHS):
        evolving = map_batches(population.repartition("shard", "island"), work, "shard long, island int, packings array<array<int>>, bins int, waste double")
        done = stored(evolving, "packings")
        guests = done.select("shard", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("packings", 1, 1).alias("guest"))
        population = islands.join(done, ["shard", "island"]).join(guests, ["shard", "island"])
        # The guest takes the place of the island's worst packing.
        population = population.select("shard", "lengths", "island", F.concat(F.slice("packings", 1, POPULATION - 1), "guest").alias("packings"))
    best = done.groupBy("shard").agg(F.min_by(F.col("packings")[0], F.struct("bins", "waste", "island")).alias("bins"))
    zipped = dealt.join(best, "shard").select("shard", F.explode(F.arrays_zip("items", "bins")).alias("x"))
    return zipped.select("shard", F.col("x.bins").alias("bin"), "x.items.*")


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` (doc_id, piece, length up to ``size``, any more) with sequence_id and offset.

    Every row gets a place; sequences have no gaps. An empty table gives an empty result. Rows that
    repeat a doc_id and piece are packed each on its own.
    """
    columns = pieces.columns
    sequence, rest, done = Window.partitionBy("shard", "bin"), pieces, []
    for turn in range(2):
        placed = stored(packed(rest, size).withColumn("filled", F.sum("length").over(sequence)), "packed")
        good = placed if turn else placed.where(F.col("filled") >= GOOD * size)
        number = (F.col("shard") * 2 + turn) * (1 << 24) + F.col("bin")
        order = sequence.orderBy(F.desc("length"), "doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
        offset = F.coalesce(F.sum("length").over(order), F.lit(0))
        done.append(good.select(*columns, number.alias("sequence_id"), offset.alias("offset")))
        rest = placed.where(F.col("filled") < GOOD * size).select(columns)
    return done[0].union(done[1])


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """Tokenized ``docs`` packed into sequences of ``size`` ids; null and empty texts are one end id.

    ``tokenizer`` is a tokenizers file, by default word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(stored(token_pieces(docs, tokenizer, size), "pieces"), size)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
