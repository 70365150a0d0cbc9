"""Token ids in directly addressable codes: any token can be read without decoding a block.

An id is split into bytes, lowest first. Level 0 holds the first byte of every id, level 1 the second
byte of the ids that have one, and so on. Each level has a bitmap of the ids that go on, and a
directory of how many did before each 512 bits, which gives an id's place in the next level.

Segments of codes are the binary column of a Parquet table, so that Spark's committed writes and any
store that Spark reaches serve them. Layout of a segment, little-endian: magic "DAC1", the number of
levels (u32); then per level the number of ids (u64), their bytes, the bitmap padded to 64 bytes, and
the directory (u32 per 64 bytes of bitmap).
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.texts import map_batches, texts_only
from claimflow.llm.tokens import encoder
from claimflow.session import run_dir

MAGIC = b"DAC1"
#: A segment ends with the document that reaches this many ids.
SEGMENT = 1 << 20


def encode_ids(ids: np.ndarray) -> bytes:
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % 64))
        ranks = np.r_[0, np.cumsum(np.bitwise_count(bitmap).reshape(-1, 64).sum(axis=1))][:-1].astype("<u4")
        levels.append(struct.pack("<Q", len(rest)) + rest.astype(np.uint8).tobytes() + bitmap.tobytes() + ranks.tobytes())
        rest = rest[more] >> np.uint32(8)
    return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class Codes:
    """Reads a segment: ``codes[i]`` is one id, ``codes.all()`` every id."""

    def __init__(self, data: bytes) -> None:
        if data[:4] != MAGIC:
            raise ValueError("not a segment of token codes")
        self.levels, at = [], 8
        for _ in range(struct.unpack_from("<I", data, 4)[0]):
            (count,) = struct.unpack_from("<Q", data, at)
            lines = -(-count // 512)
            low = np.frombuffer(data, np.uint8, count, at + 8)
            bitmap = np.frombuffer(data, np.uint8, 64 * lines, at + 8 + count)
            ranks = np.frombuffer(data, "<u4", lines, at + 8 + count + 64 * lines)
            self.levels.append((low, bitmap, ranks))
            at += 8 + count + 68 * lines

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for k, (low, bitmap, ranks) in enumerate(self.levels):
            value |= int(low[i]) << (8 * k)
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            line = i >> 9
            before = int(np.bitwise_count(bitmap[64 * line : i >> 3]).sum())
            i = int(ranks[line]) + before + (int(bitmap[i >> 3]) & ((1 << (i & 7)) - 1)).bit_count()
        return value

    def all(self) -> np.ndarray:
        values = np.zeros(0, np.uint32)
        for low, bitmap, _ in reversed(self.levels):
            more = np.unpackbits(bitmap, count=len(low), bitorder="little").astype(bool)
            higher, values = values, low.astype(np.uint32)
            values[more] |= higher << np.uint32(8)
        return values


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending doc_id order.

    Null and empty texts are one end id. Rows that repeat a doc_id follow each other. An empty table
    gives a table without segments. Columns other than doc_id and text are ignored.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, sizes, held, total = [], [], [], 0

        def segment() -> pa.RecordBatch:
            codes = encode_ids(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "segment": number, "tokens": total, "doc_ids": ids, "sizes": sizes, "codes": codes}], schema
            )

        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encode(texts)):
                held.append(encoded + end)
                ids.append(doc_id)
                sizes.append(len(held[-1]) // 4)
                total += sizes[-1]
                if total >= SEGMENT:
                    yield segment()
                    ids, sizes, held, number, total = [], [], [], number + 1, 0
        if ids:
            yield segment()

    schema = pa.schema(
        [("part", pa.int32()), ("segment", pa.int32()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("codes", pa.binary())]
    )
    ordered = texts_only(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    segments = ordered.mapInArrow(run, "part int, segment int, tokens long, doc_ids array<long>, sizes array<long>, codes binary")
    segments.write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files."""
    segments = spark.read.parquet(path)
    # Few rows: one a part, then one a segment.
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("part", "segment", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    starts = starts.join(parts, "part").select("part", "segment", (F.col("start") + F.col("part_start")).alias("start"))

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for k in range(len(batch)):
            ids = Codes(batch["codes"][k].as_py()).all().astype("<u4")
            sizes = batch["sizes"][k].values.to_numpy()
            ends = np.cumsum(sizes)
            crcs = [zlib.crc32(ids[b - n : b].tobytes()) for b, n in zip(ends.tolist(), sizes.tolist())]
            yield {"part": [batch["part"][k].as_py()] * len(ends), "segment": [batch["segment"][k].as_py()] * len(ends), "doc_id": batch["doc_ids"][k].values, "at": ends - sizes, "n_tokens": sizes, "ids_crc32": crcs}

    found = map_batches(segments, work, "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "segment"]).select("doc_id", (F.col("start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """(doc_id, position, token_id) of the tokens at ``places`` (doc_id, position from 0) in the files.

    Each token is read from its codes directly; segments without one are not opened. Repeated places count once,
    and places that no document has give no row. Where documents share a doc_id, each gives its own token.
    """
    segments = spark.read.parquet(path)
    each = F.posexplode(F.arrays_zip("doc_ids", "sizes")).alias("nth", "document")
    documents = segments.select("part", "segment", each).select(
        "part", "segment", F.col("document.doc_ids").alias("doc_id"), F.col("document.sizes").alias("size"),
        F.sum("document.sizes").over(Window.partitionBy("part", "segment").orderBy("nth")).alias("stop"),
    )
    wanted = documents.join(places.select("doc_id", "position").distinct(), "doc_id").where("position >= 0 AND position < size")
    # Distinct places of a segment are at most its tokens.
    place = F.struct("doc_id", "position", (F.col("stop") - F.col("size") + F.col("position")).alias("at"))
    wanted = wanted.groupBy("part", "segment").agg(F.collect_list(place).alias("places"))

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for k in range(len(batch)):
            codes, found = Codes(batch["codes"][k].as_py()), batch["places"][k].values
            ids = [codes[at] for at in found.field("at").to_pylist()]
            yield {"doc_id": found.field("doc_id"), "position": found.field("position"), "token_id": ids}

    opened = segments.select("part", "segment", "codes").join(wanted, ["part", "segment"]).select("codes", "places")
    return map_batches(opened, work, "doc_id long, position long, token_id long")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as token codes and read back."""
    path = run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer)
    return read_documents(spark, path)
