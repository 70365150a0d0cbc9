"""Byte-level token ids of whole texts and back, with the chunks that texts share encoded once.

A rolling hash over the last few bytes says where a text is cut, so equal passages are cut alike wherever they
stand. Chunks that occur more than once are encoded by the text of one of them, and their ids are sent to all
places. Only the ids between a chunk's second and last but one word are taken over. What lies between two such
stretches is encoded again in one go, with a word of each stretch; a stretch stays if the ids of that word come out
the same, else its chunk is encoded again as well.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.storage import stored, with_ids
from claimflow.llm.texts import SYMBOLS, byte_chunks, map_batches, texts_only
from claimflow.llm.tokens import Encoder, encoder

#: Bytes that decide whether a text is cut after them.
WINDOW = 48
#: One place in so many is a cut, on average.
SPACING = 1024
#: A cut so close to the one before is left out.
CLOSEST = 256


def cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
    """Where each text is cut, with both ends; never within a character."""
    sums = np.cumsum((SYMBOLS >> np.uint64(32)).astype(np.uint32)[data], dtype=np.uint32)
    # The sum over the window is as good as random, so it's this small once in SPACING places.
    places = np.flatnonzero(sums[WINDOW:-1] - sums[: -WINDOW - 1] < (1 << 32) // SPACING) + WINDOW + 1
    places = places[data[places] & 0xC0 != 0x80]
    for first, last in pairwise(offsets.tolist()):
        kept = [first]
        for place in places[np.searchsorted(places, first + WINDOW) : np.searchsorted(places, last)].tolist():
            if place - kept[-1] >= CLOSEST:
                kept.append(place)
        yield [place - first for place in [*kept, last]]


def chunk_names(docs: DataFrame) -> DataFrame:
    """(doc_id, version, start, stop, name) of every chunk; the name is a 128-bit hash of its bytes."""

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, last, data, offsets in byte_chunks(batch["text"]):
            rows, starts, stops, names = [], [], [], []
            for row, (at, places) in enumerate(zip(offsets.tolist(), cuts(data, offsets)), first):
                for start, stop in pairwise(places):
                    if start < stop:
                        rows.append(row)
                        starts.append(start)
                        stops.append(stop)
                        names.append(hashlib.blake2b(data[at + start : at + stop], digest_size=16).digest())
            whose = batch.select(["doc_id", "version"]).take(pa.array(rows, pa.int64()))
            yield {"doc_id": whose["doc_id"], "version": whose["version"], "start": starts, "stop": stops, "name": names}

    return map_batches(docs, work, "doc_id long, version long, start int, stop int, name binary")


class Stretch(NamedTuple):
    """What a text can take over of an encoded chunk: ``ids`` of the bytes from start to stop.

    ``head`` and ``tail`` are the ids of the stretch's first and last word, which begin or end there.
    """

    start: int
    stop: int
    ids: np.ndarray
    head: np.ndarray
    tail: np.ndarray


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    # Bytes that are printable signs stand for themselves; the others have the code points from 256 on, in order.
    signs = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in signs]
    byte_of = {chr(byte): byte for byte in signs} | {chr(256 + k): byte for k, byte in enumerate(others)}
    added = tokenizer.get_added_tokens_decoder()
    table = []
    for k in range(tokenizer.get_vocab_size()):
        token = tokenizer.id_to_token(k) or ""
        plain = k in added or any(sign not in byte_of for sign in token)
        table.append(token.encode() if plain else bytes(map(byte_of.__getitem__, token)))
    return table


_tables: dict[str, list[bytes]] = {}


def table_of(path: str) -> list[bytes]:
    """This process's table of token bytes for a tokenizers file."""
    if path not in _tables:
        _tables[path] = token_bytes(encoder(path).tokenizer)
    return _tables[path]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places of a blank or line break after a printable ASCII sign. A new token starts there in any context."""
    before, here = data[:-1], data[1:]
    return np.flatnonzero(((here == 32) | (here == 10)) & (before > 32) & (before < 127)) + 1


def stretch_edges(text: bytes, ids: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Byte and token places of a chunk's first two and last two word starts; none if there are fewer than four."""
    ends = np.cumsum(sizes[ids])
    starts = np.intersect1d(word_starts(np.frombuffer(text, np.uint8)), ends)
    if len(starts) < 4:
        return []
    edges = starts[[0, 1, -2, -1]]
    return [*edges.tolist(), *(np.searchsorted(ends, edges) + 1).tolist()]


def taken_over(chunk: dict, size: int) -> Stretch | None:
    """What a text of ``size`` bytes takes over of a chunk with ``ids`` and ``edges``. Ends of the text need no repair."""
    ids, start, stop = np.frombuffer(chunk["ids"], "<u4"), chunk["start"], chunk["stop"]
    if start == 0 and stop == size:
        return Stretch(0, size, ids, ids[:0], ids[:0])
    if not chunk["edges"]:
        return None
    a, b, c, d, at_a, at_b, at_c, at_d = chunk["edges"]
    first, last = (0, 0) if start == 0 else (a, at_a), (stop - start, len(ids)) if stop == size else (d, at_d)
    head = ids[:0] if start == 0 else ids[at_a:at_b]
    tail = ids[:0] if stop == size else ids[at_c:at_d]
    return Stretch(start + first[0], start + last[0], ids[first[1] : last[1]], head, tail)


def gaps(size: int, stretches: list[Stretch], sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """What is encoded again of a text of ``size`` bytes, with a word of the stretch on either side."""
    at = 0
    for stretch in stretches:
        yield at, stretch.start + int(sizes[stretch.head].sum())
        at = stretch.stop - int(sizes[stretch.tail].sum())
    yield at, size


def joined(text: bytes, stretches: list[Stretch], joins: list[np.ndarray], encode: Encoder, sizes: np.ndarray) -> np.ndarray:
    """The ids of ``text`` from its stretches and the ``joins`` around them; without those that don't agree."""
    while True:
        wrong, parts = set(), []
        for k, join in enumerate(joins):
            left = stretches[k - 1].tail if k else join[:0]
            right = stretches[k].head if k < len(stretches) else join[:0]
            if not np.array_equal(join[: len(left)], left):
                wrong.add(k - 1)
            if not np.array_equal(join[len(join) - len(right) :], right):
                wrong.add(k)
            parts.append(join[len(left) : len(join) - len(right)])
            if k < len(stretches):
                parts.append(stretches[k].ids)
        if not wrong:
            return np.concatenate(parts)
        stretches = [stretch for k, stretch in enumerate(stretches) if k not in wrong]
        again = encode(text[a:b].decode() for a, b in gaps(len(text), stretches, sizes))
        joins = [np.frombuffer(ids, "<u4") for ids in again]


def same_ids(doc_ids: list, ids: Iterator[np.ndarray], tokenizer: str) -> dict:
    return {"doc_id": doc_ids, "ids": [x.astype(np.int32) for x in ids]}


def encode_texts(
    docs: DataFrame, tokenizer: str, then: Callable[..., dict] = same_ids, schema: str = "doc_id long, ids array<int>"
) -> DataFrame:
    """(doc_id, ids) of all texts, by the byte-level ``tokenizer`` file, without special tokens around them.

    ``then`` can make other columns of the ids in the same task, as ``schema`` says.

    Null and empty texts have no ids. Rows that repeat a doc_id each keep their own ids, whether or not their texts
    differ. Columns other than doc_id and text are ignored.
    """
    docs = texts_only(docs).withColumn("version", F.xxhash64("text"))
    place = ["doc_id", "version", "start", "stop"]
    chunks = stored(chunk_names(docs).groupBy("name", *place).count(), "chunks")
    shared = chunks.groupBy("name").agg(F.sum("count").alias("uses"), F.min(F.struct(*place)).alias("one"))
    shared = stored(shared.where("uses > 1").select("name", "one.*"), "shared")
    uses = stored(chunks.join(shared.select("name"), "name").select("name", *place), "uses")
    texts = stored(with_ids(docs, uses), "texts")
    row = ["doc_id", "version"]

    def encode_chunks(batch: pa.RecordBatch) -> Iterator[dict]:
        encode, sizes = encoder(tokenizer), np.array([*map(len, table_of(tokenizer))])
        for text, chunks in zip(batch["text"], batch["chunks"]):
            text, chunks = text.as_py().encode(), chunks.as_py()
            parts = [text[chunk["start"] : chunk["stop"]] for chunk in chunks]
            ids = [*encode(part.decode() for part in parts)]
            edges = [stretch_edges(part, np.frombuffer(x, "<u4"), sizes) for part, x in zip(parts, ids)]
            yield {"name": [chunk["name"] for chunk in chunks], "ids": ids, "edges": edges}

    owned = shared.groupBy(*row).agg(F.collect_list(F.struct("name", "start", "stop")).alias("chunks"))
    owners = texts.dropDuplicates(row).join(owned, row).select("text", "chunks")
    codes = stored(map_batches(owners, encode_chunks, "name binary, ids binary, edges array<int>"), "codes")

    def encode_all(batch: pa.RecordBatch) -> Iterator[dict]:
        ids = encoder(tokenizer)(text.as_py() for text in batch["text"])
        yield then(batch["doc_id"].to_pylist(), (np.frombuffer(x, "<u4") for x in ids), tokenizer)

    def repair(batch: pa.RecordBatch) -> Iterator[dict]:
        encode, sizes = encoder(tokenizer), np.array([*map(len, table_of(tokenizer))])
        texts = [(text.as_py() or "").encode() for text in batch["text"]]

        def stretches() -> Iterator[list[Stretch]]:
            for text, chunks in zip(texts, batch["chunks"]):
                chunks = sorted(chunks.as_py() or [], key=lambda chunk: chunk["start"])
                yield [s for chunk in chunks if (s := taken_over(chunk, len(text)))]

        # The gaps of all texts are encoded together, which is faster.
        again = encode(text[a:b].decode() for text, some in zip(texts, stretches()) for a, b in gaps(len(text), some, sizes))
        joins = (np.frombuffer(ids, "<u4") for ids in again)
        ids = (
            joined(text, some, [*islice(joins, len(some) + 1)], encode, sizes) for text, some in zip(texts, stretches())
        )
        yield then(batch["doc_id"].to_pylist(), ids, tokenizer)

    known = uses.join(codes, "name").groupBy(*row).agg(F.collect_list(F.struct("start", "stop", "ids", "edges")).alias("chunks"))
    alone = map_batches(with_ids(docs, uses, "left_anti").select("doc_id", "text"), encode_all, schema)
    return alone.union(map_batches(texts.join(known, row, "left").select("doc_id", "text", "chunks"), repair, schema))


def decoded(ids: list[int], table: list[bytes]) -> str:
    return b"".join(map(table.__getitem__, ids)).decode(errors="replace")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text): the text of each row's ids, special tokens included. Bytes that are no UTF-8 become the
    replacement character; no ids give an empty text."""

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        table = table_of(tokenizer)
        texts = [decoded(ids.as_py() or [], table) for ids in batch["ids"]]
        yield {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": texts}

    return map_batches(encoded, work, "doc_id long, ids array<int>, text string")


def digests(doc_ids: list, ids: Iterator[np.ndarray], tokenizer: str) -> dict:
    """Digests of each text's ids and of what they decode to."""
    table, rows = table_of(tokenizer), []
    numbers = [str(k) for k in range(len(table))]
    for tokens in ids:
        tokens = tokens.tolist()
        written = ",".join(map(numbers.__getitem__, tokens)).encode(), decoded(tokens, table).encode()
        rows.append((len(tokens), *(hashlib.sha256(text).hexdigest() for text in written)))
    return {"doc_id": doc_ids} | dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), zip(*rows))) if rows else {
        "doc_id": [], "n_tokens": [], "ids_sha256": [], "decoded_sha256": []
    }


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """How many token ids every document has, and digests of these and of the text that they decode to.

    ``tokenizer`` is a tokenizers file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, digests, schema)
