"""Token ids by shared chunks against the library's own encoding of each whole text."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimflow.llm.token_chunks import Stretch, decode_ids, encode_texts, gaps, joined, table_of, taken_over, token_round_trip
from claimflow.llm.tokens import encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
chance = random.Random(13)


def prose(n: int) -> str:
    return "".join(
        "".join(chance.choices("abcdefghé", k=chance.randint(1, 8))) + chance.choice([" ", " ", " ", ", ", ". ", "\n", "  ", "  ", "!\n\n"])
        for _ in range(n)
    )


@pytest.fixture(scope="module")
def rows():
    shared = prose(1500)
    texts = [
        None, "", " ", "one", shared, shared, shared + prose(300), prose(300) + shared + prose(20) + shared, shared[700:], "x" * 9000,
        "x" * 9000, "ab " * 4000, "ab " * 4000 + "c", "漢字" * 3000, "漢字" * 3000 + " end", "<|endoftext|> a" * 400, prose(9) + "<|endoftext|>" + shared,
        "\r\n\t " * 2000, shared.replace(" ", ""), shared.replace(" ", "") + prose(300),
    ]
    made = [(k, text, 1, "x") for k, text in enumerate(texts)]
    return [*made, (4, prose(400), 1, "x"), (4, shared, 1, "x"), (4, shared, 1, "x"), (None, shared, 1, "x")]


def test_equals_whole_texts(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, version int, ids string").repartition(4)
    library = Tokenizer.from_file(PATH)
    found = [(row.doc_id, row.ids, row.text) for row in decode_ids(encode_texts(docs, PATH), PATH).collect()]
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert encode_texts(docs.where("false"), PATH).isEmpty()


def test_decodes_any_ids_as_the_library_does(spark):
    library = Tokenizer.from_file(PATH)
    ids = [chance.choices(range(library.get_vocab_size()), k=50) for _ in range(40)]
    encoded = spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>")
    for row in decode_ids(encoded, PATH).collect():
        assert row.text == library.decode(ids[row.doc_id], skip_special_tokens=False)


def test_a_stretch_that_does_not_agree_is_encoded_again():
    encode, text, sizes = encoder(PATH), b"some words and then a few more words", np.array([*map(len, table_of(PATH))])
    right = Tokenizer.from_file(PATH).encode(text.decode(), add_special_tokens=False).ids
    wrong = np.array([ord("x") - 33] * 2)
    stretch = Stretch(10, 20, wrong, wrong[:1], wrong[:1])
    joins = [np.frombuffer(ids, "<u4") for ids in encode(text[a:b].decode() for a, b in gaps(len(text), [stretch], sizes))]
    assert joined(text, [stretch], joins, encode, sizes).tolist() == right
    assert taken_over({"ids": b"", "start": 3, "stop": 9, "edges": []}, 40) is None


def test_round_trip_of_a_table(spark, rows, scratch_dir):
    docs = spark.createDataFrame(rows[:9], "doc_id long, text string, version int, ids string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for row in token_round_trip(spark, scratch_dir, PATH).collect():
        text = rows[row.doc_id][1] or ""
        ids = Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids
        written = ",".join(map(str, ids)), text
        assert tuple(row)[1:] == (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in written))
