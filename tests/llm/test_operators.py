"""Every text operator on rows made up for the test: copies, nulls, empty, short and long texts."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from claimflow.llm import (
    decontamination,
    language,
    packing,
    quality_model,
    quality_rules,
    repeated_text,
    sentence_spans,
    token_files,
    toxicity,
)
from claimflow.llm.tokens import Encoder

chance = random.Random(4)
SCHEMA = "doc_id long, text string, lang string, source string, n int, kept string, start string, label string"


def words(n: int) -> str:
    return " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(n))


PASSAGE, ITEM, BASE = words(90), words(24), words(120)
TEXTS = [
    None, "", "  \n", "one", "Two Words", BASE, BASE, BASE.replace("a", "A", 1), BASE + " tail", words(60) + " " + PASSAGE + " end",
    PASSAGE + ". " + words(50), "é" * 900, "ab " * 700, words(30) + " " + ITEM.upper() + " " + words(30), words(9000), "#$% &*| \x1c 123",
]
ROWS = [(k, text, "en" if k % 2 else None, "s", 1, "x", "y", "z") for k, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    rows = frame.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def test_repeated_strings_match_brute_force(docs, nothing):
    length, seen = 400, Counter()
    data = {k: (text or "").encode() for k, text in enumerate(TEXTS)}
    for text in data.values():
        seen.update(text[a : a + length] for a in range(len(text) - length + 1))
    want = {}
    for k, text in data.items():
        gone = np.zeros(len(text), bool)
        for a in range(len(text) - length + 1):
            if seen[text[a : a + length]] > 1:
                gone[a : a + length] = True
        if gone.any():
            want[k] = hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()
    found = by_id(repeated_text.cut_texts(docs, length))
    assert {k: hashlib.sha256(row.kept).hexdigest() for k, row in found.items()} == want
    cleaned = repeated_text.without_repeated_text(docs, length)
    assert cleaned.columns == docs.columns and cleaned.count() == len(TEXTS)
    assert repeated_text.cut_texts(nothing, length).count() == 0


def test_texts_that_share_an_id_stay_apart(spark):
    # Made-up rows: one id on a long, a short and a clean text, one row twice, and columns with clashing names.
    tail = words(80)
    rows = [(1, PASSAGE + " " + tail), (1, "short"), (1, PASSAGE), (1, BASE), (2, "x " + PASSAGE + " y"), (3, "twice " + ITEM), (3, "twice " + ITEM), (None, PASSAGE)]
    made = spark.createDataFrame([(*row, 5, "l") for row in rows], "doc_id long, text string, version int, left string").repartition(3)
    cleaned = repeated_text.without_repeated_text(made, 300)
    left = sorted((row.doc_id or 0, row.text.strip(), row.version, row.left) for row in cleaned.collect())
    kept = [(0, PASSAGE), (1, ""), (1, BASE), (1, "short"), (1, tail), (2, "x y"), (3, "twice " + ITEM), (3, "twice " + ITEM)]
    assert left == sorted((*row, 5, "l") for row in kept)
    items = spark.createDataFrame([(1, BASE), (2, ITEM)], "item_id long, text string")
    found = decontamination.benchmark_matches(made, items).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(1, 1), (3, 2)]


def test_benchmark_items_are_found(spark, docs, nothing):
    items = spark.createDataFrame([(1, ITEM), (2, words(30)), (3, None), (4, "too short")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, items).collect()
    assert [(row.doc_id, row.item_id, row.similarity, row.first_word) for row in found] == [(13, 1, 1.0, 30)]
    assert decontamination.benchmark_matches(nothing, items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_fingerprints_of_very_long_items(spark):
    rows = spark.range(70_000).selectExpr("1L AS item_id", "-1L AS shingle")
    assert [row.print for row in decontamination.fingerprint(["item_id"], rows).collect()] == [-1]


def test_repeated_sentences_keep_the_first(spark, nothing):
    passage = f"{words(12)}. {words(14)}! {words(11)}."
    rows = [(1, f"{words(9)}. {passage} {words(9)}."), (2, f"{words(8)}.\n{passage}\n{words(30)}."), (3, None), (4, "")]
    found = by_id(sentence_spans.without_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found[1].text == rows[0][1] and found[2].text == rows[1][1].replace(passage + "\n", "")
    assert [found[k].n_removed for k in (1, 2, 3, 4)] == [0, 3, 0, 0] and found[3].text is None
    assert sentence_spans.without_repeated_runs(nothing).count() == 0


def test_packing_places_every_token_once(docs, nothing):
    places = {}
    for row in packing.pack_documents(docs, size=256).collect():
        places.setdefault(row.sequence_id, []).append((row.offset, row.length, row.doc_id))
    for parts in places.values():
        ends = [0] + list(np.cumsum([length for _, length, _ in sorted(parts)]))
        assert [offset for offset, _, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert {k for parts in places.values() for _, _, k in parts} == set(range(len(TEXTS)))
    assert packing.pack_documents(nothing).count() == 0


def test_token_codes_read_any_id(spark, docs, nothing, tmp_path):
    ids = np.random.default_rng(1).integers(0, 1 << 20, 2000)
    ids[::3] %= 256
    codes = token_files.Codes(token_files.encode_ids(ids))
    assert [codes[k] for k in range(len(ids))] == ids.tolist() == codes.all().tolist()

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, str(tmp_path / "tokens"), path)
    found, at = by_id(token_files.read_documents(spark, str(tmp_path / "tokens"))), 0
    for k, text in enumerate(TEXTS):
        ids = np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (found[k].start, found[k].n_tokens, found[k].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)

    ids = Tokenizer.from_file(path).encode(TEXTS[14], add_special_tokens=False).ids + [2]
    places = [(14, k) for k in (0, 1, 700, len(ids) - 1, len(ids), -1, 700)] + [(0, 0), (99, 0), (None, 0)]
    places = spark.createDataFrame(places, "doc_id long, position long")
    tokens = sorted(map(tuple, token_files.read_tokens(spark, str(tmp_path / "tokens"), places).collect()))
    assert tokens == [(0, 0, 2), *((14, k, ids[k]) for k in (0, 1, 700, len(ids) - 1))]


def test_languages_of_one_alphabet_are_told_apart(spark):
    """Made-up texts: the words of each language keep their own order of the same Cyrillic letters."""
    chance = random.Random(8)
    parts = {"x": ["абв", "где", "жзи", "клм"], "y": ["вба", "едг", "изж", "млк"]}
    rows = [(k, " ".join("".join(chance.choices(parts[lang], k=2)) for _ in range(20)), lang) for k, lang in enumerate("xy" * 60)]
    model = language.train_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    short = spark.createDataFrame([(1, "Абвгде"), (2, "едгвба"), (3, "漢字"), (4, "12 34")], "doc_id long, text string").repartition(1)
    found = by_id(language.languages(short, model))
    assert (found[1].lang_pred, found[2].lang_pred, found[4].lang_pred) == ("x", "y", "und")
    assert found[3].lang_pred in ("x", "y")
    # A text's result doesn't depend on its neighbours.
    alone = by_id(language.languages(short.where("doc_id = 1"), model))
    assert alone[1] == found[1]


def test_quality_rules(docs, nothing):
    found = by_id(quality_rules.judged(docs))
    assert len(found) == len(TEXTS) and (found[12].n_words, found[12].n_repeat_words) == (700, 700)
    assert [found[k].base_failed for k in (0, 1, 2, 3, 5, 12)] == [True, True, True, True, False, True]
    assert found[5].kept and found[15].n_symbols == 6
    assert quality_rules.judged(nothing).count() == 0


def test_small_groups_are_judged_by_their_own_kind(spark):
    # Made-up texts: sources of 60 and 8 documents with long words, beside 360 with short ones.
    def text(letters):
        return " ".join("".join(chance.choices("abcdefgh", k=letters + chance.randint(-1, 1))) for _ in range(chance.randint(40, 90)))

    sources = [f"short {k % 4}" for k in range(360)] + ["long"] * 60 + ["few"] * 8 + ["long", "few"]
    letters = [5] * 360 + [18] * 68 + [400] * 2
    rows = [(k, text(n), "en", source) for k, (n, source) in enumerate(zip(letters, sources))]
    found = by_id(quality_rules.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [k for k, row in sorted(found.items()) if not row.kept] == [428, 429]


def test_models_learn_and_score_odd_texts(spark, docs, nothing):
    rows = [(100 + k, words(40) + (" zyxwvut " if k % 2 else " ") + words(20), ("xx", "yy")[k % 2], k % 2) for k in range(200)]
    taught = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    model = toxicity.train_on(taught, taught.select("doc_id", "label"))
    hidden = spark.createDataFrame([(1, words(30) + " z.y.x.w.v.u.t " + words(9)), (2, words(40))], "doc_id long, text string")
    scores = by_id(toxicity.toxicity_scores(hidden, model))
    assert scores[1].score > 0.7 > 0.3 > scores[2].score
    assert len(by_id(toxicity.toxicity_scores(docs, model))) == len(TEXTS)

    german = [(k, "der die und nicht ist " * 9, "de") for k in range(40)] + [(k, "the of and that is with " * 9, "en") for k in range(40, 80)]
    known = language.train_on(spark.createDataFrame(german, "doc_id long, text string, lang string"))
    asked = [(1, "und die ist nicht"), (2, "that is the"), (3, None), (4, "12 ..")]
    found = by_id(language.languages(spark.createDataFrame(asked, "doc_id long, text string"), known))
    assert [found[k].lang_pred for k in (1, 2, 3, 4)] == ["de", "en", "und", "und"]

    junk = [(k, words(60) if k % 2 else "### $$$ " * 30, k % 2) for k in range(80)]
    labelled = spark.createDataFrame(junk, "doc_id long, text string, label int")
    quality = by_id(quality_model.quality_scores(labelled, labelled.select("doc_id", "label")))
    assert all((quality[k].score > 0.5) == bool(label) for k, _, label in junk)
    assert {row.score for row in quality_model.quality_scores(docs, labelled.select("doc_id", "label").limit(0)).collect()} == {0.5}
    assert toxicity.toxicity_scores(nothing, model).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_tokenizers_ids(name):
    # Made-up fragments, joined at random to texts with odd white space, signs and control characters.
    fragments = ["word", " word", "Word.", "it's", "###", "é", "日本", "\n", "  ", "\t", "\xa0", "\x01", "\0", " ", ",", "<|endoftext|>"]
    chance = random.Random(5)
    texts = ["".join(chance.choices(fragments, k=chance.randint(0, 12))) for _ in range(3000)]
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(texts)] == want
    assert list(encoder([None, ""])) == [b"", b""]


def test_later_copies_keep_no_sentence(spark):
    # Made-up texts, among them short ones, one without blanks, and the end of a longer one.
    long = ". ".join(words(7) for _ in range(12)) + "."
    wide = "今天天气很好。我们去公园散步！你想一起来吗？"
    texts = ["ok", "One line. Two words", long, wide, words(40), ". ".join(long.split(". ")[6:])]
    rows = [(k, text) for k, text in enumerate([*texts, *texts[:5], wide + "另外一句话。", "nothing. alike"])]
    found = by_id(sentence_spans.without_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[k].text for k in range(5)] == texts[:5]
    assert all(not found[k].text.strip() for k in range(5, 11))
    assert found[11].text == "另外一句话。" and found[12].text == "nothing. alike"


def test_later_copies_keep_no_word_in_the_test_tables(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").select("doc_id", "text")
    seen, later = set(), set()
    for row in sorted(docs.where("text is not null").collect()):
        (later if row.text in seen else seen).add(row.doc_id if row.text in seen else row.text)
    found = by_id(sentence_spans.without_repeated_runs(docs))
    assert later and not [k for k in later if found[k].text.strip()]


def test_toxicity_is_not_fitted_in_the_driver(spark, monkeypatch):
    def train(texts, toxic):
        return texts, toxic.tolist(), os.getpid()

    monkeypatch.setattr(toxicity, "train", train)
    docs = spark.createDataFrame([(n, f"text {n}", n % 2) for n in range(20)], "doc_id long, text string, label int")
    texts, toxic, process = toxicity.train_on(docs, docs.select("doc_id", "label"))
    assert texts == [f"text {n}" for n in range(20)] and toxic == [False, True] * 10
    assert process != os.getpid()
