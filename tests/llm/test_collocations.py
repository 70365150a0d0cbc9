"""Phrase statistics against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from claimflow.llm.collocations import collocations

chance = random.Random(12)
SCHEMA = "doc_id long, text string, lang string, n string, phrase int"


def counted(rows, least, absorbed, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            around = [n for longer, n in f.items() if len(longer) == 3 > len(phrase) and phrase in (longer[:2], longer[1:]) and n >= least]
            if any(100 * n >= absorbed * a for n in around):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.fixture(scope="module")
def rows():
    vocabulary = ["The", "river", "é", "bank", "Ä", "new", "york", "\x1c", "city", "a-b", "漢字", "\xa0"]

    def text():
        parts = []
        for _ in range(chance.randint(0, 60)):
            parts.append(chance.choice([*vocabulary, "new york city", "RIVER bank"]) + chance.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "?! "]))
        return "".join(parts)

    rows = [(k, text(), chance.choice(["en", "de", None]), "x", 1) for k in range(300)]
    return [*rows, *rows[:40], (900, None, "en", "x", 1), (901, "", "empty", "x", 1), (902, "ab " * 30000, "long", "x", 1), (None, " \t.\n", None, "x", 1)]


@pytest.mark.parametrize("least, top", [(10, 2000), (3, 15)])
def test_equals_plain_counting(spark, rows, least, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(tuple, collocations(docs, least, 50, top).collect())) == sorted(counted(rows, least, 50, top))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).isEmpty()
