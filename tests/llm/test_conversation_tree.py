"""The tree of conversation beginnings against a plain dictionary of prefixes. All turns are made up for the test."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimflow.llm.conversation_tree import conversation_tree, subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string, depth string, n string, part int"
chance = random.Random(11)


def made_up_turns():
    talks = {c: [("user", "hello there"), *((chance.choice("ab"), chance.choice(["", "x y", "z"])) for _ in range(chance.randint(0, 5)))] for c in range(40)}
    talks[50] = [("user", "hello there")] + [("a", f"step {k}") for k in range(150)]
    talks[51] = talks[50][:90] + [("b", "another way")]
    talks[52] = talks[50]
    talks[-7] = [("", "hello there"), (None, None)]
    rows = [(c, turn, *said, "d", "n", 1) for c, said_all in talks.items() for turn, said in enumerate(said_all)]
    rows = [row if row[0] != -7 or row[1] else (row[0], None, *row[2:]) for row in rows]
    chance.shuffle(rows)
    return talks, rows + [(None, 0, "user", "of no conversation", "d", "n", 1)]


def by_prefixes(talks):
    talks = {c: [(role or "", text or "") for role, text in said] for c, said in talks.items()}
    members = defaultdict(list)
    for c, said in sorted(talks.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    children = Counter(key[:-1] for key in members if key)
    leaves, saved = Counter(), Counter()
    for key, some in members.items():
        for d in range(len(key) + 1):
            leaves[key[:d]] += not children[key]
            saved[key[:d]] += (len(some) - 1) * len(key[-1][1].split()) if key else 0
    for key, some in members.items():
        ends = ",".join(str(c) for c in some if len(talks[c]) == len(key))
        yield (
            min(some), len(key), min(members[key[:-1]]) if key else None, len(some), children[key], leaves[key], saved[key],
            hashlib.sha256(ends.encode()).hexdigest(),
        )


@pytest.mark.parametrize("local_turns", [30, 100_000])
def test_equals_dictionary_of_prefixes(spark, local_turns):
    talks, rows = made_up_turns()
    ids = spark.createDataFrame([(c,) for c in [*talks, 900, 900, None]], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = conversation_tree(turns, ids, local_turns).collect()
    assert sorted(map(tuple, found), key=str) == sorted(by_prefixes(talks | {900: []}), key=str)


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_tree(nothing).isEmpty()
    (root,) = conversation_tree(nothing, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert tuple(root)[:7] == (3, 0, None, 1, 0, 1, 0)


def test_totals_of_a_chain_with_branches():
    parent = np.array([0, *range(3000), *([1500] * 500)])
    depth = np.array([0, *range(1, 3001), *([1501] * 500)])
    order = np.argsort(depth, kind="stable")
    place = np.argsort(order)
    parent, depth, values = place[parent[order]], depth[order], np.arange(3501)[:, None]
    weight, want = np.ones(3501, np.int64), values.copy()
    for k in range(3500, 0, -1):
        weight[parent[k]] += weight[k]
        want[parent[k]] += want[k]
    assert np.array_equal(subtree_totals(parent, depth, weight, values), want)
