"""The tree of conversation beginnings: who shares which first turns, and what sharing them saves.

A node stands for a sequence of first turns. It's named by its smallest conversation and its depth, which no
other node has. Totals over subtrees come from a centroid decomposition: the deepest node that holds more than
half of a component's weight splits it, the total below that node goes to every node on the way up to the
component's top, and the parts go on by themselves. A node's weight is the number of turns at and below it, over
all its conversations. That is known from the start, so a component's way from top to centroid is simply the
nodes with more than half of its weight, and a tree of any depth is done in a logarithm of its size. Spark splits
the large components; small ones are finished side by side in tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import stored
from claimflow.llm.texts import map_batches

#: Components with up to so many turns are finished inside a task.
LOCAL_TURNS = 20_000
#: A task finishes about so many nodes at a time.
LOCAL_NODES = 200_000
NODE = ["conv_id", "depth"]


def numbered_turns(turns: DataFrame, *columns: str) -> DataFrame:
    """``turns`` as conv_id, place (from 0, by turn, null first; ties by the other columns), n (turns in the
    conversation) and ``columns``.

    Turns are dealt out by their order, so one conversation can fill many tasks. Only the few that do need the
    counts of other tasks.
    """
    ties = F.xxhash64(*columns)
    ordered = turns.repartitionByRange("conv_id", F.asc_nulls_first("turn"), ties)
    ordered = ordered.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), ties)
    ordered = stored(ordered.select("conv_id", *columns, F.monotonically_increasing_id().alias("at")), "turns")
    ordered = ordered.withColumn("part", F.shiftright("at", 33))
    sizes, conversation = ordered.groupBy("conv_id", "part").count(), Window.partitionBy("conv_id")
    # A conversation in several parts begins or ends each of them, so these are at most two a part.
    split = sizes.select(
        "conv_id", "part", F.count("*").over(conversation).alias("parts"), F.sum("count").over(conversation).alias("all"),
        (F.sum("count").over(conversation.orderBy("part")) - F.col("count")).alias("before"),
    ).where("parts > 1")
    here = Window.partitionBy("conv_id", "part")
    return ordered.join(F.broadcast(split), ["conv_id", "part"], "left").select(
        "conv_id", (F.row_number().over(here.orderBy("at")) - 1 + F.coalesce("before", F.lit(0))).alias("place"),
        F.coalesce("all", F.count("*").over(here)).alias("n"), "part", *columns,
    )


def sequences(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, n, words, high, low, high_before, low_before): a 128-bit name of each turn's sequence from
    the first turn on, and of the sequence before it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    # The name is the exclusive or of the turns so far, each hashed with its place.
    turns = numbered_turns(turns, "a", "b", "words").withColumns(
        {"x": F.xxhash64("place", "a", "b"), "y": F.xxhash64("b", "a", "place")}
    )
    turns = stored(turns.drop("a", "b"), "turns")
    parts, earlier = turns.groupBy("conv_id", "part").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")), (
        Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    )
    # Again, only conversations in several parts have an earlier one.
    parts = parts.select(
        "conv_id", "part", F.bit_xor("x").over(earlier).alias("x_before"), F.bit_xor("y").over(earlier).alias("y_before")
    ).where("x_before is not null")
    so_far = Window.partitionBy("conv_id", "part").orderBy("place")
    high = F.bit_xor("x").over(so_far).bitwiseXOR(F.coalesce("x_before", F.lit(0)))
    low = F.bit_xor("y").over(so_far).bitwiseXOR(F.coalesce("y_before", F.lit(0)))
    return turns.join(F.broadcast(parts), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + 1).alias("depth"), "n", "words", high.alias("high"), low.alias("low"),
        high.bitwiseXOR(F.col("x")).alias("high_before"), low.bitwiseXOR(F.col("y")).alias("low_before"),
    )


def subtree_totals(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` (a row for each node) summed over each node's subtree, by centroid decomposition.

    Nodes are sorted by depth. ``parent`` holds places among them; a top is its own parent. ``weight`` is that of each
    node's whole subtree, and more than that of all its children together.
    """
    totals, weight = np.zeros_like(values), weight.copy()
    ups = [parent]  # the parents, then those 2, 4, 8, ... steps up
    while not np.array_equal(ups[-1], higher := ups[-1][ups[-1]]):
        ups.append(higher)
    top, split, left = ups[-1].copy(), np.zeros(len(parent), np.int64), np.arange(len(parent))
    while len(left):
        tops = top[left]
        heavy = 2 * weight[left] > weight[tops]
        split[tops[heavy]] = left[heavy]  # of each component's heavy nodes the deepest stays
        centroid = split[tops]
        steps, child = depth[left] - depth[centroid] - 1, left.copy()
        for k, up in enumerate(ups):
            move = (steps > 0) & (steps >> k & 1 == 1)
            child[move] = up[child[move]]
        below = (steps >= 0) & (parent[child] == centroid)
        here, part = left == centroid, np.zeros_like(values)
        np.add.at(part, centroid[below | here], values[left[below | here]])
        totals[left[heavy]] += part[centroid[heavy]]
        weight[left[heavy & ~here]] -= weight[centroid[heavy & ~here]]
        top[left[below]] = child[below]
        left = left[~here]
    return totals


def finish_locally(nodes: DataFrame) -> DataFrame:
    """Totals within components that each fit into a task."""

    def finished(table: pa.Table) -> dict:
        conv, depth, above = (table[c].to_numpy() for c in ("conv_id", "depth", "parent_conv_id"))
        top = (conv == table["top_conv"].to_numpy()) & (depth == table["top_depth"].to_numpy())
        known, number = np.unique(np.concatenate([conv, above]), return_inverse=True)
        order = np.lexsort((number[: len(conv)], depth))
        name = depth * len(known) + number[: len(conv)]
        parent = np.searchsorted(name[order], ((depth - 1) * len(known) + number[len(conv) :])[order])
        parent = np.where(top[order], np.arange(len(conv)), parent)
        values = np.stack([table[c].to_numpy() for c in ("n_leaves", "saved_tokens")], axis=1)
        totals = subtree_totals(parent, depth[order], table["weight"].to_numpy()[order], values[order])
        return {"conv_id": conv[order], "depth": depth[order], "n_leaves": totals[:, 0], "saved_tokens": totals[:, 1]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def done(table: pa.Table) -> Iterator[pa.RecordBatch]:
            yield from pa.Table.from_pydict(finished(table)).to_batches() if len(table) else ()

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= LOCAL_NODES:
                table = pa.Table.from_batches(held)
                conv, depth = table["top_conv"].to_numpy(), table["top_depth"].to_numpy()
                edges = np.flatnonzero((conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1]))
                whole = int(edges[-1]) + 1 if len(edges) else 0  # the last component may go on
                yield from done(table[:whole])
                held = table[whole:].to_batches()
        if held:
            yield from done(pa.Table.from_batches(held))

    nodes = nodes.repartition("top_conv", "top_depth").sortWithinPartitions("top_conv", "top_depth")
    return nodes.mapInArrow(run, "conv_id long, depth long, n_leaves long, saved_tokens long")


def rolled_up(nodes: DataFrame, owners: DataFrame, local_turns: int) -> DataFrame:
    """(conv_id, depth, n_leaves, saved_tokens) with both summed over subtrees.

    ``owners`` names the node at each depth of each conversation (owner), and the one above it.
    """
    root = nodes.where("depth = 0").select(F.col("conv_id").alias("top_conv"), F.lit(0).cast("long").alias("top_depth"))
    left, small, found = nodes.crossJoin(F.broadcast(root)), [], []
    top = ["top_conv", "top_depth"]
    while True:
        sizes = stored(left.groupBy(*top).agg(F.max("weight").alias("all")), "components")
        small.append(left.join(sizes.where(F.col("all") <= local_turns).drop("all"), top))
        if sizes.where(F.col("all") > local_turns).isEmpty():
            break
        large = left.join(sizes.where(F.col("all") > local_turns), top).withColumn("heavy", F.expr("2 * weight > all"))
        # The centroid is the lightest of the heavy nodes.
        split = large.where("heavy").groupBy(*top).agg(F.min(F.struct("weight", "depth", "conv_id")).alias("split"))
        large = large.join(stored(split, "centroids"), top)
        child = owners.select(
            F.col("conv_id").alias("via"), F.col("depth").alias("child_depth"), F.col("owner").alias("child_conv"), "above"
        )
        at = (F.col("conv_id") == F.col("via")) & (F.col("split.depth") + 1 == F.col("child_depth"))
        large = large.join(child, at & (F.col("depth") >= F.col("child_depth")), "left").withColumns(
            {"below": F.coalesce(F.col("above") == F.col("split.conv_id"), F.lit(False)),
             "here": (F.col("depth") == F.col("split.depth")) & (F.col("conv_id") == F.col("split.conv_id"))}
        )
        large = stored(large.drop("via", "above"), "split")
        totals = large.where("below or here").groupBy(*top).agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
        )
        found.append(large.where("heavy").select(*NODE, *top).join(totals, top).drop(*top))
        left = large.where("not here").select(
            *nodes.columns[:-1], F.expr("if(heavy, weight - split.weight, weight)").alias("weight"),
            F.expr("if(below, child_conv, top_conv)").alias("top_conv"),
            F.expr("if(below, child_depth, top_depth)").alias("top_depth"),
        )
    for part in small[1:]:
        small[0] = small[0].union(part)
    all_found = finish_locally(small[0])
    for part in found:
        all_found = all_found.union(part.select(all_found.columns))
    return all_found.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def joined_id_hashes(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, ends_sha256) of ``ends`` (conv_id, depth, member): SHA-256 of each node's members in
    ascending order, joined by commas. Tasks join stretches of ids first, so that one node can have any number."""

    def stretches(batch: pa.RecordBatch) -> Iterator[dict]:
        conv, depth, member = (batch[c].to_numpy() for c in ("conv_id", "depth", "member"))
        edges = np.flatnonzero((conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1])) + 1
        starts = np.r_[0, edges][: len(conv)]
        texts = [",".join(map(str, ids.tolist())) for ids in np.split(member, edges)] if len(conv) else []
        yield {"conv_id": conv[starts], "depth": depth[starts], "first": member[starts], "ids": texts}

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
                if node == (conv, depth):
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (conv, depth), hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names)

    names = [*NODE, "ends_sha256"]
    ends = ends.repartitionByRange(*NODE, "member").sortWithinPartitions(*NODE, "member")
    joined = map_batches(ends, stretches, "conv_id long, depth long, first long, ids string")
    joined = joined.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return joined.mapInArrow(hashes, "conv_id long, depth long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conv_ids: DataFrame | None = None, local_turns: int = LOCAL_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Turns are ordered by turn, null first;
    repeated ones follow each other. A null role or text is an empty one, and rows without a conv_id are left
    out. ``conv_ids`` can name conversations that have no turns. No conversations give no rows.

    A row has the node's smallest conversation (conv_id) and depth, parent_conv_id (null at the root), n_convs
    that begin so, n_children, n_leaves below it, saved_tokens (words that its subtree repeats: each node's last turn,
    for all its conversations but one) and ends_sha256 over the conversations that end there.
    """
    named = stored(sequences(turns), "sequences")
    key = ["depth", "high", "low"]
    found = named.groupBy(*key).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("n") - F.col("depth") + 1).alias("weight"), F.min("high_before").alias("high_before"),
        F.min("low_before").alias("low_before"),
    )
    found = stored(found, "nodes")
    members = named.where("depth = 1").select("conv_id", "n")
    if conv_ids is not None:
        others = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        members = members.union(others.join(members, "conv_id", "left_anti").withColumn("n", F.lit(0).cast("long")))
    members = stored(members, "members")
    root = members.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), (F.sum("n") + F.count("*")).alias("weight")
    ).where("n_convs > 0")
    # Which node each conversation passes at each depth, and the node before it.
    before = found.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("high_before"), F.col("low").alias("low_before"), F.col("owner").alias("above"))
    first = root.select(F.col("conv_id").alias("root"))
    found = found.join(before, ["depth", "high_before", "low_before"], "left").crossJoin(F.broadcast(first))
    found = stored(found.withColumn("above", F.coalesce("above", "root")).drop("root"), "nodes")
    owners = stored(named.select("conv_id", "n", *key).join(found.select(*key, "owner", "above"), key).drop("high", "low"), "owners")

    nodes = found.select(
        F.col("owner").alias("conv_id"), "depth", F.col("above").alias("parent_conv_id"), "n_convs", "words", "weight"
    ).union(root.selectExpr("conv_id", "0L", "conv_id", "n_convs", "0L", "weight"))
    children = found.groupBy(F.col("above").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "nodes")
    totals = rolled_up(
        nodes.select(
            *NODE, "parent_conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"), "weight",
        ), owners, local_turns,
    )
    ends = owners.where("depth = n").select(F.col("owner").alias("conv_id"), "depth", F.col("conv_id").alias("member"))
    ends = ends.union(members.where("n = 0").crossJoin(F.broadcast(first)).selectExpr("root", "0L", "conv_id"))
    nothing = hashlib.sha256().hexdigest()
    return nodes.join(totals, NODE).join(joined_id_hashes(ends), NODE, "left").select(
        *NODE, F.expr("if(depth = 0, null, parent_conv_id)").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
