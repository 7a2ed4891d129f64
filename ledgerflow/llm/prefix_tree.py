"""The prefix tree of conversations, with totals over every subtree.

Conversations that begin with the same turns share a path from the root. The tree is never
walked level by level: subtree totals come from a centroid decomposition. A component is cut
at its centroid, the deepest node that still holds over half of its weight; what lies at and
below it is added up and credited to the centroid and all nodes between it and the component's
top. What remains and what hung below are smaller components, cut again until single nodes are
left. Every node is thus touched a logarithmic number of times, however long a conversation is.
Components over ``limit`` are cut by Spark joins, smaller ones inside tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored

LIMIT = 50_000
SLICE = 1024
#: Nodes shared by more than one in so many turns are joined by broadcast: at most that many.
COMMON = 1000
NODE = ["depth", "a", "b"]


def keyed_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, first, second, chars)``: every turn's place in its conversation from 1
    on, two hashes of its role and text, and the length of its text.

    Turns are ordered by ``turn``, NULL first; equal ones by role, then by content. NULL roles
    and texts count as empty. Rows without ``conv_id`` are left out, other columns ignored.
    The rows are range-partitioned, so that one endless conversation spreads over many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = ["conv_id", "turn", "role", "first"]
    rows = stored(conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        role.alias("role"), F.xxhash64(role, text).alias("first"), F.xxhash64(text, role).alias("second"),
        F.char_length(text).cast("long").alias("chars"))
        .repartitionByRange(*order).sortWithinPartitions(*order), "turns")
    placed = rows.drop("role", "turn").select(
        "*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    parts = placed.groupBy("conv_id", "file").agg(F.min("row").alias("begin"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy(
        F.regexp_extract("file", r"part-(\d+)", 1).cast("long"), "begin").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return placed.join(parts, ["conv_id", "file"]).select(
        "conv_id", (F.col("row") - F.col("begin") + F.col("before") + 1).alias("depth"),
        "first", "second", "chars")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Every turn with the key ``(a, b)`` of the prefix that it ends, the key of the prefix
    before it, and its conversation's length.

    A prefix's key combines hashes of its turns and their places. Long conversations are cut
    into slices, whose hashes are combined first.
    """
    a, b = F.xxhash64("first", "depth"), F.xxhash64("second", "depth")
    rows = turns.withColumns({"ta": a, "tb": b, "slice": F.floor(F.col("depth") / SLICE)})
    parts = rows.groupBy("conv_id", "slice").agg(
        F.bit_xor("ta").alias("sa"), F.bit_xor("tb").alias("sb"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("conv_id", "slice", F.sum("n").over(whole).alias("length"),
                           *[F.coalesce(F.bit_xor(s).over(earlier), F.lit(0)).alias(s) for s in ("sa", "sb")])
    inside = Window.partitionBy("conv_id", "slice").orderBy("depth")
    return (rows.join(carried, ["conv_id", "slice"])
            .withColumns({k: F.bit_xor("t" + k).over(inside).bitwiseXOR(F.col("s" + k)) for k in "ab"})
            .select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("ta")).alias("pa"),
                    F.col("b").bitwiseXOR(F.col("tb")).alias("pb"), "chars", "length"))


def join_nodes(rows: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Inner join on the node key. A node that very many rows share would fill one task; there
    are at most ``COMMON`` of those, so they are broadcast."""
    common = F.col("n_convs") * COMMON > total
    table = nodes.drop("n_convs")
    spread = F.broadcast(table.join(F.broadcast(nodes.filter(common).select(*NODE)), NODE))
    return rows.join(spread, NODE).union(
        rows.join(F.broadcast(nodes.filter(common).select(*NODE)), NODE, "left_anti")
        .join(nodes.filter(~common).drop("n_convs"), NODE))


def cut_component(parents: list[int], sizes: list[int], saved: list[int],
                  leaves: list[int]) -> tuple[list[int], list[int]]:
    """Subtree totals of one component by centroid decomposition.

    Nodes are numbered from the top down; the top's parent is -1. ``sizes`` are subtree weights.
    """
    sizes = list(sizes)
    all_saved, all_leaves = [0] * len(parents), [0] * len(parents)
    waiting = [list(range(len(parents)))]
    while waiting:
        part = waiting.pop()
        half = sizes[part[0]] / 2
        centre = next(v for v in reversed(part) if sizes[v] > half)
        below: dict[int, list[int]] = {centre: []}
        above = []
        for v in part:
            home = below.get(parents[v])
            if v == centre:
                continue
            if home is None:
                above.append(v)
            elif parents[v] == centre:
                below[v] = [v]
                waiting.append(below[v])
            else:
                home.append(v)
                below[v] = home
        gain, ends = (sum(values[v] for v in below) for values in (saved, leaves))
        weight, top, v = sizes[centre], parents[part[0]], centre
        while v != top:
            all_saved[v] += gain
            all_leaves[v] += ends
            sizes[v] -= weight
            v = parents[v]
        if above:
            waiting.append(above)
    return all_saved, all_leaves


def small_totals(tree: DataFrame) -> DataFrame:
    """Totals of all components of ``tree``, each of which fits into a task."""
    names = ["conv_id", "depth", "parent_id", "size", "saved", "leaves", "top_id", "top_depth"]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def totals() -> pa.RecordBatch:
            number = {row[:2]: i for i, row in enumerate(held)}
            parents = [number.get((row[2], row[1] - 1), -1) for row in held]
            columns = list(zip(*held))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (*columns[:2], *cut_component(parents, *columns[3:6]))],
                ["conv_id", "depth", "saved_tokens", "n_leaves"])

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if held and row[6:] != held[0][6:]:
                    yield totals()
                    held = []
                held.append(row)
        if held:
            yield totals()

    return (tree.select(*names).repartition("top_id", "top_depth")
            .sortWithinPartitions("top_id", "top_depth", "depth")
            .mapInArrow(solve, "conv_id long, depth long, saved_tokens long, n_leaves long"))


def subtree_totals(tree: DataFrame, ancestors: DataFrame, limit: int) -> DataFrame:
    """``(conv_id, depth, saved_tokens, n_leaves)`` over every node's subtree.

    ``tree`` names a node by its smallest conversation and depth, ``ancestors`` tells for every
    conversation and depth which node it passes there, and that node's parent. At most one
    component for every ``limit`` turns is cut in a round, so their list is broadcast.
    """
    top = ["top_id", "top_depth"]
    found = []
    while True:
        large = tree.filter((F.col("conv_id") == F.col("top_id")) & (F.col("depth") == F.col("top_depth"))
                            & (F.col("size") > limit)).select(*top, F.col("size").alias("weight"))
        if large.isEmpty():
            break
        centres = stored(tree.join(F.broadcast(large), top).filter("2 * size > weight").groupBy(*top).agg(
            F.max(F.struct("depth", "conv_id", "size")).alias("c")).select(
            *top, F.col("c.depth").alias("c_depth"), F.col("c.conv_id").alias("c_id"), F.col("c.size").alias("c_size")),
            "tree-centres")
        child = ancestors.select("conv_id", F.col("depth").alias("child_depth"), F.col("node_id").alias("child_id"),
                                 F.col("parent_id").alias("c_id"))
        inside = tree.join(F.broadcast(centres), top).withColumn("child_depth", F.col("c_depth") + 1)
        under = (inside.filter("depth > c_depth").join(child, ["conv_id", "child_depth", "c_id"])
                 .select("conv_id", "depth", "child_id"))
        path = (ancestors.withColumnRenamed("conv_id", "c_id").join(F.broadcast(centres), "c_id")
                .filter("depth BETWEEN top_depth AND c_depth")
                .select(F.col("node_id").alias("conv_id"), "depth", F.lit(True).alias("on_path")))
        marked = stored(inside.join(under, ["conv_id", "depth"], "left").join(path, ["conv_id", "depth"], "left")
                        .withColumn("on_path", F.col("on_path").isNotNull() | (F.col("depth") == 0)), "tree-cut")
        centre = (F.col("depth") == F.col("c_depth")) & (F.col("conv_id") == F.col("c_id"))
        gains = marked.filter(F.col("child_id").isNotNull() | centre).groupBy(*top).agg(
            F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))
        found.append(marked.filter("on_path").join(F.broadcast(gains), top)
                     .select("conv_id", "depth", "saved_tokens", "n_leaves"))
        cut = marked.filter(~centre).withColumns({
            "size": F.col("size") - F.when(F.col("on_path"), F.col("c_size")).otherwise(0),
            "top_depth": F.when(F.col("child_id").isNotNull(), F.col("child_depth")).otherwise(F.col("top_depth")),
            "top_id": F.coalesce("child_id", "top_id")})
        tree = stored(tree.join(F.broadcast(centres), top, "left_anti").unionByName(cut.select(*tree.columns)),
                      "tree-rest")
    found.append(small_totals(tree))
    everything = found[0]
    for part in found[1:]:
        everything = everything.union(part)
    return everything.groupBy("conv_id", "depth").agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node key: SHA-256 of the ids of the conversations that end there, in ascending order
    with commas between them. A digest is sequential, so a node's ids stream through one task;
    only the digest is held."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, done = None, None, []

        def finished() -> pa.RecordBatch:
            columns = list(zip(*done))
            return pa.RecordBatch.from_arrays(
                [*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
                [*NODE, "ends_sha256"])

        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
            begins = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))).tolist()
            ids = batch.column(3).cast(pa.string()).to_pylist()
            for a, b in zip(begins, [*begins[1:], len(ids)]):
                text = ",".join(ids[a:b]).encode()
                if tuple(keys[:, a].tolist()) == key:
                    state.update(b"," + text)
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = tuple(keys[:, a].tolist()), hashlib.sha256(text)
            if done:
                yield finished()
                done = []
        if key:
            done.append((*key, state.hexdigest()))
            yield finished()

    return (ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conv_ids: DataFrame, limit: int = LIMIT) -> DataFrame:
    """One row for every distinct beginning of the conversations ``turns``, the empty one included.

    ``turns`` come from ``keyed_turns``; ``conv_ids(conv_id)`` names every conversation once,
    also those without turns. A node is named by ``conv_id``, the smallest conversation that
    begins with it, and ``depth``, its number of turns. ``n_convs`` conversations begin with it,
    ``n_children`` nodes follow it, ``n_leaves`` nodes in its subtree have no child, and
    ``saved_tokens`` is what storing every shared turn of its subtree once would save, in
    characters. ``ends_sha256`` identifies the conversations that end there. Without
    conversations there are no nodes.
    """
    empty = {"depth": 0, "a": 0, "b": 0}
    paths = stored(conversation_paths(turns), "tree-paths")
    total = paths.count()
    everyone = conv_ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = everyone.select(*[F.lit(v).cast("long").alias(k) for k, v in empty.items()], "conv_id", "n_convs",
                           F.lit(0).cast("long").alias("chars"), F.lit(total + 1).cast("long").alias("size"),
                           F.lit(None).cast("long").alias("pa"), F.lit(None).cast("long").alias("pb"))
    nodes = stored(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("size"), F.first("pa").alias("pa"),
        F.first("pb").alias("pb")).union(root), "tree-nodes")
    names = nodes.select(*NODE, "n_convs", F.col("conv_id").alias("parent_id"))
    parents = join_nodes(nodes.filter("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("pa").alias("a"), F.col("pb").alias("b"), "conv_id"), names, total)
    parents = stored(parents.select("conv_id", (F.col("depth") + 1).alias("depth"), "parent_id"), "tree-parents")
    children = parents.groupBy(F.col("parent_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    here = ["conv_id", "depth"]
    tree = stored(nodes.join(parents, here, "left").join(children, here, "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))), "tree")
    top = everyone.select(F.col("conv_id").alias("top_id"), F.lit(0).cast("long").alias("top_depth"))
    weighed = tree.crossJoin(F.broadcast(top)).select(
        *here, "parent_id", "size", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), "top_id", "top_depth")
    ancestors = join_nodes(paths.select(*NODE, "conv_id"), tree.select(
        *NODE, "n_convs", F.col("conv_id").alias("node_id"), "parent_id"), total).drop("a", "b")
    if total >= limit:
        ancestors = stored(ancestors, "tree-ancestors")
    sums = subtree_totals(weighed, ancestors, limit)
    ended = paths.filter("depth = length").select(*NODE, "conv_id")
    turnless = conv_ids.select("conv_id").join(ended.select("conv_id"), "conv_id", "left_anti").select(
        *[F.lit(v).cast("long").alias(k) for k, v in empty.items()], "conv_id")
    nothing = hashlib.sha256(b"").hexdigest()
    return (tree.join(sums, here).join(end_digests(ended.union(turnless)), NODE, "left")
            .select("conv_id", "depth", F.col("parent_id").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix tree of all stored conversations."""
    conversations = read_table(spark, data_dir, "conversations")
    ids = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct()
    return prefix_tree(keyed_turns(conversations), ids)
