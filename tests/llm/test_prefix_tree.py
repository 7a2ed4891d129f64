"""The prefix tree against a plain dictionary of prefixes. All chat turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerflow.llm import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, a string"


def made_up_rows():
    """Shared openings, one crowd of equal conversations, one long one and odd rows."""
    draw = random.Random(8)
    rows = []
    for c in range(60):
        opening = draw.randint(0, 3)
        rows += [(c, t, "user" if t % 2 == 0 else "assistant", f"shared {opening} {'é' * t}") for t in range(opening + 1)]
        rows += [(c, opening + 1 + t, "user", draw.choice(["yes", "no"])) for t in range(draw.randint(0, 4))]
    rows += [(c, t, "user", "hi") for c in range(100, 140) for t in range(3)]
    rows += [(-5, t, "user", str(t % 7)) for t in range(70)]
    rows += [(70, None, "user", "first"), (70, 0, None, None), (70, 0, None, None), (70, 1, "user", ""), (None, 1, "user", "x")]
    return [(*r, "kept out") for r in rows]


def plain_tree(rows, ids):
    """One row a prefix, summed up from the longest prefixes to the empty one."""
    turns = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for c in sorted(ids):
        path = tuple(t[2:] for t in sorted(turns[c]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
            if depth:
                children[path[:depth - 1]].add(path[:depth])
        ends[path].append(c)
    saved, leaves, out = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        saved[p] = own + sum(saved[k] for k in children[p])
        leaves[p] = sum(leaves[k] for k in children[p]) or 1
        digest = hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()
        out.append((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]),
                    leaves[p], saved[p], digest))
    return set(out)


@pytest.mark.parametrize("limit,slices", [(10_000, 1024), (25, 8)])
def test_tree_equals_plain_prefixes(spark, monkeypatch, limit, slices):
    """The second case cuts components by joins, and long conversations into slices."""
    monkeypatch.setattr(prefix_tree, "SLICE", slices)
    monkeypatch.setattr(prefix_tree, "COMMON", 6)
    rows = made_up_rows()
    ids = sorted({r[0] for r in rows if r[0] is not None} | {500, 501})
    turns = prefix_tree.keyed_turns(spark.createDataFrame(rows, TURNS).repartition(3))
    tree = prefix_tree.prefix_tree(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"), limit)
    got = [tuple(r) for r in tree.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_tree(rows, ids)


def test_no_conversations(spark):
    none = prefix_tree.keyed_turns(spark.createDataFrame([], TURNS))
    assert prefix_tree.prefix_tree(none, spark.createDataFrame([], "conv_id long")).count() == 0


def test_long_chain_is_cut_in_halves():
    count = 3000
    sizes = list(range(count, 0, -1))
    saved, leaves = prefix_tree.cut_component(list(range(-1, count - 1)), sizes, [1] * count, [0] * (count - 1) + [1])
    assert saved == sizes and set(leaves) == {1}
