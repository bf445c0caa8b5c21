import random
from collections import defaultdict

import pytest

from epiroll.llm import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, members int"


def by_hand(conversations):
    """(smallest member, depth, parent's smallest member, members, children, leaves, saved) of every beginning."""
    convs = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in conversations if c is not None]
    members = defaultdict(list)
    for c, turns in convs:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n]) for n, m in members.items())


def found(spark, conversations):
    rows = prefix_tree.nodes(spark.createDataFrame([(*c, 1) for c in conversations], SCHEMA)).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in rows)


@pytest.mark.parametrize("least", [1, 40, 100_000])
def test_equals_a_plain_tree_however_it_is_cut(spark, monkeypatch, least):
    monkeypatch.setattr(prefix_tree, "LEAST_TURNS", least)
    draw = random.Random(least)
    # made-up chat turns: few distinct ones, so that beginnings are shared; one very common and one very long conversation
    turns = [("user", "hi"), ("assistant", "hello"), ("user", ""), (None, None), ("user", "naïve 😀"), ("", "x"), ("x", "")]
    convs = [(i, [draw.choice(turns[:2 + i % 6]) for _ in range(draw.randrange(6))]) for i in range(200)]
    convs += [(1000 + i, [turns[0], turns[1], turns[0]]) for i in range(150)]
    convs += [(2000, [turns[k % 5] for k in range(300)]), (2001, [turns[k % 5] for k in range(299)]), (3, None), (3, [turns[0]]), (None, [turns[0]])]
    assert found(spark, convs) == by_hand(convs)


def test_no_conversations_and_only_empty_ones(spark):
    assert found(spark, []) == []
    assert found(spark, [(5, []), (4, None)]) == [(4, 0, -1, 2, 0, 1, 0)]


def test_ends_name_the_nodes(spark):
    convs = spark.createDataFrame([(1, [("user", "a")], 1), (2, [("user", "a"), ("user", "b")], 1), (3, [("user", "a")], 1), (4, [], 1)], SCHEMA)
    nodes = {r.node: (r.depth, r.conv_id) for r in prefix_tree.nodes(convs).collect()}
    assert {r.conv_id: nodes[r.node] for r in prefix_tree.ends(convs).collect()} == {1: (1, 1), 2: (2, 2), 3: (1, 1), 4: (0, 1)}
