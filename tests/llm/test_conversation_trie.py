"""The prefix trie against dictionaries of all prefixes. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from fxspark.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain(rows):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns, _ in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].append(conv_id)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[n] for n in below) + (len(members[node]) - 1) * size
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node], digest))
    return sorted(out, key=repr)


@pytest.mark.parametrize("most", [1, 3, 40, 10_000])
def test_trie_equals_all_prefixes(spark, most):
    pick = random.Random(5)
    turn = lambda: (pick.choice(["user", "bot", None]), pick.choice(["a", "é", "", None, "long " * 50]))
    opening = [("user", "same question"), ("bot", "same answer"), ("user", "and then?")]
    rows = [(i, [turn() for _ in range(pick.randint(0, 4))], "x") for i in range(120)]
    rows += [(i, opening + [turn() for _ in range(pick.randint(0, 3))], "x") for i in range(120, 200)]
    # Copies in different parts of the id range, one id twice, an empty and a long conversation.
    rows += [(i * 40_000, opening, "x") for i in range(1, 30)] + [(40_000, opening, "x"), (7_000, None, "x"), (7_001, opening * 200, "x")]
    got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), most).collect()]
    assert sorted(got, key=repr) == plain(rows)


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
