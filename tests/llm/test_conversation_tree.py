"""The tree of conversations against one that looks at every beginning; all turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

from tourcube.llm.conversation_tree import conversation_tree
from tourcube.llm.scratch import Scratch

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_tree(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter(
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(node)))).encode()).hexdigest())
        for node, m in members.items()
    )


def rows_of(conversations):
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def test_random_conversations_of_any_length(spark):
    rng = random.Random(3)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.choice([0, 1, 2, 3, 5]))] for c in range(-5, 300)}
    conversations |= {c: [("user", "hello")] * 3 for c in range(300, 900)}  # a third open alike
    conversations[1000] = [("user", str(i % 7)) for i in range(700)]
    rows = rows_of(conversations)
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "1 AS depth", "2 AS digest")
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert Counter(map(tuple, conversation_tree(turns, Scratch(spark, "test"), ids).collect())) == plain_tree(conversations)


def test_missing_values_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 2, "user", "b"), (1, None, None, None), (2, 0, "", ""), (None, 1, "user", "x")], SCHEMA)
    expected = plain_tree({1: [("", ""), ("user", "b")], 2: [("", "")]})
    assert Counter(map(tuple, conversation_tree(turns, Scratch(spark, "test")).collect())) == expected
    assert conversation_tree(turns.where("false"), Scratch(spark, "test")).count() == 0
    silent = conversation_tree(turns.where("false"), Scratch(spark, "test"), turns.where("conv_id = 2")).collect()
    assert [tuple(r) for r in silent] == [(2, 0, None, 1, 0, 1, 0, hashlib.sha256(b"2").hexdigest())]
