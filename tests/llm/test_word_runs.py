"""Repeated passages against a search that tries every period at every word; all texts are made up."""

import random

import pyarrow as pa

from tourcube.llm import word_runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length, run = stop + period - at, words[at : stop + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if stop > at and length >= max(6, 4 * period) and not smaller:
                found.append((at, length, period))
            at = max(stop, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_rest(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(rng):
    words = rng.choices("abcdefghij"[: rng.choice([1, 2, 3, 10])], k=rng.randint(0, 50))
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(words))
        words[at:at] = words[at : at + rng.randint(1, 9)] * rng.randint(2, 8)
    return words


def test_random_texts_in_shared_grammars(monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(word_runs, "WORDS_AT_ONCE", 300)
    for _ in range(60):
        texts = [random_words(rng) for _ in range(rng.randint(1, 30))]
        runs, rest = word_runs._collapse(pa.array([rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\r "]).join(w) for w in texts]))
        for words, found, left in zip(texts, runs.to_pylist(), rest.to_pylist()):
            expected = plain_runs(words)
            assert [(r["start"], r["length"], r["period"]) for r in found] == expected
            assert left == plain_rest(words, expected)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(500))
    rows = [(None, "x"), (1, None), (2, ""), (3, " \n"), (4, " ".join([long] * 400)), (4, "no no no no no no"), (5, "  é é é é é é")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 AS runs", "2 AS collapsed")
    got = sorted(((r[0] or 0, [tuple(x) for x in r[1]], r[2]) for r in word_runs.collapse_runs(docs).collect()), key=str)
    assert got == sorted([
        (0, [], "x"), (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 200_000, 500)], long), (4, [(0, 6, 1)], "no"), (5, [(1, 6, 1)], "  é"),
    ], key=str)
    assert word_runs.collapse_runs(docs.where("false")).count() == 0
