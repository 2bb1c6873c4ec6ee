"""Quality measures against plain counts, and what the rules say of made-up texts."""

import random
import re

from tourcube.llm.quality_rules import Rule, judge_texts

SENTENCE = "The harbour{0} of town{0} is quiet{0} and its boats{0} lie in a row{0}. "


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated)


def test_counts_of_random_texts(spark):
    rng = random.Random(1)
    pieces = ["a", "b", "c", "É", "#x|", " ", " ", " ", "\n", "\n", "\t", "\x0b", " ", "\U0001f600"]
    texts = [None, "", " \n ", "a b c", "a b c a b c", *("".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "'x' AS words", "0 AS n_words")
    counts = judge_texts(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in counts} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    prose = "".join(SENTENCE.format(i) for i in range(6)) + "\n"
    texts = {
        1: prose, 2: "Too short.", 3: None, 4: prose[:140] * 9, 5: re.sub(r"(\w) ", r"\1### ", prose), 6: " ".join(f"blorb{i} | zint{i}" for i in range(60)),
        7: prose + "Home\n" * 20, 8: " ".join(f"der Hafen {i} und die Boote {i} sind ruhig {i * i}" for i in range(9)),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    failed = {r["doc_id"]: r["failed"] for r in judge_texts(docs).collect()}
    assert failed[1] == failed[8] == []
    assert failed[2] == ["short", "stop_words"] and failed[3] == ["short", "word_length", "stop_words"]
    assert "repetitive" in failed[4] and "symbols" in failed[5] and failed[6] == ["symbols", "stop_words"] and failed[7] == ["line_copies"]
    own = judge_texts(docs, rules=[Rule("long", "n_words", most=10)])
    assert {r["doc_id"] for r in own.where("kept").collect()} == {2, 3}
    assert judge_texts(docs.where("false")).count() == 0
