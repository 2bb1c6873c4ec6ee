"""Telling poor texts by a table of thresholds, compiled into Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAK, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"

#: The most frequent function words of each language, in lower case.
STOP_WORDS = {
    "de": "der die und in den von zu das sich mit auf für ist im nicht ein eine",
    "en": "the of and to a in is that it for was on with as be by are this",
    "es": "de la que el en y los las se del un por con no una su para es",
    "fr": "de la le et les en des un du une que est pour par dans avec qui",
    "it": "di e il la che in un per non una sono con del si da come le",
    "nl": "de van het een en in is dat op te zijn met voor niet aan er om",
    "pl": "i w na z się nie do to że jest o jak po od za ale dla",
    "pt": "de a o que e do da em um para com não uma os no se na",
}


class Rule(NamedTuple):
    """Texts outside ``least`` to ``most`` of a measure fail the rule."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("short", "n_words", least=50),
    Rule("repetitive", "repeated_share", most=0.5),
    Rule("word_length", "mean_word_chars", least=2.5, most=12),
    Rule("symbols", "symbols_a_word", most=0.1),
    Rule("stop_words", "stop_word_share", least=0.02),
    Rule("line_copies", "line_copy_share", most=0.5),
)
#: What the rules can be about; each is NULL for a text without words.
MEASURES = {
    "n_words": "n_words",
    "repeated_share": "n_repeat_words / n_words",
    "mean_word_chars": "word_chars / n_words",
    "symbols_a_word": "n_symbols / n_words",
    "stop_word_share": "n_stop_words / n_words",
    "line_copy_share": "n_dup_lines / n_lines",
}


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in three words in a row that the text has twice or more.

    Windows are compared by a 64-bit hash. Sorting them brings equal ones together, so long texts take time
    in proportion to their length, give or take a logarithm.
    """
    window = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.withColumn("windows", F.slice(window, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    rows = rows.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))

    def again(window: Column, i: Column) -> Column:
        before, after = (F.coalesce(F.get("windows", j)["hash"] == window["hash"], F.lit(False)) for j in (i - 1, i + 1))
        return before | after

    places = F.sort_array(F.transform(F.filter("windows", again), lambda window: window["at"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered"))
    covered = F.aggregate(
        places, start, lambda done, at: F.struct(at.alias("last"), (done["covered"] + F.least(at - done["last"], F.lit(3))).alias("covered")), lambda done: done["covered"]
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")


def judge_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measure every text and hold it against the table of ``rules``.

    Returns a row for each row: ``doc_id``; the counts ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_stop_words`` (in any of the languages known), ``n_lines`` (that have a word), ``n_dup_lines`` (that are equal to an
    earlier one) and ``n_repeat_words``; ``failed``, the names of the rules that the text fails; ``kept``, true if
    there are none. Words stand between ASCII white space. A NULL text counts as empty; a text without
    words fails every rule that has a lower limit, and no other.
    """
    text_of = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_of.alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", BREAK), lambda w: w != ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    rows = _repeated_words(rows).select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(stop_words))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )

    def fails(rule: Rule) -> Column:
        value = F.expr(MEASURES[rule.measure]) if rule.measure == "n_words" else F.when(F.col("n_words") > 0, F.expr(MEASURES[rule.measure]))
        return F.coalesce(~value.between(rule.least, rule.most), F.lit(rule.least > float("-inf")))

    failed = F.array_compact(F.array(*(F.when(fails(rule), F.lit(rule.name)) for rule in rules)))
    return rows.withColumn("failed", failed).withColumn("kept", F.size("failed") == 0)
