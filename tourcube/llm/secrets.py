"""Finding secrets in texts, scanning each distinct text once for each version of a rule."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourcube.llm.scratch import Scratch

SPAN = "struct<start:int,kind_no:int,end:int,version:int>"


class Rule(NamedTuple):
    """What a kind of secret looks like. Group ``value`` of a match needs ``least`` characters."""

    kind: str
    version: int
    pattern: str
    value: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """Leftmost matches that don't overlap, as start, rule number and end in code points.

    The pattern cuts the text into gaps, which alternate with the matches, so lengths give positions.
    """
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    hits = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value)), F.length)
    matches = F.zip_with(F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit"))), values,
                         lambda m, v: F.struct(m["gap"].alias("gap"), m["hit"].alias("hit"), v.alias("value")))
    zero = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS array<{SPAN}>)").alias("found"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        span = F.struct(start.alias("start"), F.lit(number).alias("kind_no"), (start + match["hit"]).alias("end"), F.lit(rule.version).alias("version"))
        good = F.when(match["value"] >= rule.least, F.array(span)).otherwise(F.expr(f"CAST(array() AS array<{SPAN}>)"))
        return F.struct((start + match["hit"]).alias("at"), F.concat(state["found"], good).alias("found"))

    found = F.aggregate(matches, zero, step, lambda state: state["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.expr(f"CAST(array() AS array<{SPAN}>)"))


def read_ledger(versions: DataFrame, ledger: str) -> DataFrame:
    """What earlier scans found: ``blob, rules`` (scanned so far), ``spans``; empty before the first scan."""
    spark = versions.sparkSession
    schema = f"blob binary, rules array<string>, spans array<{SPAN}>"
    try:
        entries = spark.read.schema(schema).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    # Two scans at once may both have found a text missing; what they found counts once.
    return entries.groupBy("blob").agg(*(F.array_distinct(F.flatten(F.collect_set(c))).alias(c) for c in ("rules", "spans")))


def scan_secrets(versions: DataFrame, scratch: Scratch, ledger: str, path: str = "doc_id", text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Find the secrets in every version of every file.

    Texts are addressed by their SHA-256. The folder ``ledger`` records which rules, in which version,
    have scanned which text, and what they found. Only texts and rule versions that it lacks are scanned,
    each distinct text once; the scan is added to the ledger. Returns a row for each row of ``versions``:
    ``path, spans`` (start, rule number, end and rule version, in order). A NULL text counts as empty; repeated rows
    stay repeated. The place of a rule in ``rules`` is its number and must stay when rules are added.
    """
    blob = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    rows = versions.select(F.col(path).alias("path"), blob.alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = read_ledger(versions, ledger).select(F.col("blob").alias("known_blob"), F.col("rules").alias("known_rules"))
    distinct = rows.groupBy("blob").agg(F.first("text").alias("text"))
    fresh = distinct.join(known, F.col("blob") == F.col("known_blob"), "left")
    due = F.array_except(F.array(*(F.lit(r.key) for r in rules)), F.coalesce("known_rules", F.expr("CAST(array() AS array<string>)")))
    fresh = fresh.select("blob", "text", due.alias("rules")).where(F.size("rules") > 0)
    none = F.expr(f"CAST(array() AS array<{SPAN}>)")
    spans = F.concat(*(F.when(F.array_contains("rules", r.key), _spans(F.col("text"), r, i)).otherwise(none) for i, r in enumerate(rules)))
    fresh.select("blob", "rules", spans.alias("spans")).write.mode("append").parquet(ledger)
    current = F.array(*(F.lit(r.version) for r in rules))
    found = F.filter("spans", lambda s: s["version"] == F.get(current, s["kind_no"])).alias("spans")
    found = read_ledger(versions, ledger).where(F.size("spans") > 0).select(F.col("blob").alias("found_blob"), found)
    found = scratch.keep(found, "found")  # as a table of its own, Spark can split the paths of a frequent text
    paths = rows.select("path", "blob").join(found, F.col("blob") == F.col("found_blob"), "left")
    return paths.select("path", F.array_sort(F.coalesce("spans", none)).alias("spans"))


def spans_text(spans: Column, rules: Sequence[Rule] = RULES) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")


def count_kind(spans: Column, number: int) -> Column:
    """How many of the spans are of the rule with this number."""
    return F.size(F.filter(spans, lambda span: span["kind_no"] == number))
