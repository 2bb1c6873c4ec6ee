"""Flat files of token ids, and the documents in them found again by their end marks.

A token file holds 16-bit ids, little endian, and nothing else: after each document stands the
separator id. Files may be gzipped.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEPARATOR = 50256
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FILE_IDS, BLOCK_IDS = 1 << 23, 1 << 18


@lru_cache(maxsize=2)
def load_ranks(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary from its rank file."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def write_token_files(docs: DataFrame, path: str, ranks: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text below ``path/kind=tokens``, in files of about 16 MB, each in a folder ``file=<name>``.

    Under the same name, ``path/kind=names`` has a file with its documents' ids, one a line as JSON. A NULL
    text is a document without tokens.
    """

    def files(file: str, names: list[str], parts: list[bytes], mark: bytes) -> pa.RecordBatch:
        values = pa.array(["\n".join(names).encode(), mark.join(parts)], pa.binary())
        return pa.record_batch({"value": values, "kind": ["names", "tokens"], "file": [file, file]})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, mark = load_ranks(ranks).encode_to_numpy, SEPARATOR.to_bytes(2, "little")
        task, number, names, parts, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            for name, text in zip(batch["name"], batch["text"]):
                names.append(json.dumps(name.as_py()))
                parts.append(encode(text.as_py() or "").astype("<u2").tobytes())
                size += len(parts[-1]) // 2 + 1
                if size >= FILE_IDS:
                    yield files(f"{task}-{number}", names, parts, mark)
                    number, names, parts, size = number + 1, [], [], 0
        if parts:
            yield files(f"{task}-{number}", names, parts, mark)

    rows = docs.select(F.col(doc_id).cast("string").alias("name"), F.col(text).alias("text")).mapInArrow(work, "value binary, kind string, file string")
    # Each record becomes a file. The text writer ends it with the separator, as each document inside it.
    writer = rows.select(F.col("value").cast("string"), "kind", "file").write.partitionBy("kind", "file")
    end = SEPARATOR.to_bytes(2, "little").decode("iso-8859-1")
    writer.options(lineSep=end, encoding="iso-8859-1", compression="gzip").text(path)


def find_documents(files: DataFrame, separator: int = SEPARATOR) -> DataFrame:
    """Find the documents in token files given as rows ``file, content``.

    Every block of a file is searched for separators at once. A document that began in an earlier block
    starts after the last separator before this block, which a prefix scan over the file's blocks hands on.
    Returns ``file, position`` (of the document in its file, from 0), ``start`` and ``n_tokens``. What stands
    after the last separator is a document too.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                ids = np.frombuffer(content.as_buffer() or b"", "<u2")
                for start in range(0, len(ids), BLOCK_IDS):
                    ends = np.flatnonzero(ids[start : start + BLOCK_IDS] == separator) + start
                    if start + BLOCK_IDS >= len(ids) and ids[-1] != separator:
                        ends = np.append(ends, len(ids))
                    yield pa.record_batch({"file": [file.as_py()], "block": [start // BLOCK_IDS], "ends": pa.array([ends], pa.list_(pa.int64()))})

    blocks = files.select("file", "content").mapInArrow(search, "file string, block long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file", "ends", F.coalesce(F.last(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1), True).over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
    )
    starts = F.transform(F.concat(F.array("before"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))), lambda end: end + 1)
    spans = blocks.select("file", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("at", "span"))
    spans = spans.where("span.end IS NOT NULL")
    return spans.selectExpr("file", "documents + at AS position", "span.start AS start", "span.end - span.start AS n_tokens")


def count_tokens(docs: DataFrame, path: str, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all texts to token files at ``path`` and count each document's tokens from the files alone.

    Returns a row for each row: ``doc_id, n_tokens, file, position, start``, where ``file`` is the name of the
    file. Empty and NULL texts have no tokens. Repeated rows are separate documents. Fails if a token file
    has not as many documents as it has names.
    """
    write_token_files(docs, path, ranks, doc_id, text)
    files = docs.sparkSession.read.text(path, wholetext=True)
    if "kind" not in files.columns:  # no documents, no files
        files = files.withColumns({"kind": F.lit(""), "file": F.lit("")})
    files = files.select("file", F.col("value").cast("binary").alias("content"), "kind")
    # A file of names ends with the separator's two bytes like any other.
    names = F.split(F.expr("substring(content, 1, length(content) - 2)").cast("string"), "\n")
    names = files.where("kind = 'names'").select("file", F.posexplode(names).alias("position", "name"))
    found = find_documents(files.where("kind = 'tokens'")).join(names, ["file", "position"], "full")
    kind = docs.schema[doc_id].dataType.simpleString()
    name = F.get_json_object(F.concat(F.lit('{"id":'), "name", F.lit("}")), "$.id")
    unpaired = F.raise_error(F.concat(F.lit("names and documents differ in token file "), "file"))
    paired = F.when(F.col("name").isNull() | F.col("n_tokens").isNull(), unpaired.cast("long")).otherwise(F.col("n_tokens"))
    found = found.select(name.alias("id"), paired.alias("n_tokens"), "file", "position", "start")
    return found.select(F.expr(f"try_cast(id AS {kind})").alias("doc_id"), "n_tokens", "file", "position", "start")
