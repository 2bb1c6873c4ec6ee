"""Token ids stored document by document, compressed with a shared dictionary.

A store is a folder with two tables. ``dictionary`` holds the zstandard dictionary. Each row of ``blocks``
holds documents that follow each other in id order: ``frames``, one compressed frame a document, and
the index to reach one of them: ``doc_ids``, ``offsets`` and ``n_tokens``. ``dictionary_hash`` names the
dictionary needed, ``width`` the bytes of an id, and ``range_no`` and ``start`` the block's place.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tourcube.llm.sampling import hashed_sample

BLOCK_BYTES, SLICE_BYTES = 1 << 20, 1 << 24
MARK, RUN_WORDS = "\x0b", 256
SAMPLE_DOCS, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 1000, 10_000, 1 << 16
BLOCKS = "range_no int, start long, doc_ids array<{id}>, n_tokens array<int>, offsets array<int>, frames binary, width int, dictionary_hash string"


class WordEncoder:
    """The ids of whole texts by a byte-level BPE tokenizer, encoding each distinct word of a batch once.

    Such a tokenizer never joins a space to the letters before it, so a text's ids are those of its
    words, each with the space before it. This fails only between two white-space characters: texts that
    have some are encoded as a whole. Words are encoded in runs, each word ended by a vertical tab, whose
    id then tells where the word's ids end; so texts that hold this character are encoded whole as well.
    So are texts that spell out a special token, which the tokenizer reads as that token.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids[0]
        sign = self.tokenizer.id_to_token(self.mark)
        if sum(sign in token for token in vocabulary) != 1:
            raise ValueError(f"{path!r} joins the vertical tab to other characters")
        special = (re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self.as_a_whole = "|".join([r"[\s\v\x{85}\p{Z}]{2}", r"\v", *special])

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _by_words(self, texts: pa.Array) -> list[np.ndarray]:
        lists = pc.split_pattern(texts, " ")
        firsts = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        distinct, codes = words.dictionary, words.indices.to_numpy().copy()
        codes[firsts] = len(distinct) + np.arange(len(texts))  # the first word has no space before it
        runs = pa.ListArray.from_arrays(pa.array([*range(0, len(distinct), RUN_WORDS), len(distinct)], pa.int32()), distinct)
        runs = [f" {run}{MARK}" for run in pc.binary_join(runs, f"{MARK} ").to_pylist()]
        ids = np.concatenate(self._whole(runs + [f"{word}{MARK}" for word in pc.list_element(lists, 0).to_pylist()]))
        marks = np.flatnonzero(ids == self.mark)
        starts = np.append(0, marks[:-1] + 1)
        sizes = (marks - starts)[codes]
        ends = np.cumsum(sizes)
        return np.split(ids[np.repeat(starts[codes] - ends + sizes, sizes) + np.arange(ends[-1])], (ends - sizes)[firsts[1:]])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.as_a_whole).to_numpy(zero_copy_only=False)
        out = np.empty(len(texts), object)
        for places, encode in ((np.flatnonzero(~whole), self._by_words), (np.flatnonzero(whole), lambda t: self._whole(t.to_pylist()))):
            for place, ids in zip(places, encode(texts.take(pa.array(places))) if len(places) else ()):
                out[place] = ids
        return list(out)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Parts of about ``most`` bytes, each with its first row."""
    part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // most
    for start, end in zip(cuts := np.flatnonzero(np.diff(part, prepend=-1)), [*cuts[1:], len(texts)]):
        yield int(start), texts.slice(start, end - start)


def train_dictionary(docs: DataFrame, tokenizer: str, end: int, text: str = "text") -> bytes:
    """A dictionary for the ids of about 1,000 documents, chosen by hash, and 10,000 characters of each.

    Too few texts give an empty dictionary. It only makes files smaller and never changes what they hold.
    """
    sample = docs.where(F.length(text) > 0).select(F.left(F.col(text), F.lit(SAMPLE_CHARACTERS)).alias("text"))
    texts = [r[0] for r in hashed_sample(sample, "text", SAMPLE_DOCS).collect()]
    encoder = load_encoder(tokenizer)
    ids = [np.append(i, end).astype(f"<u{encoder.width}").tobytes() for i in encoder.encode(pa.array(texts, pa.string()))] if texts else []
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, ids)) // 10), ids).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_store(docs: DataFrame, path: str, tokenizer: str, end: int = 2, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, add the id ``end``, and store the ids in ascending id order.

    A NULL text counts as empty. Rows of one id stay separate, in the order of their texts' hashes.
    """
    spark = docs.sparkSession
    raw = train_dictionary(docs, tokenizer, end, text)
    name = hashlib.sha256(raw).hexdigest()
    spark.createDataFrame([(name, bytearray(raw))], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    kind = docs.schema[doc_id].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = load_encoder(tokenizer), zstandard.ZstdCompressor(dict_data=_dictionary(raw))
        number, start, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            nonlocal start, held, size
            ids, counts, frames = zip(*held)
            offsets = np.cumsum([0, *map(len, frames)])[:-1]
            columns = [[number], [start], [list(ids)], [list(counts)], [offsets], [b"".join(frames)], [encoder.width], [name]]
            start, held, size = start + sum(counts), [], 0
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        for batch in batches:
            schema = pa.schema([
                ("range_no", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(batch["id"].type)), ("n_tokens", pa.list_(pa.int32())),
                ("offsets", pa.list_(pa.int32())), ("frames", pa.binary()), ("width", pa.int32()), ("dictionary_hash", pa.string()),
            ])
            for first, texts in slices(batch["text"]):
                for row, ids in enumerate(encoder.encode(texts), first):
                    frame = compressor.compress(np.append(ids, end).astype(f"<u{encoder.width}").tobytes())
                    held.append((batch["id"][row].as_py(), len(ids) + 1, frame))
                    size += len(frame)
                    if size >= BLOCK_BYTES:
                        yield block()
        if held:
            yield block()

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    rows.mapInArrow(work, BLOCKS.format(id=kind)).write.option("compression", "none").parquet(f"{path}/blocks")


def read_store(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None, fields: str = "start, n_tokens, ids") -> DataFrame:
    """Read documents back: ``doc_id`` and the ``fields`` asked for.

    These are ``start`` (how many ids all documents before it have), ``n_tokens``, ``ids`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers). With ``doc_ids`` only those are decompressed.
    """
    dictionaries = {r[0]: bytes(r[1]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = blocks.groupBy("range_no").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)  # one row a range
    places = sizes.select("range_no", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*(F.lit(i).cast(kind) for i in wanted))) if wanted else F.lit(False))
    with_ids = "ids" in fields.replace("ids_crc32", "").split(", ")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {k: zstandard.ZstdDecompressor(dict_data=_dictionary(d)) for k, d in dictionaries.items()}
        for batch in batches:
            for row in batch.to_pylist():
                reader, start, out = readers[row["dictionary_hash"]], row["before"] + row["start"], []
                ends = [*row["offsets"][1:], len(row["frames"])]
                for doc, n, first, last in zip(row["doc_ids"], row["n_tokens"], row["offsets"], ends):
                    if wanted is None or doc in wanted:
                        ids = np.frombuffer(reader.decompress(row["frames"][first:last]), f"<u{row['width']}").astype("<u4")
                        out.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), ids if with_ids else None))
                    start += n
                if out:
                    types = (batch["doc_ids"].type.value_type, pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    rows = blocks.join(F.broadcast(places), "range_no")
    rows = rows.mapInArrow(work, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long, ids array<long>")
    return rows.select("doc_id", *fields.split(", "))
