"""Token sequences in training order, written as shards that are read front to back.

Documents become token ids, each followed by an end-of-text id, and are packed
into sequences of equal length. A keyed Feistel permutation gives every sequence
its slot in the whole corpus; where it leaves the range of slots it is applied
again until it returns (cycle-walking), so every slot is used once and no table
of the order is ever stored. The slots of one shard go to one task, which
writes them in order. Every sequence takes the same number of bytes, so a reader
can go on from any slot after a stop.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.llm.frames import parts_of, stored
from pointcluster.session import work_dir
from pointcluster.sources.tables import load_table

#: The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Long texts are encoded in pieces of about this many characters, cut before a single space.
PIECE = 1 << 20
CUT = regex.compile(r"(?<=\S) (?=\S)")
#: Sequences lie in storage three times while they are put in order, so the first copy is packed tightly.
SMALL = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9"}
#: What ends a sequence in a shard: one more id, zero.
SEPARATOR = "\0\0"


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def encode(text: str, encoding: tiktoken.Encoding) -> Iterator[np.ndarray]:
    """The ids of ``text``, piece by piece."""
    at = 0
    while len(text) - at > PIECE and (gap := CUT.search(text, at + PIECE)):
        yield np.array(encoding.encode_ordinary(text[at:gap.start()]), "<u2")
        at = gap.start()
    yield np.array(encoding.encode_ordinary(text[at:]), "<u2")


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a permutation of ``range(size)`` puts each of ``numbers``."""
    half = np.uint64(max(1, -(-max(size - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1 << 63, size=6, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def pack(docs: DataFrame, ranks: bytes, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``part, number, doc_ids, tokens``: sequences of ``length`` ids, numbered within the part of the input they come from.

    The last sequence of a part is filled up with end-of-text ids. Documents
    that are null or empty add nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def run(batches):
        encoding, part = _encoding(shared.value), TaskContext.get().partitionId()
        end, number = encoding.n_vocab, 0
        waiting, ids, size = [], [], 0

        def full(waiting, ids, size, number):
            """Whole sequences of what waits; the rest, with the documents in it, is handed back."""
            flat, count = np.concatenate(waiting), size // length
            owners = np.repeat(np.arange(len(ids)), [len(w) for w in waiting])
            cuts = np.arange(0, count * length, length)
            first, last = owners[cuts], owners[cuts + length - 1]
            # A document's pieces stand in a row under one id.
            found = [list(dict.fromkeys(ids[a:b + 1])) for a, b in zip(first.tolist(), last.tolist())]
            batch = pa.record_batch({
                "part": pa.array([part] * count, pa.int32()), "number": pa.array(range(number, number + count), pa.int64()),
                "doc_ids": pa.array(found, pa.list_(pa.int64())),
                "tokens": pa.array([flat[c:c + length].tobytes() for c in cuts], pa.binary())})
            rest = flat[count * length:]
            return batch, [rest] if len(rest) else [], [ids[-1]] if len(rest) else []

        for batch in batches:
            for some in parts_of(batch, 1, 4 << 20):
                for doc, text in zip(some.column(0).to_pylist(), some.column(1).to_pylist()):
                    if not text:
                        continue
                    for piece in [*encode(text, encoding), np.array([end], "<u2")]:
                        waiting.append(piece)
                        ids.append(doc)
                        size += len(piece)
                if size >= length:
                    done, waiting, ids = full(*_rejoined(waiting, ids), size, number)
                    number += len(done)
                    size %= length
                    yield done
        if size:
            waiting.append(np.full(length - size, end, "<u2"))
            ids.append(ids[-1])
            yield full(waiting, ids, length, number)[0]

    return rows.mapInArrow(run, "part int, number long, doc_ids array<long>, tokens binary")


def _rejoined(waiting: list[np.ndarray], ids: list) -> tuple[list[np.ndarray], list]:
    kept = [(w, i) for w, i in zip(waiting, ids) if len(w)]
    return [w for w, _ in kept], [i for _, i in kept]


def write_training_shards(docs: DataFrame, folder: str, ranks: bytes, length: int = 2048, shard_rows: int = 8192,
                          key: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write ``docs`` as shards under ``folder`` and return where every sequence went.

    A shard is one file of little-endian unsigned 16-bit ids: ``shard_rows``
    sequences of ``length`` ids, each followed by a zero. Returns ``slot``,
    ``shard``, ``place`` (the sequence's position in its shard) and ``doc_ids``
    (the documents it holds text of). Null and empty texts are in no sequence;
    repeated rows are packed as often as they come; other columns are ignored.
    """
    spark = docs.sparkSession
    packed = stored(pack(docs, ranks, length, id_col, text_col), "sequences", **SMALL)
    parts = packed.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    total = packed.count()
    shards = max(1, -(-total // shard_rows))

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, key))

    # One row per task that packed, so this side stays small whatever the corpus.
    placed = packed.join(F.broadcast(parts), "part").withColumn("slot", slot(F.col("before") + F.col("number"))) \
        .withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("int"))

    @F.pandas_udf("binary")
    def packed_small(tokens: pd.Series) -> pd.Series:
        return tokens.map(zstandard.ZstdCompressor(level=9).compress)

    @F.pandas_udf("binary")
    def unpacked(tokens: pd.Series) -> pd.Series:
        return tokens.map(zstandard.ZstdDecompressor().decompress)

    ordered = placed.select("shard", "slot", packed_small("tokens").alias("tokens")) \
        .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot")
    # Text is written byte by byte as it stands, so the ids reach the file unchanged.
    ordered.select("shard", unpacked("tokens").cast("string").alias("value")) \
        .write.partitionBy("shard").option("lineSep", SEPARATOR).text(folder)
    return spark.createDataFrame([], "slot long, shard int, place int, doc_ids array<long>") if not total else placed.select(
        "slot", "shard", (F.col("slot") % shard_rows).cast("int").alias("place"), "doc_ids")


def read_shard(file: str, length: int, place: int = 0) -> np.ndarray:
    """The sequences of a shard file from ``place`` on, as rows that are read when they are used."""
    stride = length + 1
    return np.memmap(file, "<u2", "r", offset=2 * stride * place).reshape(-1, stride)[:, :length]


def read_ranks(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """The content of a rank file; ``folder`` defaults to the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as training shards under the work folder; returns where every sequence is and whose text it holds."""
    docs = load_table(spark, base_dir, "documents")
    return write_training_shards(docs, work_dir(spark, "training-shards"), read_ranks())
