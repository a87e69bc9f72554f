"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Two fingerprints within four bits of each other agree in at least two of six
blocks of bits. Every distinct fingerprint therefore goes to the shards of its
fifteen pairs of blocks, each shard gets a BK-tree, and a fingerprint searches
only the trees of its own shards. All links are found, and no tree grows with
the whole corpus. A shard reports one link per fingerprint, to the first
of its group, never all pairs of a group.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.bk_trees import Forest
from pointcluster.llm.components import connected_components
from pointcluster.llm.frames import stored
from pointcluster.sources.tables import load_table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Shingles hashed at once.
SHINGLES = 1 << 18
#: Rows of shards that are searched together.
SHARD_ROWS = 200_000


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """A bit is 1 if it is set in over half the XXH64 hashes of the word shingles, repeats included."""
    found = WORD.findall((text or "").encode("utf-8", "replace").lower())
    if not found:
        return 0
    if len(found) < words:
        return xxhash.xxh64_intdigest(b" ".join(found), seed)
    shingles = len(found) - words + 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, shingles, SHINGLES):
        part = found[start:start + SHINGLES + words - 1]
        hashes = np.array([digest(b" ".join(s), seed) for s in zip(*[part[i:] for i in range(words)])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles, bitorder="little").tobytes(), "little")


def _shard_links(radius: int):
    """For rows sorted by shard: (a, b) whenever ``a``'s group in a shard has an earlier member ``b``."""

    def links(shards: np.ndarray, codes: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        shared = np.r_[False, shards[1:] == shards[:-1]]
        shared |= np.r_[shared[1:], False]
        shards, codes, nodes = shards[shared], codes[shared], nodes[shared]
        if not len(shards):
            return pa.record_batch({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        first = Forest(shards, codes.view(np.uint64), radius).components()
        linked = first != np.arange(len(first))
        return pa.record_batch({"a": nodes[linked], "b": nodes[first[linked]]})

    def run(batches):
        held: list[list[np.ndarray]] = []
        for batch in batches:
            held.append([batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "code", "node")])
            if sum(len(h[0]) for h in held) < SHARD_ROWS:
                continue
            rows = [np.concatenate(c) for c in zip(*held)]
            # The last shard may go on in the next batch.
            whole = int(np.searchsorted(rows[0], rows[0][-1]))
            if whole:
                yield links(*[r[:whole] for r in rows])
            held = [[r[whole:] for r in rows]]
        if held:
            yield links(*[np.concatenate(c) for c in zip(*held)])

    return run


def link_codes(codes: DataFrame, radius: int = 4) -> DataFrame:
    """``(node, component)`` for the nodes of ``(code, node)`` that lie within ``radius`` bits of another.

    Codes are distinct 64-bit numbers. Any radius from 0 up works: codes are
    cut into ``radius + 2`` blocks, of which two must agree.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [F.shiftrightunsigned("code", a).bitwiseAND(F.lit((1 << (b - a)) - 1))
             for a, b in zip(edges, edges[1:])]
    shards = F.array(*[F.lit(i << 44).bitwiseOR(F.shiftleft(block[x], 22)).bitwiseOR(block[y])
                       for i, (x, y) in enumerate(combinations(range(blocks), 2))])
    dealt = codes.select(F.explode(shards).alias("shard"), "code", "node").repartition("shard") \
        .sortWithinPartitions("shard", "node")
    return connected_components(dealt.mapInArrow(_shard_links(radius), "a long, b long"))


def simhash_groups(docs: DataFrame, words: int = 4, radius: int = 4, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col``, ``code`` (the fingerprint as a long) and ``component_id`` for every row.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. Texts without
    words, null ones included, have fingerprint zero and are linked like any
    other. Rows that share an id count as one document; a row without an id
    joins the group of its fingerprint. Other columns are ignored.
    """

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    coded = stored(docs.select(F.col(id_col).cast("long").alias("id"), code(text_col).alias("code")), "fingerprints")
    classes = stored(coded.groupBy("code").agg(F.min("id").alias("node")), "fingerprint-classes")
    components = link_codes(classes.filter("node IS NOT NULL"), radius)
    groups = classes.join(components, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return coded.join(groups, "code", "left").select(F.col("id").alias(id_col), "code", "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    groups = simhash_groups(load_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents less those that are near copies of one with a smaller id."""
    later = simhash_groups(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
