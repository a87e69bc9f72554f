"""Near-duplicate vectors by randomised-rotation binary codes.

A vector's code is the signs of its coordinates after a random rotation. With
the stored correction factor, the product of one vector's code with another
vector is an unbiased estimate of their cosine, and its error has a known bound.
Only pairs that may reach the threshold within that bound are computed exactly,
in double precision, and only those are ever linked.

Pairs to estimate come from hash tables over further rotated signs: two vectors
share a bucket when a few of these agree, and there are as many tables as it
takes to miss at most one link in a thousand at the threshold itself, far fewer
above it. Equal vectors are one row with a weight. A bucket of many
vectors is cut into blocks that are compared two by two in separate tasks,
and what a task reports are link counts and groups, not pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.bk_trees import join_labels
from pointcluster.llm.components import connected_components
from pointcluster.llm.frames import stored
from pointcluster.sources.tables import load_table

#: Vectors that share a bucket by chance, on average.
BUCKET_ROWS = 256
#: Buckets beyond this are cut into blocks of about this many vectors.
BLOCK_ROWS = 4096
#: Standard errors that a true link's estimate may be off.
ERRORS = 4.0
MISSED = 0.001


def rotation(dims: int, seed: int) -> np.ndarray:
    """A random rotation of ``dims`` dimensions."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def directions(dims: int, count: int, seed: int = 1) -> np.ndarray:
    """``count`` directions as columns, taken from as many random rotations as needed."""
    return np.hstack([rotation(dims, seed + i) for i in range(-(-count // dims))])[:, :count]


def tables_for(rows: int, threshold: float) -> tuple[int, int]:
    """Bits per bucket and number of tables that find a link at ``threshold`` but for a share ``MISSED``."""
    bits = min(60, max(1, math.ceil(math.log2(max(rows, 2) / BUCKET_ROWS))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def buckets(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Each row's bucket in every table."""
    signs = unit @ directions(unit.shape[1], bits * tables) > 0
    return signs.reshape(len(unit), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def near_pairs(unit: np.ndarray, others: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs with a cosine of at least ``threshold``: estimated first, then computed where in doubt."""
    dims = unit.shape[1]
    rotated = (others @ rotation(dims, 0)).astype(np.float32)
    codes = np.where(rotated > 0, 1, -1).astype(np.float32) / np.float32(dims ** 0.5)
    factor = np.maximum((codes * rotated).sum(1), 1e-6)
    error = np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / max(dims - 1, 1) ** 0.5
    estimates = (unit @ rotation(dims, 0)).astype(np.float32) @ codes.T / factor
    doubtful = estimates >= threshold - ERRORS * error - 1e-5
    rows, columns = np.flatnonzero(doubtful.any(1)), np.flatnonzero(doubtful.any(0))
    linked = (unit[rows] @ others[columns].T >= threshold) & doubtful[np.ix_(rows, columns)]
    a, b = np.nonzero(linked)
    return rows[a], columns[b]


def _compare(bits: int, tables: int, threshold: float):
    """For one cell of a bucket: each vector's links that no earlier table shows, and the first of its group."""

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("node", ignore_index=True)
        vectors = np.stack(cell["vector"].to_numpy()).astype(np.float64)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        table, side = int(cell["table"].iloc[0]), cell["block"].to_numpy()
        node, weight = cell["node"].to_numpy(), cell["n"].to_numpy()
        keys = buckets(unit, bits, tables)[:, :table]
        left = np.flatnonzero(side == cell["one"].iloc[0])
        right = np.flatnonzero(side == cell["two"].iloc[0])
        links, labels = np.zeros(len(cell), np.int64), np.arange(len(cell))
        for start in range(0, len(left), 512):
            part = left[start:start + 512]
            a, b = near_pairs(unit[part], unit[right], threshold)
            a, b = part[a], right[b]
            a, b = (a[a != b], b[a != b]) if left is right or side[left[0]] == side[right[0]] else (a, b)
            for earlier in range(table):
                new = keys[a, earlier] != keys[b, earlier]
                a, b = a[new], b[new]
            np.add.at(links, a, weight[b])
            if side[left[0]] != side[right[0]]:
                np.add.at(links, b, weight[a])
            pairs = np.unique(labels[a] * len(cell) + labels[b])
            labels = join_labels(labels, pairs // len(cell), pairs % len(cell))
        found = (links > 0) | (labels != np.arange(len(cell)))
        return pd.DataFrame({"node": node[found], "links": links[found], "first": node[labels[found]]})

    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``n_links`` and ``component_id`` for every row.

    ``n_links`` counts the other rows with a cosine of at least ``threshold``;
    ``component_id`` is the smallest id reachable over links. Vectors that are
    null, empty or zero, or that hold a null, NaN or infinite value, link with
    nothing; nor do vectors of different lengths. Rows that share an id count
    as one vector. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    classes = stored(usable.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("n")), "vectors")
    bits, tables = tables_for(classes.count(), threshold)

    @F.pandas_udf("array<long>")
    def hashed(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), object)
        sizes = vectors.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            block = np.stack(vectors.iloc[at].to_numpy())
            unit = block / np.linalg.norm(block, axis=1, keepdims=True)
            for i, row in zip(at, buckets(unit, bits, tables)):
                out[i] = row
        return pd.Series(out)

    dealt = stored(classes.withColumn("buckets", hashed("vector")), "vector-buckets").select(
        "node", "n", "vector", F.size("vector").alias("dims"), F.posexplode("buckets").alias("table", "bucket"))
    key = ["dims", "table", "bucket"]
    crowds = dealt.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), F.count("*").alias("rows")) \
        .filter("rows > 1").drop("rows")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = dealt.join(crowds, key).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *key, "node", "n", "vector", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    found = stored(cells.groupBy(*key, "one", "two").applyInPandas(
        _compare(bits, tables, threshold), "node long, links long, first long"), "vector-links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("first").alias("b")))
    of_class = classes.join(counts, "node", "left").join(components, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    linked = usable.join(of_class, "vector").select("id", "n_links", "component_id")
    alone = rows.filter(~F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull(), F.lit(False)))
    return linked.unionByName(alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))) \
        .withColumnRenamed("id", id_col)


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding's near copies: how many, the first of its group, and whether it is that first one."""
    linked = link_vectors(load_table(spark, base_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
