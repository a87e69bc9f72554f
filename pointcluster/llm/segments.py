"""Integer vectors in blocks, with the mean and deviation of their segments at several resolutions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.cells import search_cells
from pointcluster.llm.frames import stored

#: Vectors that a task compares its queries with.
BLOCK_ROWS = 1 << 16
#: Components of a segment, from coarse to fine.
WIDTHS = (16, 4, 2)
#: Pairs of query and vector that are bounded at once.
PAIRS = 1 << 21
#: Whole numbers below this multiply and add up exactly as doubles in vectors of up to 8192 components.
EXACT = 1 << 20


def fixed_point(vectors: DataFrame, id_col: str, vector_col: str, *others: str, scale: int = 256) -> DataFrame:
    """``(id, vector, *others)`` with every component ``x`` as ``floor(scale * x)``, stored.

    Rows without an id, and vectors that are null or hold a null, NaN or infinite value, are left out. Of
    rows that share an id, one stays.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *others)
    usable = rows.filter(F.col("id").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    one = whole.groupBy("id").agg(F.min(F.struct("vector", *others)).alias("row")).select("id", "row.*")
    return stored(one, "whole-vectors")


def search_blocks(rows: DataFrame, queries: DataFrame, search: Callable[..., Iterator[tuple[np.ndarray, ...]]], schema: str) -> DataFrame:
    """What ``search(block, queries, vectors)`` yields for every block of ``rows`` and all ``queries``.

    ``block`` is a :class:`Block`, ``queries`` an Arrow table and ``vectors`` their integer vectors as a
    matrix; only vectors of one length meet. Rows are dealt evenly by their id, so no task holds more than
    its share, and each block of rows crosses the network once.
    """
    tasks = max(queries.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // BLOCK_ROWS))
    names = [part.split()[0] for part in schema.split(",")]

    def index(table: pa.Table) -> dict[int, Block]:
        return {width: Block(part, matrix) for width, part, matrix in by_length(table)}

    def run(blocks: dict[int, Any], table: pa.Table) -> Iterator[pa.RecordBatch]:
        for width, part, matrix in by_length(table):
            block = blocks.get(width)
            step = max(1, PAIRS // len(block.ids)) if block else len(part)
            for start in range(0, len(part) if block else 0, step):
                found = list(search(block, part.slice(start, step), matrix[start:start + step]))
                yield pa.record_batch([pa.array(np.concatenate(column)) for column in zip(*found)], names)

    return search_cells(rows.withColumn("cell", F.pmod(F.xxhash64("id"), F.lit(tasks))),
                        queries.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long")))),
                        index, run, schema, tasks)


def by_length(table: pa.Table) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """The rows of ``table`` by the length of their ``vector``, with the vectors as a matrix."""
    column = table.column("vector").combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    starts = column.offsets.to_numpy()
    values, sizes = column.values.to_numpy(), np.diff(starts)
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        yield size, table.take(at), values[starts[at][:, None] + np.arange(size)]


def summaries(vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of every segment of ``width`` components, times the root of the width.

    So products and squared distances of summaries are on the scale of those of the vectors. A last short
    segment is filled up with zeros.
    """
    filled = np.pad(vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % width)))
    segments = filled.reshape(len(vectors), filled.shape[1] // width, width)
    return segments.mean(2) * width ** 0.5, segments.std(2) * width ** 0.5


class Block:
    """Vectors of one length with their summaries, from coarse to fine."""

    def __init__(self, table: pa.Table, vectors: np.ndarray):
        self.ids = table.column("id").to_numpy()
        self.table = table
        self.vectors = vectors
        self.small = not vectors.size or np.abs(vectors).max() < EXACT
        if self.small:
            self.vectors = vectors.astype(np.float64)
        self.squares = np.square(vectors.astype(np.float64)).sum(1)
        self.levels = [(width, *summaries(vectors, width)) for width in WIDTHS]

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products of ``query`` with the vectors at ``rows``; they must fit into 64 bits."""
        if self.small and (not query.size or np.abs(query).max() < EXACT):
            return (self.vectors[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ query


def first_by_score(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties by smaller id, in that order."""
    if len(scores) > 4 * count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        at = np.flatnonzero(scores >= least)
        return at[np.lexsort((ids[at], -scores[at]))[:count]]
    return np.lexsort((ids, -scores))[:count]
