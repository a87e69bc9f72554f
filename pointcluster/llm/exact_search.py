"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

A segment's mean and deviation give a lower bound on the distance of two vectors:
per segment of w components, w times the squared differences of the means and of
the deviations. With the vectors' lengths, a least distance is a greatest possible
score. Bounds are taken from coarse to fine segments; a vector whose bound falls
below the k-th best score known so far is dropped, and the survivors are scored
exactly. Results are those of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.llm.segments import Block, first_by_score, fixed_point, search_blocks, summaries
from pointcluster.sources.tables import load_table


def score_bounds(squares: np.ndarray, block: Block, level: int, means: np.ndarray, deviations: np.ndarray) -> np.ndarray:
    """The greatest score each query can have with each row, from the least distance their summaries permit."""
    _, row_means, row_deviations = block.levels[level]
    sizes = squares[:, None] + block.squares
    mine, theirs = np.hstack([means, deviations]), np.hstack([row_means, row_deviations])
    apart = np.square(mine).sum(1)[:, None] + np.square(theirs).sum(1) - 2 * mine @ theirs.T
    # Scores are whole numbers, so half of one covers what rounding takes, and a little more on very long vectors.
    return (sizes - np.maximum(apart, 0)) / 2 + 0.5 + 1e-12 * sizes


def _search(k: int):
    """The ``k`` rows of a block with the highest scores, for each query."""

    def run(block: Block, queries: pa.Table, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        own = queries.column("id").to_numpy()
        squares = np.square(vectors.astype(np.float64)).sum(1)
        alive = own[:, None] != block.ids
        least = np.full(len(own), -np.inf)
        for level, (width, _, _) in enumerate(block.levels):
            bounds = np.where(alive, score_bounds(squares, block, level, *summaries(vectors, width)), -np.inf)
            for i in range(len(own)):
                # The most promising rows, scored exactly, say how good a row must be.
                probes = np.argpartition(bounds[i], -k)[-k:] if len(block.ids) > k else np.arange(len(block.ids))
                probes = probes[alive[i, probes]]
                if len(probes) == k:
                    least[i] = max(least[i], block.scores(vectors[i], probes).min())
            alive &= bounds >= least[:, None]
        for i in range(len(own)):
            rows = np.flatnonzero(alive[i])
            scores = block.scores(vectors[i], rows)
            best = first_by_score(scores, block.ids[rows], k)
            yield np.full(len(best), own[i]), block.ids[rows[best]], scores[best]

    return run


def nearest_by_score(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query, its ``k`` rows of highest inner product.

    Both tables hold ``(id, vector)`` with integer vectors, as ``fixed_point`` makes them. A query is no
    result of its own; ties go to the smaller id. Vectors of different lengths are not compared, a query
    with fewer than ``k`` partners gets all, and one without any has no row.
    """
    found = search_blocks(rows, queries, _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best matches among all embeddings for each one whose id is a multiple of ``every``.

    Components count in whole 256ths, so that scores are exact and ties are real. Embeddings that are null
    or hold a null, NaN or infinite value neither ask nor answer.
    """
    vectors = fixed_point(load_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return nearest_by_score(vectors, vectors.filter(F.col("id") % every == 0), k)
