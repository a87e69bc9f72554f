"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

A segment's mean m and deviation s bound its share of an inner product: for
segments of w components the share lies within w (m m' - s s') and w (m m' + s s').
Sums of these bounds, refined from coarse to fine segments, discard rows that
cannot lie in the wanted range of scores or among its best; only the others are
scored exactly. Results are those of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcluster.llm.frames import stored
from pointcluster.llm.segments import Block, first_by_score, search_blocks, summaries

#: Rows per wanted result that are scored early, to learn how good a row must be.
PROBES = 4


def _search(k: int, same_label: bool):
    """The ``k`` best rows per query with a score from ``low`` to ``high``, all of its label or all of others."""

    def run(block: Block, queries: pa.Table, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        own, positive = queries.column("id").to_numpy(), queries.column("positive_id").to_numpy()
        low, high = queries.column("low").to_numpy(), queries.column("high").to_numpy()
        labels = block.table.column("label").to_numpy()
        alive = (queries.column("label").to_numpy()[:, None] == labels) == same_label
        alive &= own[:, None] != block.ids
        least = low.astype(np.float64)
        # Scores are whole numbers, so half of one covers what rounding takes, and a little more on very long vectors.
        sizes = np.square(vectors.astype(np.float64)).sum(1)[:, None] + block.squares
        slack = 0.5 + 1e-12 * sizes
        for width, row_means, row_deviations in block.levels:
            means, deviations = summaries(vectors, width)
            middle, spread = means @ row_means.T, deviations @ row_deviations.T + slack
            alive &= (middle - spread <= high[:, None]) & (middle + spread >= least[:, None])
            likely = np.where(alive & (middle <= high[:, None]), middle, -np.inf)
            count = min(PROBES * k, len(block.ids))
            for i in range(len(own)):
                probes = np.argpartition(likely[i], -count)[-count:]
                scores = block.scores(vectors[i], probes[np.isfinite(likely[i, probes])])
                scores = scores[(scores >= low[i]) & (scores <= high[i])]
                if len(scores) >= k:
                    least[i] = max(least[i], np.partition(scores, -k)[-k])
            alive &= middle + spread >= least[:, None]
        for i in range(len(own)):
            rows = np.flatnonzero(alive[i])
            scores = block.scores(vectors[i], rows)
            wanted = (scores >= low[i]) & (scores <= high[i])
            rows, scores = rows[wanted], scores[wanted]
            best = first_by_score(scores, block.ids[rows], k)
            yield np.full(len(best), own[i]), np.full(len(best), positive[i]), block.ids[rows[best]], scores[best]

    return run


def _best(rows: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    found = search_blocks(rows, queries, _search(k, same_label), "anchor_id long, positive_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables hold ``(id, vector, label)`` with integer vectors, as ``segments.fixed_point`` makes them;
    the anchors are some of the rows. An anchor's positives are the ``positives`` other rows of its label
    with the highest inner product. Each gets the ``negatives`` highest-scoring rows of other labels whose
    score is at least ``least_percent`` and at most ``most_percent`` of the positive's. Ties go to the
    smaller id. Rows without a label take no part; an anchor without positives, or a positive without
    negatives in range, gives no row.
    """
    rows, anchors = rows.filter("label IS NOT NULL"), anchors.filter("label IS NOT NULL")
    everything = F.lit(-(1 << 63)).alias("low"), F.lit((1 << 63) - 1).alias("high")
    asked = anchors.select("id", "vector", "label", F.lit(0).cast("long").alias("positive_id"), *everything)
    pairs = stored(_best(rows, asked, positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # The least and greatest whole scores in range; of a negative positive's score, no range remains.
    hundreds, rest = F.expr("positive_score div 100"), F.expr("positive_score % 100")
    low = hundreds * least_percent + F.ceil(rest * least_percent / 100)
    high = hundreds * most_percent + F.floor(rest * most_percent / 100)
    ranges = pairs.filter("positive_score >= 0").select(
        F.col("anchor_id").alias("id"), "positive_id", low.alias("low"), high.alias("high")).filter("low <= high")
    found = _best(rows, anchors.select("id", "vector", "label").join(ranges, "id"), negatives, False)
    return found.join(pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
