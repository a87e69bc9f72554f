"""Silhouettes with squared Euclidean distances, from clusters' means and spreads alone.

The mean squared distance from a point to the points of a cluster is its squared
distance to their mean plus their mean squared distance to it. That takes two passes
over the points for any number of fits, and no pair of points is ever formed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.operators.passes import _vectors, nearest_rows, sum_clusters
from pointcluster.operators.training import FitResult

# Per fit: cluster id -> (number of points, mean, sum of squared distances to the mean).
Spread = dict[int, dict[int, tuple[int, np.ndarray, float]]]


def _models(results: dict[int, FitResult]) -> dict[int, list[tuple[int, np.ndarray, np.ndarray]]]:
    models: dict[int, list] = {}
    for r in results.values():
        ids = np.array(sorted(r.final))
        models.setdefault(r.set_id, []).append((r.fit_id, ids, np.array([r.final[i] for i in ids.tolist()])))
    return models


def cluster_spread(points: DataFrame, results: dict[int, FitResult]) -> Spread:
    """Size, mean and spread of every group of points ``(_set, _f)`` nearest to one final centroid."""
    out: Spread = {fit: {} for fit in results}
    for fit, groups in sum_clusters(points, _models(results)).items():
        for cluster, g in groups.items():
            mean = np.array(g.sum) / g.n
            # The error about the centroid exceeds the one about the mean by the way between the two.
            moved = np.square(mean - results[fit].final[cluster]).sum()
            out[fit][cluster] = (g.n, mean, max(0.0, g.sse - g.n * moved))
    return out


def silhouettes(points: DataFrame, results: dict[int, FitResult], groups: Spread) -> DataFrame:
    """``(fit, score)``: the mean silhouette of each fit's points."""
    shared = points.sparkSession.sparkContext.broadcast((_models(results), groups))

    def run(batches):
        models, groups = shared.value
        for batch in batches:
            sets = batch.column(0).to_numpy(zero_copy_only=False)
            out = []
            for set_id in np.unique(sets).tolist():
                rows = _vectors(batch.column(1), np.flatnonzero(sets == set_id))
                for fit_id, ids, centroids in models.get(set_id, []):
                    out.append((fit_id, float(_scores(rows, ids, centroids, groups[fit_id]).sum()), len(rows)))
            yield pa.record_batch({"fit": pa.array([o[0] for o in out], pa.int64()), "total": pa.array([o[1] for o in out], pa.float64()),
                                   "n": pa.array([o[2] for o in out], pa.int64())})

    sums = points.select("_set", "_f").mapInArrow(run, "fit BIGINT, total DOUBLE, n BIGINT")
    return sums.groupBy("fit").agg((F.sum("total") / F.sum("n")).alias("score"))


def _scores(points: np.ndarray, ids: np.ndarray, centroids: np.ndarray, groups: dict) -> np.ndarray:
    own = ids[nearest_rows(points, centroids)[0]]
    present = np.array(sorted(groups))
    sizes = np.array([groups[i][0] for i in present.tolist()])
    spread = np.array([groups[i][2] for i in present.tolist()]) / sizes
    distance = np.stack([np.square(points - groups[i][1]).sum(1) for i in present.tolist()], 1) + spread
    at, mine = np.arange(len(points)), np.searchsorted(present, own)
    # A point is no neighbour of its own.
    inner = distance[at, mine] * sizes[mine] / np.maximum(sizes[mine] - 1, 1)
    distance[at, mine] = np.inf
    outer = distance.min(1)
    top = np.maximum(inner, outer)
    known = (sizes[mine] > 1) & (top > 0) & np.isfinite(outer)
    return np.where(known, (outer - inner) / np.where(known, top, 1), 0.0)
