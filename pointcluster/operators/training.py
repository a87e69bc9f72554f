"""The Lloyd loop for one or many fits, sharing each distributed pass.

For a fit with starting centroids ``C0``, iteration ``t = 1, 2, ...`` assigns
every point to the nearest centroid of ``C(t-1)`` (ties to the lowest id),
takes ``Ct`` as the mean of each non-empty group (ids kept, empty groups
vanish) and scores ``Jt``, the sum over all points of the least squared
distance to ``Ct``. The loop stops at the first ``t >= 2`` with ``J(t-1) = 0``
or a percent gain ``100 * (J(t-1) - Jt) / J(t-1) <= threshold_pct``
(converged), else at ``t = max_iter`` (not converged).

One pass against ``Ct`` yields both ``Jt`` and the sums that make ``C(t+1)``,
so a fit ending at ``T`` costs ``T + 1`` scans of the cached points, not
``2T``. Every pass serves all unfinished fits at once: the models of all
fits (k centroids each) are broadcast, each task labels its points once per fit
of their set and adds them up, and one aggregate by ``(fit, cluster)`` returns
the new sums. Only those sums (k rows
per fit) come back to the driver, and each pass starts again from the cached
points with a fresh local model table, so lineage never grows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.functions.vectors import is_finite_vector
from pointcluster.operators.passes import Group, Models, sum_clusters
from pointcluster.operators.progress import Progress, Saved
from pointcluster.operators.sampling import draw_seeds


# Bytes of centroid values that one pass broadcasts; further fits get a pass of their own.
MAX_MODEL_BYTES = 256 * 1024 * 1024


@dataclass
class FitSpec:
    """Settings of one fit. ``init`` (``[(cluster_id, centroid)]``) replaces sampling."""

    fit_id: int
    set_id: int
    k: int
    seed: int | None = 1
    threshold_pct: float = 1.0
    max_iter: int = 100
    init: list[tuple[int, list[float]]] | None = None

    def check(self) -> None:
        if self.init is None:
            if self.k is None or self.k < 1:
                raise ValueError(f"fit {self.fit_id}: k must be at least 1, got {self.k}")
            if self.seed is None:
                raise ValueError(f"fit {self.fit_id}: a seed is required")
        elif not self.init:
            raise ValueError(f"fit {self.fit_id}: init holds no centroid")
        if self.threshold_pct is None or math.isnan(self.threshold_pct) or self.threshold_pct < 0:
            raise ValueError(f"fit {self.fit_id}: threshold_pct must be >= 0, got {self.threshold_pct}")
        if self.max_iter is None or self.max_iter < 1:
            raise ValueError(f"fit {self.fit_id}: max_iter must be at least 1, got {self.max_iter}")


@dataclass
class FitResult:
    """Outcome of one fit; ``objectives`` holds ``J0 .. JT`` (``J0`` scores the seeds).

    ``sizes`` counts the groups whose means the final centroids are; ``final_stats`` has the number and
    squared error of the points nearest to each final centroid (none listed: no point).
    """

    fit_id: int
    set_id: int
    n_points: int
    dim: int
    seeds: list[tuple[int, int | None, list[float]]]
    previous: dict[int, list[float]] = field(default_factory=dict)
    final: dict[int, list[float]] = field(default_factory=dict)
    sizes: dict[int, int] = field(default_factory=dict)
    final_stats: dict[int, tuple[int, float]] = field(default_factory=dict)
    iterations: int = 0
    converged: bool = False
    sse: float = 0.0
    objectives: list[float] = field(default_factory=list)

    def gain(self, t: int) -> float | None:
        prev = self.objectives[t - 1]
        if t < 2 or prev == 0:
            return None
        return 100.0 * (prev - self.objectives[t]) / prev

    def trace(self) -> list[tuple[int, float | None, float, float | None, bool]]:
        """``(iteration, prev_sse, sse, improvement_pct, converged)`` for ``t = 1 .. T``."""
        rows = []
        for t in range(1, self.iterations + 1):
            prev = self.objectives[t - 1] if t >= 2 else None
            rows.append((t, prev, self.objectives[t], self.gain(t), self.converged and t == self.iterations))
        return rows


@dataclass
class _State:
    spec: FitSpec
    result: FitResult
    model: dict[int, list[float]]
    sizes: dict[int, int] = field(default_factory=dict)
    prev_model: dict[int, list[float]] = field(default_factory=dict)
    done: bool = False


def prepare_points(points: DataFrame, set_col: str, id_col: str | None, features: str) -> DataFrame:
    """Points as ``(_set, _id, _f)``; without an id column, rows get ids by their place in the input."""
    point_id = F.col(id_col).cast("long") if id_col else F.monotonically_increasing_id()
    return points.select(
        F.col(set_col).cast("long").alias("_set"),
        point_id.alias("_id"),
        F.col(features).cast("array<double>").alias("_f"),
    )


def profile_sets(points: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """Per set: ``(rows, least length, greatest length, rows with a NULL/NaN/infinite value)``."""
    agg = points.groupBy("_set").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size("_f")).alias("lo"),
        F.max(F.size("_f")).alias("hi"),
        F.count_if(~is_finite_vector(F.col("_f"))).alias("bad"),
    )
    return {r["_set"]: (r["n"], r["lo"], r["hi"], r["bad"]) for r in agg.collect()}


def check_profile(profile: dict[int, tuple[int, int, int, int]], set_ids) -> None:
    """Fail on a set with no rows, a non-finite or NULL value, or vectors of unequal length."""
    for sid in set_ids:
        if sid not in profile or profile[sid][0] == 0:
            raise ValueError(f"set {sid}: no valid points to cluster")
        n, lo, hi, bad = profile[sid]
        if bad:
            raise ValueError(f"set {sid}: {bad} points hold a NULL, NaN or infinite value")
        if lo != hi:
            raise ValueError(f"set {sid}: vectors differ in length ({lo} to {hi} values)")


def _model_batches(states: list[_State]) -> list[list[_State]]:
    batches, current, size = [], [], 0
    for s in states:
        b = 8 * sum(len(v) for v in s.model.values())
        if current and size + b > MAX_MODEL_BYTES:
            batches.append(current)
            current, size = [], 0
        current.append(s)
        size += b
    if current:
        batches.append(current)
    return batches


def _one_pass(points: DataFrame, states: list[_State]) -> dict[int, dict[int, Group]]:
    """Assign against each fit's current model."""
    out: dict[int, dict[int, Group]] = {}
    for batch in _model_batches(states):
        models: Models = {}
        for s in batch:
            ids = np.array(sorted(s.model))
            models.setdefault(s.spec.set_id, []).append((s.spec.fit_id, ids, np.array([s.model[i] for i in ids.tolist()])))
        out |= sum_clusters(points.filter(F.col("_set").isin(list(models))), models)
    return out


def _advance(s: _State, groups: dict[int, Group]) -> list[tuple]:
    """Take in a pass against the current model: its objective, the stop test and the next model.

    Returns the iteration's rows to save, none for the pass against the seeds.
    """
    r = s.result
    r.objectives.append(math.fsum(g.sse for g in groups.values()))
    t = len(r.objectives) - 1
    next_model = {cid: [v / g.n for v in g.sum] for cid, g in sorted(groups.items())}
    stop = t >= 2 and (r.objectives[t - 1] == 0 or r.gain(t) <= s.spec.threshold_pct)
    s.done = t >= 1 and (stop or t >= s.spec.max_iter)
    model, sizes = s.model, s.sizes
    if s.done:
        r.iterations, r.converged, r.sse = t, stop, r.objectives[t]
        r.final, r.previous, r.sizes = dict(model), dict(s.prev_model), dict(sizes)
        r.final_stats = {cid: (g.n, g.sse) for cid, g in groups.items()}
    else:
        s.prev_model, s.model, s.sizes = model, next_model, {cid: g.n for cid, g in groups.items()}
    if t == 0:
        return []
    return [(s.spec.fit_id, t, cid, None, c, sizes[cid], r.objectives[t - 1], r.objectives[t], stop, s.done, next_model.get(cid),
             groups[cid].n if cid in groups else None, groups[cid].sse if cid in groups else None) for cid, c in model.items()]


def _restored(spec: FitSpec, saved: Saved, n_points: int, dim: int) -> _State:
    """The state a fit was in after its last saved iteration."""
    seeds = [(cid, row["point_id"], list(row["centroid"])) for cid, row in sorted(saved.iterations[0].items())]
    s = _State(spec, FitResult(spec.fit_id, spec.set_id, n_points, dim, seeds), {cid: c for cid, _, c in seeds})
    last = saved.last
    if last == 0:
        return s
    r, rows = s.result, dict(sorted(saved.iterations[last].items()))
    r.objectives = [saved.one(1)["previous_sse"], *(saved.one(t)["sse"] for t in range(1, last + 1))]
    before = {cid: list(row["centroid"]) for cid, row in sorted(saved.iterations[last - 1].items())}
    model = {cid: list(row["centroid"]) for cid, row in rows.items()}
    s.done = saved.one(last)["finished"]
    if s.done:
        r.iterations, r.converged, r.sse = last, saved.one(last)["converged"], r.objectives[last]
        r.final, r.previous, r.sizes = model, before, {cid: row["n"] for cid, row in rows.items()}
        r.final_stats = {cid: (row["next_n"], row["next_sse"]) for cid, row in rows.items() if row["next_n"] is not None}
    else:
        s.prev_model = model
        s.model = {cid: list(row["next_centroid"]) for cid, row in rows.items() if row["next_n"] is not None}
        s.sizes = {cid: row["next_n"] for cid, row in rows.items() if row["next_n"] is not None}
    return s


def fit_many(
    points: DataFrame,
    specs: list[FitSpec],
    set_col: str = "dataset_id",
    id_col: str | None = "point_id",
    features: str = "features",
    expected_dims: dict[int, int] | None = None,
    input_cached: bool = False,
    progress: Progress | None = None,
    stop_after: int | None = None,
) -> dict[int, FitResult]:
    """Run every fit of ``specs`` over ``points`` (rows of the fit's set); ``fit_id -> FitResult``.

    The points are cached for the loop, unless ``input_cached`` says the caller
    already holds them in a cache.

    With ``progress`` every iteration is saved there, and fits found there go on
    from their last one; the result is the same to the last bit. ``stop_after``
    ends the job early, once every fit has had that iteration; the results are
    then those of finished fits only.

    Raises ``ValueError`` for bad settings, a set without points, or points
    with NULL, non-finite or ragged values.
    """
    for s in specs:
        s.check()
    if len({s.fit_id for s in specs}) != len(specs):
        raise ValueError("fit ids must be unique")
    if not specs:
        return {}
    set_ids = sorted({s.set_id for s in specs})
    own_cache = not input_cached
    pts = prepare_points(points, set_col, id_col, features).filter(F.col("_set").isin(set_ids))
    if own_cache:
        # By data set, so that passes over a few sets skip the rest.
        pts = (pts.sortWithinPartitions("_set") if len(set_ids) > 1 else pts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        profile = profile_sets(pts)
        check_profile(profile, set_ids)
        for sid in set_ids:
            want = (expected_dims or {}).get(sid)
            if want is not None and profile[sid][1] != want:
                raise ValueError(f"set {sid}: points have {profile[sid][1]} values, expected {want}")
        counts = {sid: profile[sid][0] for sid in set_ids}
        saved = progress.load() if progress else {}
        drawn = draw_seeds(
            pts, [(s.fit_id, s.set_id, s.seed, s.k) for s in specs if s.init is None and s.fit_id not in saved], counts
        )
        states = []
        for s in specs:
            n, dim = profile[s.set_id][0], profile[s.set_id][1]
            if s.fit_id in saved:
                states.append(_restored(s, saved[s.fit_id], n, dim))
                continue
            if s.init is None:
                seeds = drawn[s.fit_id]
            else:
                seeds = [(int(cid), None, [float(v) for v in c]) for cid, c in s.init]
                for cid, _, c in seeds:
                    if len(c) != dim or not all(math.isfinite(v) for v in c):
                        raise ValueError(f"fit {s.fit_id}: starting centroid {cid} is not a finite vector of {dim} values")
            res = FitResult(s.fit_id, s.set_id, n, dim, seeds)
            model = {}
            for cid, _, c in seeds:
                model.setdefault(cid, c)
            states.append(_State(s, res, model))
        if progress:
            nothing = (None, None, None, False, False, None, None, None)
            progress.save([(s.spec.fit_id, 0, cid, pid, c, *nothing)
                           for s in states if s.spec.fit_id not in saved for cid, pid, c in s.result.seeds])
        while active := [s for s in states if not s.done and (stop_after is None or len(s.result.objectives) <= stop_after)]:
            sums = _one_pass(pts, active)
            finished = [row for s in active for row in _advance(s, sums.get(s.spec.fit_id, {}))]
            if progress:
                progress.save(finished)
        return {s.spec.fit_id: s.result for s in states if s.done}
    finally:
        if own_cache:
            pts.unpersist()


def fit(points: DataFrame, k: int, seed: int = 1, threshold_pct: float = 1.0, max_iter: int = 100,
        id_col: str | None = "point_id", features: str = "features", init=None) -> FitResult:
    """One fit over all rows of ``points``; without an id column, rows are told apart by their place in the input."""
    p = points.withColumn("_one_set", F.lit(0))
    spec = FitSpec(0, 0, k, seed, threshold_pct, max_iter, init)
    return fit_many(p, [spec], set_col="_one_set", id_col=id_col, features=features)[0]


RESULT_SCHEMA = "cluster_id INT, centroid ARRAY<DOUBLE>, n BIGINT, iterations INT, converged BOOLEAN, sse DOUBLE"
TRACE_SCHEMA = "iteration INT, prev_sse DOUBLE, sse DOUBLE, improvement_pct DOUBLE, converged BOOLEAN"


def result_rows(r: FitResult) -> list[tuple]:
    """``(cluster_id, centroid, n, iterations, converged, sse)`` per final cluster."""
    return [(cid, r.final[cid], r.sizes[cid], r.iterations, r.converged, r.sse) for cid in sorted(r.final)]
