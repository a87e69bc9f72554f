"""One pass of the Lloyd loop: label every point and sum up the clusters, in Arrow batches.

A task compares its points with the models of their data set in NumPy and
returns their sums per fit and cluster. Squared differences are added from
position 0 on, as the SQL functions of ``functions.vectors`` do, so both label
every point alike, ties included. Points are gathered into blocks of one data set
first, and what does not depend on a model is worked out once a block, so that
hundreds of fits can share a pass.

Sums are exact until the end: every value is cut into whole multiples of falling
powers of two, and whole numbers add up alike in any order. So a result is the
same to the last bit however the points are dealt to tasks. Each position of a
vector sum is a row of its own in the shuffle, so no row or task ever gathers the
vectors of many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distances held at once.
BLOCK = 1 << 21
# The same for models of up to ``FEW`` centroids: what a core's cache holds.
SMALL_BLOCK = 1 << 16
FEW = 32
# Points of a data set that are worked on together, and values held back until there are as many.
ROWS = 1 << 13
HELD = 1 << 22
# Binary digits in each part of an exact sum. The parts of 2**27 values still add up exactly as doubles.
DIGITS = 26
# The lowest part; what is below 2**(DIGITS * LOWEST), about 1e-313, counts as zero.
LOWEST = -40
# Places of the squared error and the count beside a vector's positions.
ERROR, COUNT = -1, -2

# Models by data set: (fit id, cluster ids ascending, centroids as rows).
Models = dict[int, list[tuple[int, np.ndarray, np.ndarray]]]


def nearest_rows(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the row of its nearest centroid (the first of equals) and the squared distance."""
    total = np.zeros((len(points), len(centroids)))
    for values, centres in zip(points.T, centroids.T):
        difference = values[:, None] - centres
        total += difference * difference
    rows = total.argmin(1)
    return rows, total[np.arange(len(rows)), rows]


def nearest_members(columns: np.ndarray, centroids: np.ndarray) -> np.ndarray | None:
    """A row per centroid that is 1 at the points (one a column) that ``nearest_rows`` gives it, 0 elsewhere.

    Distances are first compared through one matrix product. Where its rounding could matter, the point is
    compared again as ``nearest_rows`` does. None if the squares of the values are too large for a double.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        squares = np.square(centroids).sum(1)
        # Twice what the rounding of both ways to compare can amount to.
        doubt = 16 * (len(columns) + 4) * np.finfo(float).eps * (squares.max() + len(columns) * max(columns.max(), -columns.min()) ** 2)
    if not np.isfinite(doubt):
        return None
    scores = (-2 * centroids) @ columns
    scores += squares[:, None]
    members = (scores <= scores.min(0) + doubt).astype(float)
    if members.sum() > columns.shape[1]:
        unsure = np.flatnonzero(members.sum(0) > 1)
        members[:, unsure] = np.arange(len(centroids))[:, None] == nearest_rows(columns[:, unsure].T, centroids)[0]
    return members


def _vectors(column: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """The vectors at ``rows``, which are equally long, as one matrix."""
    starts = column.offsets.to_numpy()[rows]
    width = len(column[int(rows[0])])
    return column.values.to_numpy(zero_copy_only=False)[starts[:, None] + np.arange(width)]


def exact_sums(values: np.ndarray, groups: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Column sums of ``values`` per run of equal ``groups``, as ``(part, groups, whole numbers)``.

    A sum is the total of its whole numbers, each times ``2 ** (DIGITS * part)``.
    """
    part = max(LOWEST, (int(np.frexp(np.abs(values).max(initial=0))[1]) - 1) // DIGITS)
    while len(values):
        unit = 2.0 ** (DIGITS * part)
        whole = np.trunc(values / unit)
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        yield part, groups[starts], np.add.reduceat(whole, starts).astype(np.int64)
        whole *= unit
        values = values - whole
        left = values.any(1)
        if part == LOWEST or not left.any():
            return
        if not left.all():
            values, groups = values[left], groups[left]
        part -= 1


def _whole_parts(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """``values`` cut into whole multiples of ``2 ** (DIGITS * part)``, as ``(part, whole numbers)`` from the highest part down."""
    part = None
    while part is None or (part > LOWEST and values.any()):
        highest = (int(np.frexp(max(values.max(initial=0), -values.min(initial=0)))[1]) - 1) // DIGITS
        part = max(LOWEST, highest if part is None else min(highest, part - 1))
        unit = 2.0 ** (DIGITS * part)
        whole = np.trunc(values / unit)
        yield part, whole
        values = values - whole * unit


def _blocks(batches: Iterator[pa.RecordBatch], models: Models) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(data set, points, times)`` with ``ROWS`` points or more, less only at the end or where many data sets mix."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    values = 0

    def taken(set_id: int) -> tuple[int, np.ndarray, np.ndarray]:
        points, times = zip(*held.pop(set_id))
        return set_id, np.concatenate(points), np.concatenate(times)

    for batch in batches:
        sets, times = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
        for set_id in np.unique(sets).tolist():
            if set_id not in models:
                continue
            mine = np.flatnonzero(sets == set_id)
            held.setdefault(set_id, []).append((_vectors(batch.column(1), mine), times[mine]))
            values += held[set_id][-1][0].size
            if sum(len(points) for points, _ in held[set_id]) >= ROWS:
                block = taken(set_id)
                values -= block[1].size
                yield block
        if values > HELD:
            yield from map(taken, list(held))
            values = 0
    yield from map(taken, list(held))


class _Totals:
    """A fit's sums in one task: whole numbers by part, counts and latest times, one row per centroid."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.parts: dict[int, np.ndarray] = {}
        self.counts, self.latest = np.zeros((2, len(centroids)), np.int64)

    def part(self, part: int) -> np.ndarray:
        """The sums of a part: a column per position of the vectors and one for the squared error."""
        if part not in self.parts:
            self.parts[part] = np.zeros((len(self.centroids), self.centroids.shape[1] + 1), np.int64)
        return self.parts[part]

    def add(self, points: np.ndarray, times: np.ndarray) -> None:
        """Take in points, one a row."""
        for piece in np.array_split(np.arange(len(points)), -(-len(points) * len(self.centroids) // BLOCK)):
            rows, distances = nearest_rows(points[piece], self.centroids)
            order = np.argsort(rows, kind="stable")
            values = np.column_stack([points[piece][order], distances[order]])
            for part, found, whole in exact_sums(values, rows[order]):
                self.part(part)[found] += whole
            self.counts += np.bincount(rows, minlength=len(self.centroids))
            np.maximum.at(self.latest, rows, times[piece])

    def add_to_few(self, columns: np.ndarray, parts: list[int], wholes: np.ndarray, times: np.ndarray) -> None:
        """The same for few centroids: points one a column, with the whole numbers of their ``parts`` below each other.

        Every centroid has a row that is 1 at its points, and the product with that matrix adds them up. Sums of fewer
        than ``2 ** 27`` whole numbers are exact in any order.
        """
        width, count = columns.shape
        step = -(-count // max(1, round(count * len(self.centroids) / SMALL_BLOCK)))
        for start in range(0, count, step):
            piece = slice(start, start + step)
            members = nearest_members(columns[:, piece], self.centroids)
            if members is None:
                self.add(columns[:, piece].T, times[piece])
                continue
            # Squared differences from the own centroid, added from position 0 on.
            squares = columns[:, piece] - self.centroids.T @ members
            squares *= squares
            distances = squares[0]
            for row in squares[1:]:
                distances += row
            sums = (members @ wholes[:, piece].T).astype(np.int64)
            for i, part in enumerate(parts):
                self.part(part)[:, :-1] += sums[:, i * width:(i + 1) * width]
            for part, whole in _whole_parts(distances):
                self.part(part)[:, -1] += (members @ whole).astype(np.int64)
            self.counts += members.sum(1).astype(np.int64)
            if times[piece].any():
                self.latest = np.maximum(self.latest, np.where(members > 0, times[piece], 0).max(1))


def _sums(models: Models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, _Totals] = {}
        for set_id, points, times in _blocks(batches, models):
            columns = np.ascontiguousarray(points.T)
            few = any(len(ids) <= FEW for _, ids, _ in models[set_id])
            parts, wholes = zip(*_whole_parts(columns)) if few else ((), ())
            wholes = np.concatenate(wholes) if few else None
            for fit_id, ids, centroids in models[set_id]:
                if fit_id not in totals:
                    totals[fit_id] = _Totals(centroids)
                if len(ids) <= FEW:
                    totals[fit_id].add_to_few(columns, parts, wholes, times)
                else:
                    totals[fit_id].add(points, times)
        ids_of = {fit_id: ids for fits in models.values() for fit_id, ids, _ in fits}
        for fit_id, t in totals.items():
            parts, counts, latest = t.parts, t.counts, t.latest
            kept = np.flatnonzero(counts)
            for part, whole in [*parts.items(), (0, None)]:
                places = np.array([COUNT]) if whole is None else np.r_[np.arange(whole.shape[1] - 1), ERROR]
                numbers = counts[kept] if whole is None else whole[kept].ravel()
                yield pa.record_batch({
                    "fit": pa.array(np.full(len(numbers), fit_id, np.int64)),
                    "cluster_id": pa.array(np.repeat(ids_of[fit_id][kept], len(places)), pa.int32()),
                    "place": pa.array(np.tile(places, len(kept)), pa.int32()), "part": pa.array(np.full(len(numbers), part), pa.int32()),
                    "whole": pa.array(numbers), "latest": pa.array(np.repeat(latest[kept], len(places)))})

    return run


def part_sums(points: DataFrame, models: Models) -> DataFrame:
    """The parts of each cluster's exact sums, as ``(fit, cluster_id, place, part, whole, latest)``.

    Only the tasks' sums are shuffled, never points.
    """
    shared = points.sparkSession.sparkContext.broadcast(models)
    at = "_at" if "_at" in points.columns else F.lit(0).cast("long").alias("_at")
    tasks = points.select("_set", "_f", at).mapInArrow(
        lambda batches: _sums(shared.value)(batches), "fit BIGINT, cluster_id INT, place INT, part INT, whole BIGINT, latest BIGINT")
    return tasks.groupBy("fit", "cluster_id", "place", "part").agg(
        F.sum(F.col("whole").cast("decimal(20,0)")).cast("double").alias("whole"), F.max("latest").alias("latest"))


@dataclass
class Group:
    """The points nearest to one centroid: their vector sum, number, squared error and latest time."""

    sum: list[float]
    n: int
    sse: float
    latest: int


def sum_clusters(points: DataFrame, models: Models) -> dict[int, dict[int, Group]]:
    """``fit -> cluster id -> Group`` of the points ``(_set, _f)`` under each model of their data set.

    Centroids that are nearest to no point have no entry. A group's ``latest`` is the greatest ``_at`` (a whole
    number, 0 or more) of its points, 0 for points without that column. What reaches the driver is a few numbers
    for each one of the models, which came from there.
    """
    table = part_sums(points, models).toArrow()
    fit, cluster, place, part, whole, latest = (table.column(i).to_numpy() for i in range(6))
    # Parts are added from the lowest up, so the rounded total is always the same.
    order = np.lexsort((part, place, cluster, fit))
    fit, cluster, place, latest = (column[order] for column in (fit, cluster, place, latest))
    values = np.ldexp(whole[order], DIGITS * part[order])
    new_place = np.flatnonzero(np.r_[True, (fit[1:] != fit[:-1]) | (cluster[1:] != cluster[:-1]) | (place[1:] != place[:-1])][:len(fit)])
    totals = np.add.reduceat(values, new_place) if len(fit) else values
    out: dict[int, dict[int, Group]] = {}
    # Every group starts with its count and its error.
    first = np.flatnonzero(place[new_place] == COUNT)
    for a, b in zip(first.tolist(), [*first[1:].tolist(), len(totals)]):
        at = new_place[a]
        out.setdefault(int(fit[at]), {})[int(cluster[at])] = Group(
            totals[a + 2:b].tolist(), int(totals[a]), float(totals[a + 1]), int(latest[at]))
    return out
