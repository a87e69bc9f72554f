"""Synthetic point sets drawn from seeded, partition-independent variates.

Values come from MD5 digests of ``(seed, point id, position)``, so the same
seed gives the same table on any number of partitions, and generation is a
plain ``spark.range`` projection spread over the whole cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.hashing import uniform

# Centres of the three generating discs, as (x, y), and their radius.
DISC_CENTRES = ((25.0, 75.0), (50.0, 25.0), (75.0, 75.0))
DISC_RADIUS = 20.0


def generate_uniform(spark: SparkSession, n: int, dim: int, seed: int, scale: float | None = None) -> DataFrame:
    """``(point_id, features)``: n points of dim values, each uniform in ``[0, scale)``; scale defaults to n."""
    scale = float(n if scale is None else scale)
    ids = spark.range(n).withColumnRenamed("id", "point_id")
    positions = F.sequence(F.lit(0), F.lit(dim - 1))
    return ids.select(
        "point_id",
        F.transform(positions, lambda j: uniform(F.lit(seed), F.col("point_id"), j) * F.lit(scale)).alias("features"),
    )


def generate_discs(spark: SparkSession, n_per_centre: int, seed: int, centres=DISC_CENTRES, radius: float = DISC_RADIUS) -> DataFrame:
    """``(point_id, true_cluster, features)``: n points uniform over each 2-D disc.

    A point lies at angle ``2 pi u`` and distance ``radius * sqrt(v)`` from its
    centre; ``point_id = true_cluster * n + index``.
    """
    ids = spark.range(n_per_centre * len(centres)).withColumnRenamed("id", "point_id")
    cluster = (F.col("point_id") / F.lit(n_per_centre)).cast("long").cast("int")
    cx = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), cluster + 1)
    cy = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), cluster + 1)
    angle = F.lit(2 * math.pi) * uniform(F.lit(seed), F.col("point_id"), F.lit(0))
    dist = F.lit(radius) * F.sqrt(uniform(F.lit(seed), F.col("point_id"), F.lit(1)))
    return ids.select(
        "point_id",
        cluster.alias("true_cluster"),
        F.array(cx + dist * F.cos(angle), cy + dist * F.sin(angle)).alias("features"),
    )
