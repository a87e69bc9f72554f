"""Nearest-centroid joins.

Models are broadcast to the points, which are never shuffled. What is broadcast at
once is bounded: models are scored in blocks of about ``BLOCK_BYTES`` of centroids,
and each point keeps the least (distance, id) it has met. Models of ordinary size
are one block. Between blocks the points are stored with their best centroid so
far, so that no task ever holds more than one block.

Models of many centroids are searched through a tree: groups of centroids around
some of them, most of which a point can skip without looking at their members.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.functions.vectors import distances, nearest, nearest_in_tree
from pointcluster.session import work_dir

# Bytes of centroid values that are broadcast at once.
BLOCK_BYTES = 128 * 1024 * 1024


# Centroids from which on a model is searched through a tree.
TREE_CENTROIDS = 512


def model_bytes(models: DataFrame, model_col: str = "model") -> int:
    """Bytes of centroid values held in ``models`` (a tiny aggregate over the model table)."""
    sizes = F.aggregate(F.transform(model_col, lambda c: F.size(c["centroid"])), F.lit(0).cast("long"), lambda s, x: s + x)
    total = models.select(F.sum(sizes).alias("n")).first()["n"]
    return int(total or 0) * 8


def model_blocks(models: DataFrame) -> list[DataFrame]:
    """``models`` in blocks, each with its share of every model's centroids."""
    count = max(1, math.ceil(model_bytes(models) / BLOCK_BYTES))

    def share(block: int) -> DataFrame:
        return models.withColumn("model", F.filter("model", lambda c: F.pmod(c["cluster_id"], F.lit(count)) == block))

    return [share(block) for block in range(count)]


def grown(models: DataFrame) -> DataFrame:
    """``models`` with their centroids in about as many groups as a group has members, as ``nearest_in_tree`` takes them."""
    names = [c for c in models.columns if c != "model"]
    # Every so many centroids, by a hash of their id, one becomes the centre of a group.
    width = F.ceil(F.sqrt(F.size("model")))
    chosen = F.filter("model", lambda c: F.pmod(F.xxhash64(c["cluster_id"]), width) == 0)
    centres = F.when(F.size(chosen) > 0, chosen).otherwise(F.slice("model", 1, 1))
    members = models.withColumn("centres", centres).select(*names, "centres", F.explode("model").alias("member"))
    near = members.withColumn("near", nearest(F.col("member.centroid"), F.col("centres")))
    centre = F.filter("centres", lambda c: c["cluster_id"] == F.col("near.cluster_id"))[0]["centroid"]
    groups = near.withColumn("centre", centre).groupBy(*names, "near.cluster_id").agg(
        F.first("centre").alias("centre"), F.sqrt(F.max("near.sq_dist")).alias("radius"), F.collect_list("member").alias("members"))
    trees = groups.groupBy(*names).agg(F.collect_list(F.struct("centre", "radius", "members")).alias("model"))
    # A model may have no centroid in this block; it stays, with nothing to find.
    return models.select(*names).join(trees, names, "left")


def _stored(points: DataFrame) -> DataFrame:
    path = work_dir(points.sparkSession, "labelled-so-far")
    points.write.parquet(path)
    return points.sparkSession.read.schema(points.schema).parquet(path)


def assign_clusters(points: DataFrame, models: DataFrame, on: str, features: str = "features") -> DataFrame:
    """Points plus ``cluster_id`` and ``sq_dist`` of their nearest centroid (ties to the lowest id).

    A point gets a row for every model of its key ``on``. The columns of ``models`` beside ``model`` tell
    its models apart.
    """
    blocks, search = model_blocks(models), nearest
    if (models.agg(F.max(F.size("model"))).first()[0] or 0) >= TREE_CENTROIDS:
        blocks, search = [grown(block) for block in blocks], nearest_in_tree
    best = search(F.col(features), F.col("model"))
    labelled = points.join(F.broadcast(blocks[0]), on).withColumn("_best", best).drop("model")
    for block in blocks[1:]:
        names = [c for c in models.columns if c != "model"]
        labelled = _stored(labelled).join(F.broadcast(block), names).withColumn("_best", F.least("_best", best)).drop("model")
    kept = [c for c in labelled.columns if c != "_best"]
    return labelled.select(*kept, F.col("_best.cluster_id").alias("cluster_id"), F.col("_best.sq_dist").alias("sq_dist"))


def centroid_distances(points: DataFrame, models: DataFrame, on: str, features: str = "features") -> DataFrame:
    """One row per point and centroid with ``cluster_id`` and ``sq_dist`` (the n x k table)."""

    def scored(block: DataFrame) -> DataFrame:
        joined = points.join(F.broadcast(block), on)
        kept = [c for c in joined.columns if c != "model"]
        return joined.select(*kept, F.inline(distances(F.col(features), F.col("model")))).select(*kept, "cluster_id", "sq_dist")

    return reduce(DataFrame.unionByName, map(scored, model_blocks(models)))


def nearest_distance(points: DataFrame, models: DataFrame, on: str, features: str = "features") -> DataFrame:
    """Points plus ``min_sq_dist``, their least squared distance to the model."""
    return assign_clusters(points, models, on, features).drop("cluster_id").withColumnRenamed("sq_dist", "min_sq_dist")
