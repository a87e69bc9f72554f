"""Vector arithmetic on ``ARRAY<DOUBLE>`` columns with higher-order SQL functions.

Everything here stays inside the JVM. Distances are squared Euclidean and are
summed left to right from position 0, so equal inputs always give bit-equal
distances and ties are decided by the centroid id alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A model in one value: the centroids of one fit.
MODEL_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("cluster_id", T.IntegerType(), False),
            T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
        ]
    ),
    False,
)


def sq_dist(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equally long vectors; no square root is taken."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, v: s + v)


def distances(features: Column, model: Column) -> Column:
    """``array<struct<sq_dist, cluster_id>>``: the distance from a point to every centroid of ``model``."""
    return F.transform(
        model,
        lambda c: F.struct(sq_dist(features, c["centroid"]).alias("sq_dist"), c["cluster_id"].alias("cluster_id")),
    )


def nearest(features: Column, model: Column) -> Column:
    """``struct<sq_dist, cluster_id>`` of the closest centroid; ties go to the lowest ``cluster_id``.

    Structs compare field by field, so the minimum over ``(sq_dist, cluster_id)``
    is the argmin with the lowest-id tie break.
    """
    return F.array_min(distances(features, model))


def nearest_in_tree(features: Column, tree: Column) -> Column:
    """What ``nearest`` gives, for the centroids of ``tree``: groups with a ``centre``, a ``radius`` and ``members``.

    A point is at least its distance to a group's centre less the radius away from all members. Groups are
    visited from the least such bound on, and those whose bound exceeds the best distance found are skipped.
    """

    def bound(group: Column, place: Column) -> Column:
        return F.struct(F.greatest(F.sqrt(sq_dist(features, group["centre"])) - group["radius"], F.lit(0.0)).alias("bound"), place.alias("place"))

    def better(best: Column, group: Column) -> Column:
        # A little less than the bound, which is rounded, so that no tie is missed.
        too_far = group["bound"] * group["bound"] * (1 - 1e-9) > best["sq_dist"]
        return F.when(too_far, best).otherwise(F.least(best, nearest(features, F.get(tree, group["place"])["members"])))

    none = F.struct(F.lit(float("inf")).alias("sq_dist"), F.lit(2**31 - 1).alias("cluster_id"))
    return F.aggregate(F.array_sort(F.transform(tree, bound)), none, better)


def scale(values: Column, divisor: Column) -> Column:
    """Each element divided by ``divisor``."""
    return F.transform(values, lambda v: v / divisor)


def is_finite_vector(values: Column) -> Column:
    """True for a non-null vector with no NULL, NaN or infinite element."""
    return values.isNotNull() & F.forall(
        values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    )
