"""Jobs over the catalog and its raw point lines: parsing, quarantine, profiles, exports, generators.

Lines are never shuffled whole. Reports group by keys whose partial
aggregates shrink map-side (per data set, per position, per vector), so a
data set holding a large share of all lines, or one vector repeated most of
the time, costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.functions.decimals import format_vector
from pointcluster.operators.generators import generate_discs, generate_uniform
from pointcluster.session import local_frame, work_dir
from pointcluster.sources.point_lines import (
    CLASSIFIED_LINES_SQL,
    VALID_POINTS_SQL,
    classify_point_lines,
)
from pointcluster.sources.point_lines import point_line_rejects as _rejects
from pointcluster.sources.point_lines import read_points as _read
from pointcluster.sources.tables import Tables


def read_points(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid point lines as ``(point_id, dataset_id, features)``.

    All lines are parsed once into a table at ``out_dir`` (a fresh folder under
    the work folder by default): its part ``valid=true`` has the points, its
    part ``valid=false`` the other lines unchanged, with the rule they break.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or work_dir(spark, "parsed-lines")
    valid = F.col("reason").isNull()
    parsed = classify_point_lines(t.point_lines, t.point_sets).select(
        "point_id", "dataset_id", "file_name", "line_no", F.when(~valid, F.col("line")).alias("line"), "reason", "features",
        valid.alias("valid"))
    parsed.write.mode("overwrite").partitionBy("valid").parquet(out_dir)
    points = spark.read.schema(parsed.schema).parquet(out_dir).filter("valid")
    return points.select("point_id", "dataset_id", "features")


def point_line_rejects(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every invalid line, unchanged, with the first rule it breaks, written to a quarantine table."""
    t = Tables(spark, base_dir)
    quarantine_dir = quarantine_dir or work_dir(spark, "quarantine")
    _rejects(t.point_lines, t.point_sets).write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def point_set_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog data set: lines, valid points, each kind of bad line, files, re-delivered lines, load span."""
    t = Tables(spark, base_dir)
    c = classify_point_lines(t.point_lines.select("dataset_id", "line", "loaded_at"), t.point_sets)
    kinds = ["blank", "bad_number", "non_finite", "wrong_dim"]
    counts = ["lines", "valid", *kinds]
    outcomes = c.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        *[F.count_if(F.col("reason") == k).alias(k) for k in kinds],
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    # Deliveries are told by place alone, so a second scan leaves the wide lines out.
    places = t.point_lines.groupBy("file_name", "line_no", "dataset_id").agg(F.count(F.lit(1)).alias("n"))
    place = Window.partitionBy("file_name", "line_no")
    places = places.withColumn("copies", F.sum("n").over(place))
    deliveries = places.groupBy("dataset_id").agg(
        F.count_distinct("file_name").alias("files"),
        F.sum(F.when(F.col("copies") > 1, F.col("n")).otherwise(0)).alias("redelivered_lines"),
    )
    per_set = outcomes.join(deliveries, "dataset_id")
    out = t.point_sets.select("dataset_id", "name").join(per_set, "dataset_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "dataset_id",
        "name",
        *[F.coalesce(F.col(x).cast("long"), zero).alias(x) for x in counts],
        F.coalesce(F.col("files"), zero).alias("files"),
        F.coalesce(F.col("redelivered_lines").cast("long"), zero).alias("redelivered_lines"),
        "first_loaded",
        "last_loaded",
    )


def point_set_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data set and coordinate position: count, min, max, mean, and out-of-range values of uniform sets."""
    t = Tables(spark, base_dir)
    pts = _read(t.point_lines, t.point_sets)
    cat = F.broadcast(t.point_sets.select("dataset_id", "kind", "value_scale"))
    exploded = pts.select("dataset_id", F.posexplode("features").alias("pos", "value")).join(cat, "dataset_id")
    outside = (F.col("value") < 0) | (F.col("value") >= F.col("value_scale"))
    agg = exploded.groupBy("dataset_id", "pos").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        # A text value among the aggregates would make every task sort its coordinates to group them.
        F.first(F.col("kind") == "uniform").alias("_uniform"),
        F.count_if(outside).alias("_outside"),
    )
    return agg.select(
        "dataset_id",
        F.col("pos").cast("int").alias("pos"),
        "points",
        "min_value",
        "max_value",
        "mean_value",
        F.when(F.col("_uniform"), F.col("_outside")).cast("long").alias("out_of_range"),
    )


def _normalised(features: str = "features") -> F.Column:
    """The vector with -0.0 turned into 0.0, so equal doubles group together."""
    return F.transform(features, lambda v: v + F.lit(0.0))


def duplicate_point_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per data set: points, distinct vectors, points whose vector repeats, and the most copies of one vector."""
    t = Tables(spark, base_dir)
    pts = _read(t.point_lines, t.point_sets)
    # A digest of the printed vector stands for it, so wide vectors are not shuffled.
    vector = F.unhex(F.sha2(format_vector(_normalised()), 256))
    per_vector = pts.groupBy("dataset_id", vector.alias("v")).agg(F.count(F.lit(1)).alias("copies"))
    return per_vector.groupBy("dataset_id").agg(
        F.sum("copies").cast("long").alias("points"),
        F.count(F.lit(1)).alias("distinct_vectors"),
        F.sum(F.when(F.col("copies") > 1, F.col("copies")).otherwise(0)).cast("long").alias("duplicated_points"),
        F.max("copies").cast("long").alias("max_copies"),
    )


def approx_distinct_points(spark: SparkSession, base_dir: str, rsd: float = 0.005) -> DataFrame:
    """Per data set: exact valid points and a HyperLogLog++ estimate of distinct vectors.

    The estimate keeps one fixed-size sketch per data set (no grouping by
    vector), with a relative standard error of ``rsd``.
    """
    t = Tables(spark, base_dir)
    pts = _read(t.point_lines, t.point_sets)
    agg = pts.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.approx_count_distinct(F.xxhash64(_normalised()), rsd).alias("_est"),
    )
    return agg.select(
        "dataset_id",
        "points",
        F.least(F.col("points"), F.greatest(F.col("_est"), F.lit(1))).cast("long").alias("approx_distinct"),
    )


def _write_sets(lines: DataFrame, out_dir: str) -> None:
    """Write ``(dataset_id, value)`` as text, one folder per data set; folders of other sets stay."""
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dataset_id").text(out_dir)


def write_points_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each data set's valid points as lossless text under ``dataset_id=<id>``; returns lines and files.

    Only the data sets written are replaced; other folders under ``out_dir`` stay.
    """
    t = Tables(spark, base_dir)
    out_dir = out_dir or work_dir(spark, "points-text")
    lines = _read(t.point_lines, t.point_sets).select("dataset_id", format_vector(F.col("features")).alias("value"))
    # Lines are counted as they are written. The counts are exact, as no valid line is outside the catalog and all its sets are tracked.
    sets = max(1, t.point_sets.count())
    written = Observation()
    _write_sets(lines.observe(written, F.expr(f"approx_top_k(dataset_id, {sets}, {sets})").alias("points")), out_dir)
    points = local_frame(spark, written.get["points"], "dataset_id BIGINT, points BIGINT")
    # Only the names of the files are listed, not what is in them.
    files = spark.read.format("binaryFile").load(f"{out_dir}/dataset_id=*/*").select(
        F.regexp_extract("path", "/dataset_id=([^/]+)/", 1).cast("long").alias("dataset_id"), "path")
    return points.join(files, "dataset_id").groupBy("dataset_id", "points").agg(F.count("path").alias("files"))


def _write_generated(df: DataFrame, out_dir: str) -> None:
    _write_sets(df.select("dataset_id", format_vector(F.col("features")).alias("value")), out_dir)


def generate_uniform_point_sets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stand-in data for every uniform catalog entry, written as text; ``(dataset_id, point_id, features)``.

    The catalog has one row per data set (a fixed, small table), so one range
    per entry is unioned.
    """
    t = Tables(spark, base_dir)
    cat = (
        t.point_sets.filter(
            (F.col("kind") == "uniform")
            & F.col("declared_points").isNotNull()
            & F.col("dim").isNotNull()
            & F.col("value_scale").isNotNull()
        )
        .select("dataset_id", "declared_points", "dim", "value_scale", "generator_seed")
        .collect()
    )
    parts = [
        generate_uniform(spark, r["declared_points"], r["dim"], r["generator_seed"] or 0, r["value_scale"]).select(
            F.lit(r["dataset_id"]).cast("long").alias("dataset_id"), "point_id", "features"
        )
        for r in cat
    ]
    if not parts:
        return local_frame(spark, [], "dataset_id BIGINT, point_id BIGINT, features ARRAY<DOUBLE>")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    _write_generated(out, out_dir or work_dir(spark, "uniform-sets"))
    return out


def generate_disc_point_sets(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stand-in data for every discs catalog entry: ``floor(declared / 3)`` points per disc, written as text."""
    t = Tables(spark, base_dir)
    cat = (
        t.point_sets.filter((F.col("kind") == "discs") & F.col("declared_points").isNotNull())
        .select("dataset_id", "declared_points", "generator_seed")
        .collect()
    )
    parts = [
        generate_discs(spark, r["declared_points"] // 3, r["generator_seed"] or 0).select(
            F.lit(r["dataset_id"]).cast("long").alias("dataset_id"), "point_id", "true_cluster", "features"
        )
        for r in cat
    ]
    if not parts:
        return local_frame(spark, [], "dataset_id BIGINT, point_id BIGINT, true_cluster INT, features ARRAY<DOUBLE>")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    _write_generated(out, out_dir or work_dir(spark, "disc-sets"))
    return out


# Reference SQL (DuckDB): per catalog data set, line counts by outcome, files and re-delivered lines.
QUALITY_REPORT_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL}),
keyed AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, line_no) AS copies FROM c
),
agg AS (
    SELECT dataset_id, count(*) AS lines,
           count(*) FILTER (WHERE reason IS NULL) AS valid,
           count(*) FILTER (WHERE reason = 'blank') AS blank,
           count(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
           count(*) FILTER (WHERE reason = 'non_finite') AS non_finite,
           count(*) FILTER (WHERE reason = 'wrong_dim') AS wrong_dim,
           count(DISTINCT file_name) AS files,
           count(*) FILTER (WHERE copies > 1) AS redelivered_lines,
           min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
    FROM keyed GROUP BY dataset_id
)
SELECT ps.dataset_id, ps.name,
       coalesce(lines, 0) AS lines, coalesce(valid, 0) AS valid, coalesce(blank, 0) AS blank,
       coalesce(bad_number, 0) AS bad_number, coalesce(non_finite, 0) AS non_finite,
       coalesce(wrong_dim, 0) AS wrong_dim, coalesce(files, 0) AS files,
       coalesce(redelivered_lines, 0) AS redelivered_lines, first_loaded, last_loaded
FROM point_sets ps LEFT JOIN agg ON ps.dataset_id = agg.dataset_id
"""

# Reference SQL: per data set, points, distinct vectors, repeated points and the most copies.
DUPLICATE_POINTS_SQL = f"""
WITH v AS (
    SELECT dataset_id, list_transform(features, lambda x: x + 0.0) AS vec, count(*) AS copies
    FROM ({VALID_POINTS_SQL}) GROUP BY ALL
)
SELECT dataset_id, sum(copies)::BIGINT AS points, count(*) AS distinct_vectors,
       coalesce(sum(copies) FILTER (WHERE copies > 1), 0)::BIGINT AS duplicated_points,
       max(copies)::BIGINT AS max_copies
FROM v GROUP BY dataset_id
"""

# Reference SQL: per data set and position, count, min, max, mean and out-of-range values.
POINT_SET_PROFILE_SQL = f"""
WITH e AS (
    SELECT dataset_id, generate_subscripts(features, 1) - 1 AS pos, unnest(features) AS value
    FROM ({VALID_POINTS_SQL})
)
SELECT e.dataset_id, CAST(pos AS INTEGER) AS pos, count(*) AS points, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value,
       CASE WHEN any_value(ps.kind) = 'uniform'
            THEN count(*) FILTER (WHERE value < 0 OR value >= ps.value_scale) END AS out_of_range
FROM e JOIN point_sets ps ON e.dataset_id = ps.dataset_id
GROUP BY e.dataset_id, pos
"""
