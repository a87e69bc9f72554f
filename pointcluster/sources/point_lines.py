"""Raw point lines: validation, parsing and the quarantine of bad lines.

A line is valid when its data set is in the catalog and, split at every
comma, every trimmed field is a plain decimal with a finite value and the
field count equals the catalog dimension. Invalid lines carry the first rule
they break, in this order: ``blank``, ``unknown_dataset``, ``bad_number``,
``non_finite``, ``wrong_dim``.

All of it is one narrow projection over the scan plus a broadcast of the
catalog, which has a fixed, small size (one row per data set), so lines are
never shuffled.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.functions.decimals import has_infinity, is_blank, is_plain_line, line_values
from pointcluster.sources.tables import spread

REASONS = ("blank", "unknown_dataset", "bad_number", "non_finite", "wrong_dim")


def classify_point_lines(point_lines: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Every line of ``point_lines`` plus ``reason`` (NULL when valid) and ``features`` (NULL when invalid).

    One regular expression checks the whole line; only lines that pass it are
    split and cast, so no field-by-field lambda runs on the hot path.
    """
    catalog = F.broadcast(point_sets.select("dataset_id", F.col("dim").alias("_catalog_dim")))
    df = spread(point_lines).join(catalog, "dataset_id", "left")
    line = F.col("line")
    df = df.withColumn("_plain", is_plain_line(line))
    df = df.withColumn("_values", F.when(F.col("_plain"), line_values(line)))
    reason = (
        F.when(is_blank(line), F.lit("blank"))
        .when(F.col("_catalog_dim").isNull(), F.lit("unknown_dataset"))
        .when(~F.col("_plain"), F.lit("bad_number"))
        .when(has_infinity(F.col("_values")), F.lit("non_finite"))
        .when(F.size("_values") != F.col("_catalog_dim"), F.lit("wrong_dim"))
    )
    features = F.when(reason.isNull(), F.col("_values"))
    # The outcome comes out of a one-element generator: a later filter on
    # ``reason`` cannot be inlined below it, so each line is parsed once.
    outcome = F.inline(F.array(F.struct(reason.alias("reason"), features.alias("features"))))
    return df.select(*point_lines.columns, outcome)


def read_points(point_lines: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Valid lines as ``(point_id, dataset_id, features)``; repeated lines each keep their row."""
    c = classify_point_lines(point_lines, point_sets)
    return c.filter(F.col("reason").isNull()).select("point_id", "dataset_id", "features")


def point_line_rejects(point_lines: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Invalid lines, quoted unchanged, with the first rule they break."""
    c = classify_point_lines(point_lines, point_sets)
    return c.filter(F.col("reason").isNotNull()).select(
        "point_id", "dataset_id", "file_name", "line_no", "line", "reason"
    )


def dataset_health(point_lines: DataFrame, point_sets: DataFrame, dataset_ids=None) -> DataFrame:
    """Per catalog data set with lines: ``lines``, ``valid`` and ``invalid`` counts (a partial aggregate).

    With ``dataset_ids`` only those sets are read (the filter reaches the scan).
    """
    if dataset_ids is not None:
        point_lines = point_lines.filter(F.col("dataset_id").isin(list(dataset_ids)))
    c = classify_point_lines(point_lines.select("dataset_id", "line"), point_sets)
    return c.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
    )


def clean_dataset_ids(point_lines: DataFrame, point_sets: DataFrame, dataset_ids=None) -> DataFrame:
    """Catalog data sets with at least one line and no invalid line: ``(dataset_id, valid)``."""
    h = dataset_health(point_lines, point_sets, dataset_ids)
    return h.filter((F.col("invalid") == 0) & (F.col("valid") > 0)).select("dataset_id", "valid")


@contextmanager
def clean_set_points(point_lines: DataFrame, point_sets: DataFrame, dataset_ids=None, keep=("point_id", "dataset_id", "features")):
    """Parse the lines of the given sets once; yield ``(clean, points)``.

    ``clean`` maps each set with valid points and no invalid line to its
    number of valid points; ``points`` holds the valid points of those sets
    only. The parsed lines are cached for the duration of the block, so the
    health check and the jobs that follow share one parse. Within a partition
    they lie by data set, so that jobs over a few sets skip the rest.
    """
    if dataset_ids is not None:
        point_lines = point_lines.filter(F.col("dataset_id").isin(list(dataset_ids)))
    extra = [c for c in keep if c not in ("features",)]
    parsed = classify_point_lines(point_lines.select(*{*extra, "dataset_id", "line"}), point_sets)
    parsed = parsed.select(*extra, "reason", "features").sortWithinPartitions("dataset_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        health = parsed.groupBy("dataset_id").agg(
            F.count_if(F.col("reason").isNull()).alias("valid"),
            F.count_if(F.col("reason").isNotNull()).alias("invalid"),
        )
        clean = {r["dataset_id"]: r["valid"] for r in health.collect() if r["invalid"] == 0 and r["valid"] > 0}
        points = parsed.filter(F.col("reason").isNull() & F.col("dataset_id").isin(list(clean))).select(*keep)
        yield clean, points
    finally:
        parsed.unpersist()


# Reference SQL (DuckDB, tables as views under their own names): every line
# of point_lines with its reason (NULL when valid) and its parsed values.
CLASSIFIED_LINES_SQL = r"""
WITH base AS (
    SELECT pl.point_id, pl.dataset_id, pl.file_name, pl.line_no, pl.line, pl.true_cluster, pl.loaded_at,
           ps.dim AS catalog_dim,
           list_transform(string_split(pl.line, ','),
                          lambda f: trim(f, chr(32) || chr(9) || chr(13) || chr(10))) AS fields
    FROM point_lines pl LEFT JOIN point_sets ps ON pl.dataset_id = ps.dataset_id
), parsed AS (
    SELECT *,
           list_transform(fields, lambda f: try_cast(f AS DOUBLE)) AS vals,
           list_aggregate(list_transform(fields,
               lambda f: regexp_full_match(f, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), 'bool_and') AS plain
    FROM base
)
SELECT point_id, dataset_id, file_name, line_no, line, true_cluster, loaded_at,
       CASE WHEN regexp_full_match(line, '[ \t\n\x0b\x0c\r]*') THEN 'blank'
            WHEN catalog_dim IS NULL THEN 'unknown_dataset'
            WHEN NOT plain THEN 'bad_number'
            WHEN list_aggregate(list_transform(vals, lambda v: isinf(v)), 'bool_or') THEN 'non_finite'
            WHEN len(fields) <> catalog_dim THEN 'wrong_dim' END AS reason,
       vals
FROM parsed
"""

# Reference SQL: the valid points.
VALID_POINTS_SQL = f"""
SELECT point_id, dataset_id, vals AS features FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NULL
"""

# Reference SQL: the quarantined lines with their reason.
REJECTED_LINES_SQL = f"""
SELECT point_id, dataset_id, file_name, line_no, line, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE reason IS NOT NULL
"""
