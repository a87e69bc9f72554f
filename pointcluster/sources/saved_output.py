"""Model files saved by earlier runs, read from their text lines.

Lines of one ``(run_id, folder)`` are taken in ``(file_name, line_no)`` order.
A line that, trimmed, ends with a comma continues on the next line of the same
file, so wrapped centroids are joined first. A centroid whose fields are all
``NaN`` is an empty cluster and is dropped before numbering; the others are
numbered 0, 1, 2, ... in file order. A centroid with any field that is not a
finite plain decimal is ``bad`` and keeps its number with no values.

Windows are partitioned by run, folder and file: each holds one saved model,
a handful of lines, so no partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcluster.functions.decimals import all_plain, any_infinite, split_fields, to_doubles

MEANS_FOLDERS = ("sampled-means", "intermediate-means", "final-means")
WHITE_SPACE = " \t\r\n\x0b\x0c"


def saved_pieces(run_output_lines: DataFrame, folders=MEANS_FOLDERS) -> DataFrame:
    """Joined centroid texts: ``(run_id, folder, file_name, first_line, text, empty, ok, centroid)``.

    Copies of a line (same run, folder, file and line number) count once.
    """
    lines = (
        run_output_lines.filter(F.col("folder").isin(list(folders)))
        .select("run_id", "folder", "file_name", "line_no", "line")
        .dropDuplicates(["run_id", "folder", "file_name", "line_no"])
        .withColumn("_text", F.btrim("line", F.lit(WHITE_SPACE)))
    )
    in_file = Window.partitionBy("run_id", "folder", "file_name").orderBy("line_no")
    continues = F.col("_text").endswith(",")
    starts = F.coalesce(~F.lag(continues).over(in_file), F.lit(True)).cast("int")
    lines = lines.withColumn("_piece", F.sum(starts).over(in_file.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = lines.groupBy("run_id", "folder", "file_name", "_piece").agg(
        F.min("line_no").alias("first_line"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "_text"))), lambda s: s["_text"]), ""
        ).alias("text"),
    )
    fields = split_fields(F.col("text"), WHITE_SPACE)
    values = to_doubles(fields)
    pieces = pieces.withColumn("_fields", fields).withColumn("_values", values)
    pieces = pieces.withColumn("empty", F.forall("_fields", lambda f: F.lower(f) == F.lit("nan")))
    pieces = pieces.withColumn("ok", all_plain(F.col("_fields")) & ~any_infinite(F.col("_values")))
    pieces = pieces.withColumn("centroid", F.when(F.col("ok"), F.col("_values")))
    return pieces.drop("_fields", "_values", "_piece")


def read_saved_centroids(run_output_lines: DataFrame, folders=MEANS_FOLDERS) -> DataFrame:
    """Numbered saved centroids: ``(run_id, folder, cluster_id, centroid, dim, status)``."""
    pieces = saved_pieces(run_output_lines, folders).filter(~F.col("empty"))
    order = Window.partitionBy("run_id", "folder").orderBy("file_name", "first_line")
    return pieces.select(
        "run_id",
        "folder",
        (F.row_number().over(order) - 1).cast("int").alias("cluster_id"),
        "centroid",
        F.size("centroid").cast("int").alias("dim"),
        F.when(F.col("ok"), F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
    ).withColumn("dim", F.when(F.col("status") == "ok", F.col("dim")))


def usable_models(centroids: DataFrame, catalog_dims: DataFrame, folder: str) -> DataFrame:
    """Runs whose ``folder`` holds at least one centroid, all ``ok`` and of the catalog dim.

    ``catalog_dims`` maps ``run_id`` to the catalog ``dim`` of its data set.
    Returns ``(run_id, centroids)``.
    """
    c = centroids.filter(F.col("folder") == folder).join(catalog_dims, "run_id")
    agg = c.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("centroids"),
        F.count_if((F.col("status") != "ok") | (F.col("dim") != F.col("catalog_dim"))).alias("_unusable"),
    )
    return agg.filter(F.col("_unusable") == 0).select("run_id", "centroids")


def model_rows(centroids: DataFrame, key: str = "run_id") -> DataFrame:
    """One row per model: ``(key, model)`` with ``model`` an id-sorted ``array<struct<cluster_id, centroid>>``.

    A model is k centroids, held whole by every task that labels points with it.
    """
    return centroids.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("cluster_id").cast("int").alias("cluster_id"), "centroid"))).alias(
            "model"
        )
    )


# Reference SQL (DuckDB): every saved means file as numbered centroids.
SAVED_CENTROIDS_SQL = r"""
WITH l AS (
    SELECT DISTINCT ON (run_id, folder, file_name, line_no) run_id, folder, file_name, line_no,
           trim(line, chr(32) || chr(9) || chr(13) || chr(10) || chr(11) || chr(12)) AS txt
    FROM run_output_lines
    WHERE folder IN ('sampled-means', 'intermediate-means', 'final-means')
), s AS (
    SELECT *, CASE WHEN coalesce(lag(txt) OVER w LIKE '%,', false) THEN 0 ELSE 1 END AS start
    FROM l WINDOW w AS (PARTITION BY run_id, folder, file_name ORDER BY line_no)
), p AS (
    SELECT *, sum(start) OVER (PARTITION BY run_id, folder, file_name ORDER BY line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS piece
    FROM s
), j AS (
    SELECT run_id, folder, file_name, piece, min(line_no) AS first_line, string_agg(txt, '' ORDER BY line_no) AS text
    FROM p GROUP BY run_id, folder, file_name, piece
), f AS (
    SELECT *, list_transform(string_split(text, ','),
                             lambda x: trim(x, chr(32) || chr(9) || chr(13) || chr(10) || chr(11) || chr(12))) AS fields
    FROM j
), c AS (
    SELECT *,
           list_aggregate(list_transform(fields, lambda x: lower(x) = 'nan'), 'bool_and') AS empty,
           list_aggregate(list_transform(fields,
               lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')), 'bool_and') AS plain,
           list_transform(fields, lambda x: try_cast(x AS DOUBLE)) AS vals
    FROM f
), g AS (
    SELECT *, plain AND NOT list_aggregate(list_transform(vals, lambda v: isinf(v)), 'bool_or') AS good FROM c
)
SELECT run_id, folder,
       CAST(row_number() OVER (PARTITION BY run_id, folder ORDER BY file_name, first_line) - 1 AS INTEGER) AS cluster_id,
       CASE WHEN good THEN vals END AS centroid,
       CAST(CASE WHEN good THEN len(vals) END AS INTEGER) AS dim,
       CASE WHEN good THEN 'ok' ELSE 'bad' END AS status
FROM g WHERE NOT empty
"""
