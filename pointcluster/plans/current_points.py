"""One table of current points, in which a file delivered again replaces its earlier lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.session import work_dir
from pointcluster.sources.point_lines import CLASSIFIED_LINES_SQL, classify_point_lines
from pointcluster.sources.tables import Tables
from pointcluster.sources.versioned import current_version, write_next_version

PLACE = ["dataset_id", "file_name", "line_no"]


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per place in a file, its latest delivery: the greatest ``loaded_at``, then the greatest ``point_id``."""
    rest = F.struct("loaded_at", "point_id", "features")
    newest = F.max_by(rest, F.struct("loaded_at", "point_id")).alias("newest")
    return deliveries.groupBy(*PLACE).agg(newest).select(*PLACE, "newest.*")


def merge_deliveries(spark: SparkSession, table_dir: str, point_lines: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Merge delivered lines into the table at ``table_dir`` and return the current points.

    The table also keeps, without features, places whose latest delivery is invalid. So portions may
    come in any order, and the same rows again change nothing.
    """
    new = classify_point_lines(point_lines, point_sets).select(*PLACE, "loaded_at", "point_id", "features")
    current, version = current_version(spark, table_dir)
    merged = latest_deliveries(new if current is None else current.unionByName(new))
    return write_next_version(table_dir, merged, version).filter("features IS NOT NULL").select(
        *PLACE, "point_id", "loaded_at", "features")


def current_points(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """All delivered lines merged into the table of current points, one row per point."""
    t = Tables(spark, base_dir)
    return merge_deliveries(spark, table_dir or work_dir(spark, "current-points"), t.point_lines, t.point_sets)


# Reference SQL (DuckDB): the valid ones of the latest deliveries.
CURRENT_POINTS_SQL = f"""
WITH classified AS ({CLASSIFIED_LINES_SQL}),
latest AS (
    SELECT DISTINCT ON (dataset_id, file_name, line_no) * FROM classified
    ORDER BY dataset_id, file_name, line_no, loaded_at DESC, point_id DESC
)
SELECT dataset_id, file_name, line_no, point_id, loaded_at, vals AS features FROM latest WHERE reason IS NULL
"""
