"""Merging into stored tables: order of arrival, empty and interrupted merges."""

import datetime as dt

from pointcluster.plans.current_points import merge_deliveries
from pointcluster.plans.runs import REGISTRY_COLUMNS, upsert_registry
from pointcluster.plans.timing import clean_timing, merge_timing
from pointcluster.sources.tables import load_table
from pointcluster.sources.versioned import current_version, write_next_version


def rows(df):
    return sorted(map(str, df.collect()))


def test_current_points_in_portions_of_any_order(spark, data_dir, scratch):
    for sf in ("sf0.001", "odd"):
        lines, sets = (load_table(spark, f"{data_dir}/{sf}", n) for n in ("point_lines", "point_sets"))
        whole = rows(merge_deliveries(spark, f"{scratch}/{sf}-whole", lines, sets))
        for part in (2, 0, 1, 1):
            merged = merge_deliveries(spark, f"{scratch}/{sf}-parts", lines.filter(f"point_id % 3 = {part}"), sets)
        assert rows(merged) == whole


def test_a_first_merge_without_rows(spark, scratch):
    schema = "request_id BIGINT, cluster_id INT, run_id BIGINT, attempt INT, centroid ARRAY<DOUBLE>"
    none, one = spark.createDataFrame([], schema), spark.createDataFrame([(1, 0, 7, 1, [1.0])], schema)
    assert upsert_registry(spark, f"{scratch}/registry", none).count() == 0
    assert rows(upsert_registry(spark, f"{scratch}/registry", one)) == rows(one.select(*REGISTRY_COLUMNS))


def test_rows_of_an_interrupted_write_are_not_read(spark, scratch):
    table = f"{scratch}/table"
    assert current_version(spark, table) == (None, None)
    write_next_version(table, spark.range(3), None)
    spark.range(9).write.parquet(f"{table}/rows/unannounced")
    current, version = current_version(spark, table)
    assert (current.count(), version) == (3, 1)


def test_the_latest_timing_record_wins(spark, data_dir):
    schema = load_table(spark, f"{data_dir}/sf0.001", "timing_records").schema
    record = {"session_id": 1, "source_file": "result_spark_partial.json", "position": 0, "engine": "spark", "numberOfPoints": 1000,
              "numberOfDimensions": 3, "numberOfClusters": 7, "repetition": 1}

    def delivered(ms, day):
        row = record | {"executionTime": ms, "file_modified_at": dt.datetime(2026, 1, day)}
        return clean_timing(spark.createDataFrame([tuple(row[f.name] for f in schema)], schema))

    for first, second in ((delivered(900, 1), delivered(500, 2)), (delivered(500, 2), delivered(900, 1))):
        assert merge_timing(first, second).first()["executionTime"] == 500
