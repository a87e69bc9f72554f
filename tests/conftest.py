import os

import pytest

from pointcluster.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, app="pointcluster-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


@pytest.fixture()
def odd_points(spark, tmp_path):
    """A folder of two small tables, made up for the tests, with repeated, missing and broken values."""
    folder = str(tmp_path / "odd_points")
    sets = [(1, "uniform", 2, 10.0), (2, "custom", 1, None), (3, None, 1, 5.0), (4, "uniform", 1, None), (5, "custom", 3, None),
            (6, "uniform", 1, 2.0), (6, "uniform", 1, 2.0)]
    spark.createDataFrame(sets, "dataset_id BIGINT, kind STRING, dim INT, value_scale DOUBLE").write.parquet(f"{folder}/point_sets.parquet")
    lines = [(1, "1,2"), (1, "1,2"), (1, "-3,10"), (1, " 4 ,5e0"), (1, "1"), (1, "x,1"), (1, None), (2, "-0.0"), (2, "1e999"), (2, ""),
             (3, "7"), (4, "8"), (5, " "), (6, "3"), (9, "1"), (None, "1")]
    rows = [(i, d, "made-up.txt", i, line) for i, (d, line) in enumerate(lines)]
    rows.append(rows[0])
    spark.createDataFrame(rows, "point_id BIGINT, dataset_id BIGINT, file_name STRING, line_no BIGINT, line STRING").write.parquet(
        f"{folder}/point_lines.parquet")
    return folder
