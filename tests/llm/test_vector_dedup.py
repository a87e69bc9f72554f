import numpy as np
import pytest

from pointcluster.llm import vector_dedup


def brute_force(vectors, threshold=0.9):
    """Links and smallest reachable id by comparing all pairs."""
    ids = [i for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors if i in ids}
    near = {i: [j for j in ids if j != i and len(unit[j]) == len(unit[i]) and unit[i] @ unit[j] >= threshold] for i in ids}
    first = {i: i for i, _ in vectors}
    changed = True
    while changed:
        changed = False
        for i in ids:
            least = min([first[i], *(first[j] for j in near[i])])
            changed |= least < first[i]
            first[i] = least
    return {i: (len(near.get(i, [])), first[i]) for i, _ in vectors}


@pytest.mark.parametrize("block_rows", [4096, 20])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_dedup, "BUCKET_ROWS", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    rows = [(int(i), (centres[rng.integers(12)] * rng.uniform(0.5, 2) + rng.normal(0, 0.25, 24)).tolist()) for i in rng.permutation(300)]
    rows += [(400 + i, rows[0][1]) for i in range(30)]
    # Odd vectors made up for the test.
    rows += [(500, None), (501, [0.0] * 24), (502, [float("nan")] * 24), (503, [None, 1.0]), (504, []), (505, [1.0, 2.0]),
             (506, [1.0, 2.1]), (507, [float("inf"), 1.0])]
    found = vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == brute_force(rows)


def test_empty_table(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_estimates_miss_no_link():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(400, 64))
    b = a + rng.normal(0, 0.45, a.shape)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    found = set(zip(*map(np.ndarray.tolist, vector_dedup.near_pairs(a, b, 0.9))))
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(a @ b.T >= 0.9))))
