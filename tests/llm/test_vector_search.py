import numpy as np
import pytest

from pointcluster.llm import segments
from pointcluster.llm.exact_search import nearest_by_score
from pointcluster.llm.hard_negatives import mine_hard_negatives
from pointcluster.llm.segments import fixed_point

SCHEMA = "vec_id long, label int, embedding array<double>, id string, score int"


def odd_rows():
    """Clustered vectors with ties and copies, and unusable rows made up for the test."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 22))
    rows = []
    for i in rng.permutation(400).tolist():
        group = int(rng.integers(5))
        rows.append((i, None if i % 41 == 0 else group % 3, (centres[group] + rng.normal(0, 0.5, 22)).round(1).tolist()))
    rows += [(1000 + i, i % 3, rows[i % 4][2]) for i in range(60)]
    rows += [(2000, 1, None), (2010, 1, []), (2020, 1, [float("nan")] * 22), (2030, 2, [1.0, None]), (2040, 1, [1.0, 2.0]),
             (2050, 1, [3.0, 4.0]), (2060, 2, [2.0, 1.0]), (None, 1, [1.0] * 22), (2070, 0, [float("inf")] * 22),
             (2080, 0, [0.0] * 22), (2090, 0, [-2e7] * 22), rows[0]]
    return [(i, label, vector, "text", 7) for i, label, vector in rows]


def whole(rows):
    """Usable rows by id: label and whole vector."""
    return {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v, *_ in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all()}


def ranked(rows, i, keep):
    """Scores with the other rows of equal length that ``keep`` accepts, best first."""
    mine = rows[i][1]
    scores = [(-sum(a * b for a, b in zip(mine, v)), j) for j, (label, v) in rows.items() if j != i and len(v) == len(mine)]
    return [(j, -s) for s, j in sorted(scores) if keep(rows[j][0], -s)]


@pytest.mark.parametrize("widths, pairs", [((16, 4, 2), 1 << 21), ((5, 1), 300)])
def test_search_equals_full_comparison(spark, monkeypatch, widths, pairs):
    monkeypatch.setattr(segments, "WIDTHS", widths)
    monkeypatch.setattr(segments, "PAIRS", pairs)
    rows = odd_rows()
    vectors = fixed_point(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding")
    found = nearest_by_score(vectors, vectors.filter("id % 10 = 0"), 5).collect()
    plain = whole(rows)
    expected = {(i, n, j, s) for i in plain if i % 10 == 0 for n, (j, s) in enumerate(ranked(plain, i, lambda *_: True)[:5], 1)}
    assert sorted(map(tuple, found)) == sorted(expected)


def test_negatives_equal_full_comparison(spark):
    rows = odd_rows()
    vectors = fixed_point(spark.createDataFrame(rows, SCHEMA), "vec_id", "embedding", "label")
    found = mine_hard_negatives(vectors, vectors.filter("id % 10 = 0"), positives=3, negatives=4).collect()
    plain, expected = whole(rows), []
    for i, (label, _) in plain.items():
        if i % 10 == 0 and label is not None:
            for positive, score in ranked(plain, i, lambda other, _: other == label)[:3]:
                near = ranked(plain, i, lambda other, s: other not in (None, label) and 30 * score <= 100 * s <= 90 * score)
                expected += [(i, positive, n, j, score, s) for n, (j, s) in enumerate(near[:4], 1)]
    assert len(expected) > 100
    assert sorted(map(tuple, found)) == sorted(expected)


def test_empty_tables(spark):
    nothing = fixed_point(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", "label")
    assert nearest_by_score(nothing, nothing, 5).count() == 0
    assert mine_hard_negatives(nothing, nothing).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-99, 99, (2, 50, 23))
    for width in (16, 4, 2, 1):
        (m, s), (n, t) = segments.summaries(a, width), segments.summaries(b, width)
        exact = a @ b.T
        assert (m @ n.T - s @ t.T <= exact + 1e-6).all()
        assert (exact <= m @ n.T + s @ t.T + 1e-6).all()
