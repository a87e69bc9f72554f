import random

import numpy as np
import xxhash

from pointcluster.llm.bk_trees import Forest
from pointcluster.llm.components import connected_components
from pointcluster.llm.simhash import fingerprint, simhash_groups


def plain_fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(rows, near):
    first = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            first[i] = min(first[j] for j, b in rows if near(a, b))
    return first


def test_groups_equal_brute_force(spark):
    rng = random.Random(6)
    # Texts made up for the test: a few originals and copies with some words changed.
    originals = [rng.choices("one two three four five six seven eight nine ten".split(), k=200) for _ in range(6)]
    docs = []
    for i in range(70):
        words = list(rng.choice(originals))
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(200)] = "changed"
        docs.append((i, " ".join(words), "x"))
    docs += [(80, None, ""), (81, " \n", ""), (82, "One two", ""), (83, "one  TWO", ""), (84, "é", "")]
    found = simhash_groups(spark.createDataFrame(docs, "doc_id long, text string, code string")).collect()
    codes = [(i, plain_fingerprint(t)) for i, t, _ in docs]
    assert {r["doc_id"]: r["code"] % (1 << 64) for r in found} == dict(codes)
    wanted = smallest_reachable(codes, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {r["doc_id"]: r["component_id"] for r in found} == wanted
    assert len(set(wanted.values())) < 60


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert simhash_groups(spark.createDataFrame([], schema)).count() == 0
    found = simhash_groups(spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "x")], schema)).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in found) == [("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]


def test_shingles_in_parts(monkeypatch):
    from pointcluster.llm import simhash

    text = " ".join(str(i * i) for i in range(500))
    whole = fingerprint(text)
    monkeypatch.setattr(simhash, "SHINGLES", 37)
    assert fingerprint(text) == whole == plain_fingerprint(text)


def test_trees_find_the_groups_of_a_dense_shard():
    rng = np.random.default_rng(3)
    codes = np.unique(np.bitwise_xor(np.uint64(12345), np.uint64(1) << rng.integers(0, 64, (3000, 3)).astype(np.uint64)).ravel())
    rng.shuffle(codes)
    assert set(Forest(np.zeros(len(codes), np.int64), codes, 4).components()) == {0}


def test_components_of_long_paths_and_hubs(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    hub = [(0, i) for i in range(1, 50)] + [(200, 7), (200, 201)]
    edges = spark.createDataFrame(path + hub + [(5, 5), (0, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 0 for i in range(50)}, 200: 0, 201: 0}
