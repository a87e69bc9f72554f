import random

import numpy as np
import pytest

from pointcluster.llm import bwt, passage_dedup


def brute_force(docs):
    """Remaining bytes and removed runs by looking every 50-byte string up."""
    first = {}
    texts = [(2**63 if d is None else d, (t or "").encode()) for d, t in docs]
    for d, t in sorted(texts):
        for i in range(len(t) - 49):
            first.setdefault(t[i:i + 50], d)
    out = []
    for d, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 49):
            if first[t[i:i + 50]] < d:
                gone[i:i + 50] = b"\1" * 50
        out.append((len(t), bytes(b for b, g in zip(t, gone) if not g), sum(a > b for a, b in zip(gone, b"\0" + gone))))
    return out


@pytest.mark.parametrize("group_bytes", [8 << 20, 3000])
def test_equals_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(passage_dedup, "GROUP_BYTES", group_bytes)
    rng = random.Random(9)
    # Texts made up for the test from a few passages, cut and joined at random, and some periodic ones.
    pool = ["".join(rng.choices("abcdé fgh", k=rng.randint(20, 200))) for _ in range(25)]
    docs = []
    for d in range(120):
        pieces = [p[rng.randint(0, 9):len(p) - rng.randint(0, 9)] for p in rng.choices(pool, k=rng.randint(0, 4))]
        docs.append((d, "".join(x + rng.choice(["", "-", f"<{rng.random()}>"]) for x in pieces)))
    docs += [(200, "ab" * 60), (201, "ab" * 200), (202, "a" * 49), (203, "a" * 50), (204, "xa" + "a" * 50), (205, None),
             (206, docs[5][1]), (206, docs[5][1]), (None, docs[5][1])]
    found = passage_dedup.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    rows = [(r["n_bytes"], bytes(r["kept"]), len(r["removed"])) for r in sorted(found, key=key)]
    assert rows == [x for _, x in sorted(zip(docs, brute_force(docs)), key=lambda p: key(p[0]))]


def test_texts_whose_hashes_agree_in_half_their_bits(spark):
    opening = "The same opening of more than a hundred bytes, which the second of these two texts has to lose as it is copied from the first: "
    docs = [(1, opening + "21565"), (2, opening + "51928")]
    found = passage_dedup.remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == {1: docs[0][1].encode(), 2: b"51928"}


def test_long_texts_in_blocks(monkeypatch):
    text = np.random.default_rng(1).integers(97, 123, 5000).astype(np.uint8)
    whole = passage_dedup.anchors(text)
    monkeypatch.setattr(passage_dedup, "BLOCK", 700)
    blocks = passage_dedup.anchors(text)
    starts = lambda runs: np.repeat(runs[0], runs[2])
    assert (starts(whole) == starts(blocks)).all() and len(starts(whole)) == 5000 - 49


def test_intervals_of_merged_transforms():
    rng = np.random.default_rng(0)
    for _ in range(40):
        strings = [bytes(rng.integers(97, 100, rng.integers(0, 14)).astype(np.uint8)) for _ in range(rng.integers(2, 9))]
        depth = int(rng.integers(1, 7))
        numbers = bwt.shared_intervals(np.frombuffer(b"".join(strings), np.uint8), np.array(list(map(len, strings))), depth)
        suffixes = [s[i:i + depth] if len(s) - i >= depth else (k, i) for k, s in enumerate(strings) for i in range(len(s))]
        assert len(set(zip(suffixes, numbers.tolist()))) == len(set(suffixes)) == len(set(numbers.tolist()))
