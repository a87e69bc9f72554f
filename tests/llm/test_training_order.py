import glob

import numpy as np
import pytest

from pointcluster.llm import training_order as order


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 4097])
def test_permutation_uses_every_slot_once(size):
    slots = order.permute(np.arange(size), size, key=7)
    assert sorted(slots.tolist()) == list(range(size))
    if size >= 1000:
        assert (slots != order.permute(np.arange(size), size, key=8)).mean() > 0.9
        assert abs(np.corrcoef(np.arange(size), slots)[0, 1]) < 0.1


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(order, "PIECE", 40)
    length, shard_rows = 16, 5
    texts = {i: f"Text number {i}, naïve  words\n\n and more. " * (i % 7) for i in range(60)}
    rows = [(i, t, "x") for i, t in texts.items()] + [(100, None, None), (None, "no id here", "y")]
    folder, ranks = f"{scratch}/shards", order.read_ranks()
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(3)
    index = {r["slot"]: r for r in order.write_training_shards(docs, folder, ranks, length, shard_rows).collect()}
    assert sorted(index) == list(range(len(index)))

    found = {}
    for shard in {r["shard"] for r in index.values()}:
        [file] = glob.glob(f"{folder}/shard={shard}/part-*")
        rows = order.read_shard(file, length)
        assert (order.read_shard(file, length, 1) == rows[1:]).all()
        found |= {shard * shard_rows + place: row for place, row in enumerate(rows)}
    assert sorted(found) == sorted(index)

    encoding = order._encoding(ranks)
    end = encoding.n_vocab
    whole = [t for t in texts.values() if t] + ["no id here"]
    assert sum(int((row != end).sum()) for row in found.values()) == sum(len(encoding.encode_ordinary(t)) for t in whole)
    for slot, row in found.items():
        parts = encoding.decode_bytes([int(t) for t in row if t != end])
        assert len(parts) and set(index[slot]["doc_ids"]) <= {*texts, None}
        # Every stretch between two ends is text of one of the sequence's documents.
        for stretch in np.split(row, np.flatnonzero(row == end)):
            text = encoding.decode_bytes([int(t) for t in stretch if t != end])
            assert any(text in (texts.get(d) or "no id here").encode() for d in index[slot]["doc_ids"])


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([(1, "")], "doc_id long, text string")
    assert order.write_training_shards(docs, f"{scratch}/none", order.read_ranks()).count() == 0
