import random
import zlib

from pointcluster.llm.sharding import shard_by_size


def check(found, docs, shards):
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in found) == sorted(
        (str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in docs)
    slots = {s: [] for s in range(shards)}
    sizes = dict.fromkeys(range(shards), 0)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    return sizes


def test_near_equal_shards_with_a_hot_text_and_long_texts(spark):
    rng = random.Random(8)
    docs = [(i, "é" * int(rng.lognormvariate(4, 1)), "x") for i in range(3000)]
    # A third of the rows are copies of one text, and a few texts are very long.
    docs += [(10_000 + i, "the same text again and again", "x") for i in range(1500)]
    docs += [(20_000 + i, "long" * 2000, None) for i in range(8)]
    found = shard_by_size(spark.createDataFrame(docs, "doc_id long, text string, shard string"), 16).collect()
    sizes = check(found, docs, 16)
    assert max(sizes.values()) < 1.05 * min(sizes.values())


def test_odd_rows(spark):
    schema = "doc_id long, text string, size string"
    docs = [(1, None, ""), (1, None, ""), (None, "", ""), (2, "a", None), (2, "b", None)]
    check(shard_by_size(spark.createDataFrame(docs, schema), 4).collect(), docs, 4)
    assert shard_by_size(spark.createDataFrame([], schema), 4).count() == 0
