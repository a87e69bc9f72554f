import random

import pytest

from pointcluster.llm import decontamination
from pointcluster.llm.decontamination import ItemIndex, align, find_leaks

# Test items and documents made up for the test.
ITEM = "Which of these seven rivers flows north through the old town before it reaches the cold sea, and why?"
WORDS = ITEM.split()


def leaks(spark, docs, items, **options):
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string, leaks string"),
                       spark.createDataFrame(items, "item_id long, text string"), **options)
    return {r["doc_id"]: [(x["item_id"], round(x["similarity"], 2)) for x in r["leaks"]] for r in found.collect()}


def test_copies_edited_copies_and_clean_texts(spark):
    edited = WORDS.copy()
    edited[8], edited[15] = "ancient", "warm"
    shorter = WORDS[:9] + WORDS[10:]
    rng = random.Random(3)
    filler = " ".join(rng.choices("lorem ipsum dolor sit amet consectetur".split(), k=3000))
    docs = [(1, filler + " " + ITEM.upper() + " " + filler, None), (2, " ".join(["so", *edited, "end"]), ""), (3, " ".join(shorter), ""),
            (4, filler, ""), (5, " ".join(WORDS[:8]), ""), (6, None, ""), (7, "", "")]
    found = leaks(spark, docs, [(9, ITEM), (8, "too short"), (7, None), (None, ITEM)])
    assert found == {1: [(9, 1.0)], 2: [(9, 0.89)], 3: [(9, 0.95)], 4: [], 5: [], 6: [], 7: []}
    assert leaks(spark, docs[:1], []) == {1: []}


@pytest.mark.parametrize("size", [5, 6, 10, 15, 20, 43])
def test_every_copy_at_the_threshold_is_found(size):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(size)]
    index = ItemIndex(((1, " ".join(words)),), 0.8)
    for at in [range(4, size, 5), *(rng.sample(range(1, size - 1), size // 5) for _ in range(40))]:
        copy = ["changed" if i in at else w for i, w in enumerate(words)]
        assert [x["item_id"] for x in index.leaks(" ".join(["so", *copy, "end"]))] == [1], copy


def test_short_items_and_scripts_without_spaces(spark):
    docs = [(1, "we ask: who wrote Hamlet? nobody", ""), (2, "他问这条河流向哪一片大海呢然后走了", ""), (3, "who wrote it", "")]
    found = leaks(spark, docs, [(1, "Who wrote Hamlet?"), (2, "这条河流向哪一个大海呢?"), (3, "who")])
    assert found == {1: [(1, 1.0)], 2: [(2, 0.91)], 3: []}


def test_items_that_share_all_their_seeds(spark):
    found = leaks(spark, [(1, ITEM, "")], [(i, ITEM) for i in range(20)])
    assert found == {1: [(i, 1.0) for i in range(20)]}


def test_batches_of_items_are_searched_one_by_one(spark, monkeypatch):
    items = [(i, f"{ITEM} number {i} of many") for i in range(6)]
    docs = spark.createDataFrame([(1, f"so {items[4][1]} end", "x"), (2, None, "y")], "doc_id long, text string, leaks string")
    table = spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.find_leaks(docs, table).orderBy("doc_id").collect()
    monkeypatch.setattr(decontamination, "BATCH_CHARS", 2 * len(items[0][1]))
    found = decontamination.find_leaks(docs, table)
    assert found.orderBy("doc_id").collect() == whole and len(whole[0]["leaks"]) == 6 and whole[1]["leaks"] == []
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_items_of_one_template():
    items = tuple((i, f"{' '.join(WORDS[:10])} name{i} {' '.join(WORDS[10:])}") for i in range(20))
    copy = items[7][1].replace("name7", "another")
    assert [x["item_id"] for x in ItemIndex(items, 0.8).leaks(copy)] == list(range(20))


def test_alignment():
    assert align("a b c d".split(), "x a b y c d z".split()) == (4, 1, 6)
    assert align("a b".split(), "x y".split()) == (0, 0, 0)
    assert align("a b c".split(), []) == (0, 0, 0)
