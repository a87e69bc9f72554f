import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointcluster.llm import language_model as lm


def rows_made_up_for_the_test():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(80)]
    weights = [1 / (i + 1) for i in range(80)]
    rows = [(i, " ".join(w.title() if rng.random() < 0.1 else w for w in rng.choices(words, weights, k=rng.randint(0, 150))), "x")
            for i in range(200)]
    return rows + [(300, None, "y"), (301, "", None), (302, "new\tWORDS\n été", "z"), (303, rows[0][1], ""), (303, rows[0][1], ""),
                   (None, "ab ab", "")]


@pytest.mark.parametrize("common", [1 << 17, 32])
def test_word_counts_equal_plain_counting(spark, monkeypatch, common):
    monkeypatch.setattr(lm, "COMMON_WORDS", common)
    rows = rows_made_up_for_the_test()
    scored = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, score string"),
                            F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True)))
    tokens = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()) + [None] for _, t, _ in rows]
    counts = Counter(w for (d, _, _), own in zip(rows, tokens) if d is None or d % 5 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    wanted = sorted((d or -1, len(own), sum(counts[w] > 0 for w in own), total,
                     round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own), 6))
                    for (d, _, _), own in zip(rows, tokens))
    found = sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6))
                   for r in scored.collect())
    assert found == wanted


def test_scores_are_probabilities_and_learn(spark):
    rows = rows_made_up_for_the_test()
    scored = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, score string"), F.col("doc_id") % 5 != 0)
    unseen = {r["doc_id"]: r["score"] for r in scored.collect() if r["doc_id"] in range(0, 200, 5)}
    octets = sum(len(rows[d][1]) + 1 for d in unseen)
    assert -sum(unseen.values()) * math.log2(10) / octets < 3.0, "eight letters and a space take over 3 bits unlearned"


def test_the_mixer_learns_from_every_training_text(spark, monkeypatch):
    met, merge = [], lm.Mixer.merge
    monkeypatch.setattr(lm.Mixer, "merge", lambda self, lessons: (met.append((self.tree, lessons)), merge(self, lessons)))
    # Texts made up for the test; one is longer than a block.
    texts = [t for _, t, _ in rows_made_up_for_the_test()] + ["abc " * (lm.BLOCK // 3)]
    lm.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), F.lit(True))
    (tree, lessons), = met
    octets = np.frombuffer(b"".join((t or "").encode() + bytes([lm.END]) for t in texts), np.uint8)
    assert sum(np.frombuffer(tries, "<i8").sum() for tries in lessons["tries"]) == tree.depth[octets].sum()


def test_long_texts_score_alike_in_pieces(monkeypatch):
    # A text made up for the test, with one word longer than a piece.
    text = " ".join(t or "" for _, t, _ in rows_made_up_for_the_test()) + " " + "x" * 3000 + "\tend of\n the text  "
    tables = np.random.default_rng(0).integers(-60, 60, (lm.PREDICTORS, lm.CONTEXTS * 256)).astype(np.int8)
    model = lm.Mixer(lm.Tree(np.arange(256)), tables)
    model.ready()
    results = []
    for block in (1 << 20, 1000, 50):
        monkeypatch.setattr(lm, "BLOCK", block)
        parts = list(lm.blocks([text, None, "short"]))
        score, words = np.zeros(3), Counter()
        for part in parts:
            np.add.at(score, part.text, model.score(part))
            hashes, piece = part.words()
            words.update(zip(part.text[piece].tolist(), hashes.tolist()))
        results.append((len(parts), score, words))
    assert results[0][0] == 1 < results[1][0] < results[2][0]
    for _, score, words in results[1:]:
        assert np.allclose(score, results[0][1]) and words == results[0][2]


def test_chances_of_all_next_bytes_sum_to_one():
    tree = lm.Tree(np.arange(256))
    tables = np.random.default_rng(0).integers(-60, 60, (lm.PREDICTORS, lm.CONTEXTS * 256)).astype(np.int8)
    model = lm.Mixer(tree, tables)
    model.ready()
    context = [np.full(256, 256 * i) for i in range(lm.PREDICTORS)]
    (step, seen, begins), = tree.decisions(np.arange(256), context, model.tables)
    for i, votes in enumerate(seen):
        assert np.array_equal(votes, model.tables[i, 256 * i + (step >> 1)])
    mixed = np.clip(sum(votes.astype(int) for votes in seen), -lm.REACH, lm.REACH) + lm.REACH
    chance = np.add.reduceat(model.refined[step >> 1, mixed, step & 1], begins)
    assert abs(np.exp(chance).sum() - 1) < 1e-6


def test_texts_score_alike_alone_and_together(monkeypatch):
    # Texts made up for the test; some fill several stretches, some share one.
    texts = ["", "a", "some words " * 40, None, "b" * 7, "more of them, " * 9]
    model = lm.Mixer(lm.Tree(np.arange(256)), np.random.default_rng(0).integers(-60, 60, (lm.PREDICTORS, lm.CONTEXTS * 256)).astype(np.int8))
    model.ready()
    alone = [model.score(part)[0] for text in texts for part in lm.blocks([text])]
    for stretch in (1, 8, 1 << 12):
        monkeypatch.setattr(lm, "STRETCH", stretch)
        (together,) = lm.blocks(texts)
        assert np.allclose(model.score(together), alone)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(docs, F.lit(True)).count() == 0
