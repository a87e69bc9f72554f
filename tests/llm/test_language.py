import random

from pointcluster.llm import language

# Words of two languages; the texts are made up from them for the test.
WORDS = {"en": "the of and river house walk with green from stone they bring water night there which",
         "de": "der und die haus fluss gehen mit grün vom stein sie bringen wasser nacht dort welche"}


def rows(count, seed):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(WORDS[lang].split(), k=rng.randint(8, 120))), lang)
            for i, lang in enumerate(rng.choices(["en", "de"], k=count))]


def test_held_out_accuracy(spark):
    model = language.fit_languages(spark.createDataFrame(rows(300, 1), "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame(rows(200, 2), "doc_id long, text string, lang string")
    found = language.identify(unseen, model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 198
    assert all(0 <= r["lang_score"] <= 1 for r in found)
    assert sum(r["lang_accepted"] for r in found) >= 195


def test_same_model_however_the_table_is_partitioned(spark):
    docs = spark.createDataFrame(rows(120, 3), "doc_id long, text string, lang string")
    one, two = language.fit_languages(docs.coalesce(1)), language.fit_languages(docs.repartition(5))
    assert (one.weights == two.weights).all() and one.least_score == two.least_score


def test_odd_texts_and_clashing_names(spark):
    docs = [(1, None, "en"), (2, "", None), (3, "12 34 !", "de"), (None, "the river", "en"), (4, "the " * 100_000, None)]
    odd = spark.createDataFrame(docs, "doc_id long, text string, lang_pred string")
    model = language.fit_languages(spark.createDataFrame(rows(100, 1), "doc_id long, text string, lang string"))
    found = {r["doc_id"]: (r["lang_pred"], r["lang_accepted"]) for r in language.identify(odd, model).collect()}
    assert found == {1: ("und", False), 2: ("und", False), 3: ("und", False), None: ("en", True), 4: ("en", True)}
    unlabelled = language.fit_languages(spark.createDataFrame([(1, "x", None)], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in language.identify(odd, unlabelled).collect()} == {"und"}


def test_marks_alone_are_no_letters():
    assert not language.bucket_counts("\u0301 \u0308\u0301 12").any()
    assert language.bucket_counts("e\u0301").any()
