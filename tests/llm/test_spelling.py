import random

from pointcluster.llm import spelling
from pointcluster.llm.spelling import frequent_words, group_variants, one_edit_apart, text_words


def edits(word, letters):
    """Every string one edit away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def grouped(counts):
    """The expected rows, by looking up all edits of every word."""
    letters = {c for w in counts for c in w}
    near = {w: sorted(edits(w, letters) & counts.keys(), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: o[0] if o and counts[o[0]] >= 2 * counts[w] else None for w, o in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_words(size):
    """Random words, misspelt ones among them, made up for the test."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdexyzé÷Z中", k=rng.randint(1, 9))) for _ in range(size)]
    words += ["".join(w[:i] + rng.choice(["", "a", w[i]]) + w[i + 1:]) for w in words for i in [rng.randrange(len(w))]]
    counts = {w: int(2 ** rng.uniform(1, 12)) for w in words}
    return counts | {"": 5}


def test_equals_all_edits(spark, monkeypatch):
    counts = made_up_words(700)
    frame = spark.createDataFrame([(w, n, "extra") for w, n in counts.items()] + [(None, 3, "extra")], "word string, n long, counts string")
    for most in (1 << 15, 40):
        monkeypatch.setattr(spelling, "TRIE_WORDS", most)
        assert set(map(tuple, group_variants(frame).collect())) == grouped(counts)


def test_chains_and_ties(spark):
    counts = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "aaaac": 6, "zzzzz": 5}
    rows = {r["word"]: r for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert (rows["aaaaa"]["form"], rows["aaaaa"]["root"], rows["aaaaa"]["n_near"]) == ("aaaab", "abbbb", 2)
    assert (rows["zzzzz"]["form"], rows["zzzzz"]["root"], rows["zzzzz"]["n_near"]) == (None, "zzzzz", 0)


def test_very_long_words(spark):
    long = "x" * 30000
    counts = {long: 4, long[1:]: 9, long[1:] + "y": 20}
    rows = {r["word"]: (r["form"], r["n_near"]) for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert rows == {long: (long[1:] + "y", 2), long[1:]: (long[1:] + "y", 2), long[1:] + "y": (None, 2)}


def test_words_of_texts(spark):
    texts = [(1, "Hello, HELLO hello-world"), (2, "ÉCOLE école École2École"), (3, None), (4, ""), (5, "naïve " * 20000)]
    words = text_words(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {(r["word"], r["n"]) for r in frequent_words(words).collect()} == {("hello", 3), ("naïve", 20000), ("École", 3)}


def test_empty_table(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_one_edit():
    assert one_edit_apart("abc", "abd") and one_edit_apart("abc", "ac") and one_edit_apart("abc", "abcd") and one_edit_apart("", "a")
    assert not one_edit_apart("abc", "abc") and not one_edit_apart("abc", "acb") and not one_edit_apart("abc", "a")
