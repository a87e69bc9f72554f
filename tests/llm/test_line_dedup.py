import random

from pointcluster.llm.line_dedup import delete_repeated_lines


def brute_force(docs, min_words):
    """Positions of written lines covered by a run of enough words that also stands earlier."""
    lines = {d: [x for x in (t or "").split("\n") if x.strip(" ")] for d, t in docs}
    runs = {}
    for d in sorted(lines):
        own = lines[d]
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                if sum(len(x.split(" ")) for x in own[i:j]) >= min_words:
                    runs.setdefault(tuple(own[i:j]), []).append((d, i))
    gone = {d: set() for d in lines}
    for run, places in runs.items():
        for d, i in places[1:]:
            gone[d].update(range(i, i + len(run)))
    return {d: "\n".join(x for i, x in enumerate(lines[d]) if i not in gone[d]) if gone[d] else t for d, t in docs}


def test_equals_brute_force(spark):
    rng = random.Random(5)
    # Lines made up for the test: a few of them, so that runs of every length repeat.
    pool = [" ".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(12)] + ["", " "]
    docs = [(d, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 12)))) for d in range(60)]
    run = [f"x{i} y" for i in range(9)]
    docs += [(100, "\n".join(["first", *run, "end"])), (101, "\n".join(run[1:8])), (102, "\n".join([*run, "", *run])),
             (103, None), (104, "")]
    found = delete_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), 10).collect()
    assert {r["doc_id"]: r["text"] for r in found} == brute_force(docs, 10)


def test_words_are_counted_whatever_separates_them(spark):
    # Texts made up for the test: 100 words between tabs, 76 letters without spaces, and 20 indented words.
    tabs = "\n".join("\t".join(f"w{i}x{j}" for j in range(5)) for i in range(20))
    letters = "\n".join(f"这条河流向哪一片大海在古老的城市北边{end}" for end in "一二三四")
    indented = "\n".join(f"        w{i}" for i in range(20))
    docs = [(2 * i + j, text) for i, text in enumerate((tabs, letters, indented)) for j in range(2)]
    found = delete_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["lines_removed"] for r in found} == {0: 0, 1: 20, 2: 0, 3: 4, 4: 0, 5: 0}


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    docs = [(1, long, "a"), (1, long, "a"), (None, long + "\nrest", None), (2, long, "b"), (3, None, "c")]
    found = delete_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string, lines_removed string"))
    rows = sorted(((r["doc_id"] or 0, r["text"], r["lines_removed"]) for r in found.collect()), key=str)
    # A missing id sorts first, so its copy is the one that stays; rows 1 are one document.
    assert rows == [(0, long + "\nrest", 0), (1, "", 1), (1, "", 1), (2, "", 1), (3, None, 0)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert delete_repeated_lines(empty).count() == 0
