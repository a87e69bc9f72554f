"""Spelling variants: frequent words one letter apart, found with frequency-vector tries.

A word's frequency vector counts its letters by group. One inserted, deleted or
replaced letter changes that vector by at most one surplus and one deficit. A trie
arranges words by their successive counts; a depth-first search follows, at each
level, the child with the query's own count and, while the budget of one surplus
and one deficit lasts, those with one more and one less. Words at the leaves it
reaches are compared letter by letter.

The upper levels of the trie are the key by which words are dealt to tasks, and
each word is sent to every such branch its budget can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcluster.llm.cells import search_cells
from pointcluster.llm.frames import stored

#: Latin letters, with and without accents.
LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Groups of letters whose counts make a word's frequency vector; what is in no group counts as one more.
GROUPS = ["".join(c for c in map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]) if ord(c) % 12 == g) for g in range(12)]
#: Words of one task's trie.
TRIE_WORDS = 1 << 15
#: Words that a node of the trie holds before it gets children.
LEAF_WORDS = 48
#: Pairs of words that are compared at once.
PAIRS = 1 << 17
#: Words up to this length are compared in whole arrays.
SHORT = 24


def text_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, word)`` for every run of Latin letters in every text, with A to Z lower-cased."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]+"), F.lit(0))
    return documents.select(id_col, F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def frequent_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``(word, n)``: the distinct words of that length and number of occurrences."""
    return words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


def letter_counts(word: Column) -> Column:
    """The frequency vector of ``word``."""
    size = F.length(word)
    groups = [size - F.length(F.translate(word, letters, "")) for letters in GROUPS]
    return F.array(*groups, size - sum(groups[1:], groups[0]))


def budgets(levels: int) -> list[tuple[int, ...]]:
    """The changes of a vector's first ``levels`` counts with at most one surplus and one deficit."""
    return [c for c in product((0, 1, -1), repeat=levels) if c.count(1) <= 1 and c.count(-1) <= 1]


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class Words:
    """Words as rows of letters, forwards and backwards, so that many pairs are compared at once."""

    def __init__(self, words: list[str]):
        self.words = words
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        short = np.flatnonzero(self.sizes <= SHORT)
        letters = np.frombuffer("".join(words[i] for i in short.tolist()).encode("utf-32-le"), np.uint32)
        sizes = self.sizes[short]
        row = np.repeat(short, sizes)
        column = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.forwards = np.zeros((len(words), SHORT), np.uint32)
        self.forwards[row, column] = letters
        self.backwards = np.zeros((len(words), SHORT), np.uint32)
        self.backwards[row, column] = letters[np.arange(len(letters)) + np.repeat(sizes, sizes) - 1 - 2 * column]
        # The first and the last two letters, each as one number.
        self.head, self.tail = (np.ascontiguousarray(side[:, :2]).view(np.uint64)[:, 0] for side in (self.forwards, self.backwards))

    def one_edit_from(self, rows: np.ndarray, others: Words, columns: np.ndarray) -> np.ndarray:
        """For each pair of ``rows`` and ``columns``, whether the two words are one edit apart."""
        mine, theirs = self.sizes[rows], others.sizes[columns]
        longest = np.maximum(mine, theirs)
        apart = np.zeros(len(rows), bool)
        # In words of four letters or more, one edit spares the first two letters or the last two.
        likely = (self.head[rows] == others.head[columns]) | (self.tail[rows] == others.tail[columns]) | (longest < 4)
        at = np.flatnonzero(likely & (np.abs(mine - theirs) <= 1) & (longest <= SHORT))
        same = self.forwards[rows[at]] == others.forwards[columns[at]]
        ahead = same.argmin(1)
        differ = ~same[np.arange(len(at)), ahead]
        at, ahead = at[differ], ahead[differ]
        behind = (self.backwards[rows[at]] == others.backwards[columns[at]]).argmin(1)
        # What the words share at both ends leaves at most one letter of the longer one.
        apart[at] = ahead + behind >= longest[at] - 1
        for i in np.flatnonzero(longest > SHORT).tolist():
            apart[i] = one_edit_apart(self.words[rows[i]], others.words[columns[i]])
        return apart


class Trie:
    """Words ``(counts, word, n)`` in nodes keyed by successive letter counts; leaves hold positions of words."""

    def __init__(self, table: pa.Table):
        self.counts = _matrix(table)
        words = table.column("word").to_pylist()
        self.words, self.n = Words(words), table.column("n").to_numpy()
        self.rank = np.empty(len(words), np.int64)
        self.rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
        self.root = self._node(np.arange(len(words)), 0)

    def _node(self, rows: np.ndarray, depth: int) -> dict | np.ndarray:
        if len(rows) <= LEAF_WORDS or depth == self.counts.shape[1]:
            return rows
        counts = self.counts[rows, depth]
        return {value: self._node(rows[counts == value], depth + 1) for value in np.unique(counts).tolist()}

    def candidates(self, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Queries, by their row of ``counts``, and the words at the leaves within their budget, as pairs.

        The search goes depth first, taking along at each node all queries that can still afford it.
        """
        nothing = np.zeros(len(counts), np.int8)
        todo = [(self.root, 0, np.arange(len(counts)), nothing, nothing)]
        while todo:
            node, depth, queries, surplus, deficit = todo.pop()
            if isinstance(node, np.ndarray):
                yield np.repeat(queries, len(node)), np.tile(node, len(queries))
                continue
            own = counts[queries, depth]
            for value, child in node.items():
                more, fewer = surplus + (own == value - 1), deficit + (own == value + 1)
                fits = (np.abs(own - value) <= 1) & (more <= 1) & (fewer <= 1)
                if fits.any():
                    todo.append((child, depth + 1, queries[fits], more[fits], fewer[fits]))

    def near(self, table: pa.Table) -> Iterator[pa.RecordBatch]:
        """``(word, n_near, form, form_n)`` for each query with words of the trie one edit away."""
        queries, found = Words(table.column("word").to_pylist()), []
        for parts in _gathered(self.candidates(_matrix(table))):
            rows, columns = map(np.concatenate, zip(*parts))
            for start in range(0, len(rows), PAIRS):
                part = slice(start, start + PAIRS)
                near = queries.one_edit_from(rows[part], self.words, columns[part])
                found.append((rows[part][near], columns[part][near]))
        if not found:
            return
        rows, columns = map(np.concatenate, zip(*found))
        order = np.lexsort((self.rank[columns], -self.n[columns], rows))
        asked, first, sizes = np.unique(rows[order], return_index=True, return_counts=True)
        best = columns[order][first]
        yield pa.record_batch({
            "word": pa.array([queries.words[i] for i in asked.tolist()], pa.string()), "n_near": pa.array(sizes.astype(np.int64)),
            "form": pa.array([self.words.words[i] for i in best.tolist()], pa.string()), "form_n": pa.array(self.n[best])})


def _matrix(table: pa.Table) -> np.ndarray:
    """The frequency vectors of a table's words."""
    return pa.concat_arrays(table.column("counts").chunks).flatten().to_numpy().reshape(len(table), -1)


def _gathered(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Lists of pairs that come to about ``PAIRS`` together."""
    parts, size = [], 0
    for part in pairs:
        parts.append(part)
        size += len(part[0])
        if size >= PAIRS:
            yield parts
            parts, size = [], 0
    if parts:
        yield parts


def find_near(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for words ``(word, n)`` with others one edit away.

    ``n_near`` counts those, ``form`` is the one of greatest ``n``, ties the first in code-point order.
    """
    entries = stored(words.select("word", "n", letter_counts(F.col("word")).alias("counts")), "letter-counts")
    size = entries.count()
    levels = min(len(GROUPS), max(1, math.ceil(math.log(max(size / TRIE_WORDS, 1), 3)) + 1))

    def branch(change: tuple[int, ...]) -> Column:
        return F.xxhash64(*[F.get("counts", i) + d for i, d in enumerate(change)])

    # A branch with many words is dealt to several tries, and every query goes to all of them.
    dealt = entries.withColumn("branch", branch((0,) * levels))
    crowds = dealt.groupBy("branch").agg(F.ceil(F.count("*") / TRIE_WORDS).alias("tries"))

    def cell(part: Column) -> Column:
        return F.xxhash64("branch", part).bitwiseAND(F.lit((1 << 63) - 1))

    rows = dealt.join(crowds, "branch").select("word", "n", "counts", cell(F.pmod(F.xxhash64("word"), "tries")).alias("cell"))
    reached = F.array_distinct(F.array(*map(branch, budgets(levels))))
    queries = entries.withColumn("branch", F.explode(reached)).join(crowds, "branch").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tries") - 1))).select("word", "counts", cell(F.col("part")).alias("cell"))
    tasks = max(2 * words.sparkSession.sparkContext.defaultParallelism, -(-size // TRIE_WORDS))
    found = search_cells(rows, queries, Trie, Trie.near, "word string, n_near long, form string, form_n long", tasks)
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def last_forms(links: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``(word, form)`` from word to word ends.

    Every round doubles the steps taken, and a form is at least twice as frequent as its word, so a few
    rounds suffice.
    """
    links = stored(links.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "spelling-roots")
    while not links.filter("open").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), "spelling-roots")
    return links.select("word", "root")


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for distinct words ``(word, n)``.

    A word's ``form`` is the most frequent word one edit away (ties: the first in code-point order), if it
    is at least ``ratio`` (2 or more) times as frequent, else null. ``root`` is the word at the end of the
    chain of forms, the word itself without one. Rows with a null word are left out; other columns are
    ignored; an empty table gives an empty one.
    """
    words = stored(words.filter("word IS NOT NULL").select("word", "n"), "words")
    near = words.join(find_near(words), "word", "left")
    formed = F.col("form_n") >= ratio * F.col("n")
    forms = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(formed, F.col("form")).alias("form"),
                               F.when(formed, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = last_forms(forms.filter("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
