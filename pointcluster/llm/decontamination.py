"""Find test items inside training documents, exact or edited.

Word n-grams of the test items are the seeds, so short that every copy similar
enough still holds one unchanged. A seed counts for every item that has it, as a
copy may keep only what many items share. Where a document holds a seed and
around it enough of the item's words, the passage is aligned with the item word
by word (Smith-Waterman, but over the whole item, so that changes near its ends
cost no more than others), and the share of the item's words that the alignment
finds again is the similarity.

Documents are read once and never shuffled. Items travel to the executors in
batches of bounded size, one scan column each, so their number has no limit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.frames import stored, without
from pointcluster.sources.tables import load_table

WORD = re.compile(r"\w+")
#: Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: The longest seeds; those of most items are shorter.
SEED_WORDS = 5
#: A lone word is no test item: it stands in documents that never saw the test.
LEAST_WORDS = 2
#: Characters of test items in one batch.
BATCH_CHARS = 8 << 20

LEAKS = "array<struct<item_id: long, similarity: double, passage: string>>"


def align(item: list[str], passage: list[str]) -> tuple[int, int, int]:
    """Words of ``item`` found again by the best alignment of all of it, and where in ``passage`` that starts and ends."""
    above = [(0, 0, j) for j in range(len(passage) + 1)]
    for word in item:
        row = [(above[0][0] - 1, 0, 0)]
        for j, other in enumerate(passage):
            score, same, start = above[j]
            cell = (score + 2, same + 1, start) if word == other else (score - 1, same, start)
            for score, same, start in (above[j + 1], row[j]):
                if score - 1 > cell[0]:
                    cell = (score - 1, same, start)
            row.append(cell)
        above = row
    end = max(range(len(above)), key=lambda j: above[j][0])
    return (above[end][1], above[end][2], end) if above[end][1] else (0, 0, 0)


def seed_words(words: int, least: float) -> int:
    """The longest run of words that survives in every copy of an item of ``words`` words with at least ``least`` similarity."""
    changed = int(words * (1 - least) + 1e-9)
    return min(SEED_WORDS, -(-(words - changed) // (changed + 1)))


class ItemIndex:
    """An automaton over the seeds of a batch of items."""

    def __init__(self, items: tuple[tuple[int, str], ...], least: float):
        self.least = least
        owners = defaultdict(list)
        for item, text in items:
            owners[plain(text)].append(item)
        self.items = [(ids, text.split()) for text, ids in owners.items() if len(text.split()) >= LEAST_WORDS]
        places = defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            size = seed_words(len(words), least)
            for after in range(size, len(words) + 1):
                places[f" {' '.join(words[after - size:after])} "].append((number, after))
        self.seeds = ahocorasick.Automaton()
        for seed, found in places.items():
            self.seeds.add_word(seed, found)
        self.seeds.make_automaton()

    def leaks(self, text: str | None) -> list[dict]:
        """The items of which ``text`` holds a passage that is similar enough, each with its best passage."""
        if not len(self.seeds):
            return []
        text = plain(text)
        tried, found, written, passed, before = set(), {}, None, 0, 0
        for end, used in self.seeds.iter(text):
            written = written or text.split()
            before += text.count(" ", passed, end)
            passed = end
            for number, after in used:
                ids, words = self.items[number]
                # Seeds of one copy put its start at most as many words apart as were changed.
                changed = int(len(words) * (1 - self.least) + 1e-9)
                start, slack = before - after, max(len(words) // 2, 2 * changed)
                if (place := (number, start // (changed + 1))) in tried:
                    continue
                tried.add(place)
                if start >= 0 and written[start:start + len(words)] == words:
                    similarity, passage = 1.0, words
                else:
                    near = written[max(0, start - slack):start + len(words) + slack]
                    if sum(map(set(near).__contains__, words)) / len(words) < self.least:
                        continue
                    same, first, last = align(words, near)
                    similarity, passage = same / len(words), near[first:last]
                if similarity >= self.least:
                    for item in ids:
                        if similarity > found.get(item, {"similarity": 0})["similarity"]:
                            found[item] = {"item_id": item, "similarity": similarity, "passage": " ".join(passage)}
        return [found[item] for item in sorted(found)]


def plain(text: str | None) -> str:
    """Lower-case words with a space before, between and after them; without spaces in the script, each letter is a word."""
    text = (text or "").lower()
    if not text.isascii() and UNSPACED.search(text):
        text = UNSPACED.sub(r" \g<0> ", text)
    return f" {' '.join(WORD.findall(text))} "


@lru_cache(maxsize=1)
def _index(items: tuple[tuple[int, str], ...], least: float) -> ItemIndex:
    return ItemIndex(items, least)


def _batches(items: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    batch, size = [], 0
    for row in items.toLocalIterator():
        batch.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BATCH_CHARS:
            yield tuple(batch)
            batch, size = [], 0
    if batch:
        yield tuple(batch)


def _search(items: Broadcast, least: float):
    @F.pandas_udf(LEAKS)
    def search(texts: pd.Series) -> pd.Series:
        index = _index(items.value, least)
        return pd.Series([index.leaks(text) for text in texts], dtype=object)

    return search


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, text_col: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: item_id, similarity and passage of every test item found in the text.

    ``items`` has ``item_id`` and ``text``. Copies are found with any words changed,
    dropped or added, as long as these are at most ``1 - least`` of the item's
    words. Items without an id or with fewer than two words are left out; items
    that share an id count as one. In scripts without spaces each letter counts
    as a word. Case and punctuation make no difference. Null and
    empty texts have no leaks, and a column named ``leaks`` is replaced.
    """
    usable = items.select("item_id", "text").filter("item_id IS NOT NULL AND text IS NOT NULL").orderBy("item_id", "text")
    kept = without(docs, "leaks")
    found = kept.withColumn("leaks", F.array().cast(LEAKS))
    context = docs.sparkSession.sparkContext
    for number, batch in enumerate(_batches(usable)):
        # One batch per pass over the texts, so that a worker builds one index at a time, and each one once.
        found = stored(found, "leaks-so-far") if number else found
        more = _search(context.broadcast(batch), least)(F.col(text_col))
        found = found.withColumn("leaks", F.concat("leaks", more))
    return found


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per document and test item that it contains, with the passage."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, load_table(spark, base_dir, "benchmark")).select("doc_id", F.inline("leaks"))


def drop_leaked_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that contain no test item."""
    return find_leaks(docs, load_table(spark, base_dir, "benchmark")).filter(F.size("leaks") == 0).select(*docs.columns)
