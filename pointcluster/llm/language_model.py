"""Score texts with a language model learned from the corpus: online logistic context mixing.

A byte is spelt as binary decisions down a Huffman tree. For each decision three
predictors, which see the last two bytes, the last four, and the word so far
with the byte before it, look up how it went before in that context; contexts share hashed tables of fixed size. A logistic
mixer adds their votes with weights chosen by the decision at hand, and a last
table refines the mixed probability by how such forecasts turned out.

The counts come from every training document. Tasks sum them up first, so
what travels grows with the distinct words and contexts, not with the text. The
mixer learns from all of them too: every task learns online, one block after
another, and the tasks' weights and forecasts are merged decision by decision.
A document is forecast with counts of the half of the corpus it is not in.

Beside the model's score stands that of a smoothed count of whole words. The
commonest words are known to every task; for the others, documents send their
hashes to where the counts are, and get sums back.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.frames import stored
from pointcluster.llm.language import held_out
from pointcluster.sources.tables import load_table

#: Bytes that the first predictors look back; the last one sees the word so far.
ORDERS = (2, 4)
PREDICTORS = 3
#: How many contexts each predictor's table tells apart.
CONTEXTS = 1 << 16
#: Counts of one kind that a task holds before it sums them up, and passes them on if most are distinct.
HELD_KEYS = 3 << 19
#: Ends a text and stands before one; it is no byte of UTF-8.
END = 255
#: Bytes of text handled at once. Longer texts are handled in pieces that end in white space.
BLOCK = 1 << 18
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Votes are kept in steps of 1/STEP of a logistic unit.
STEP = 12
REACH = 12 * STEP
#: Different forecasts of a decision.
FORECASTS = 2 * REACH + 1
#: Bytes whose decisions are looked up at once; the mixer corrects its weights after each such stretch.
STRETCH = 1 << 12
#: The decision that every byte begins with.
ROOT = 254
#: Words whose counts every task knows.
COMMON_WORDS = 1 << 17
#: Parts of the predictors' tables, and bytes of text whose words are counted in one part.
PARTS = 32
PART_BYTES = 64 << 20
#: Stands for the end of a text among the hashes of its words.
END_WORD = np.uint64(1)

#: Kinds of counts: words, what follows each context in either half of the documents, and bytes.
WORDS, GRAMS, OTHER_GRAMS, BYTES = 0, 1, 2, 3
FACTOR = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def total_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key once, ascending, with the sum of its counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first)


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key once, ascending, with how often it occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.r_[first, len(keys)])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Growing powers of an odd number, and their inverses."""
    return (np.cumprod(np.full(size, FACTOR, np.uint64)), np.cumprod(np.full(size, pow(FACTOR, -1, 1 << 64), np.uint64)))


class Piece(NamedTuple):
    """Part of a text: its bytes after the first ``lead`` ones, which belong to the piece before and are only looked back at."""

    text: int
    octets: bytes
    lead: int = 0
    last: bool = True


class Texts:
    """Pieces of texts as one array of bytes, each between ends, with the positions that are to be predicted."""

    def __init__(self, pieces: list[Piece]):
        gap = bytes([END]) * max(ORDERS)
        self.flat = np.frombuffer(gap + b"".join([p.octets + gap for p in pieces]), np.uint8)
        self.text, self.leads, last = (np.array(column, np.int64) for column in zip(*[(p.text, p.lead, p.last) for p in pieces]))
        self.sizes = np.fromiter((len(p.octets) for p in pieces), np.int64, len(pieces))
        self.starts = np.cumsum(self.sizes + len(gap)) - self.sizes
        self.last = last.astype(bool)

    def targets(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions of every piece's bytes and of its text's end; where each piece begins among them."""
        counts = self.sizes - self.leads + self.last
        begins = np.r_[0, np.cumsum(counts)]
        return np.arange(begins[-1]) + np.repeat(self.starts + self.leads - begins[:-1], counts), begins

    def contexts(self, at: np.ndarray) -> list[np.ndarray]:
        """For each predictor, its table row at every position, times 256."""
        mixed, out, back = np.zeros(len(self.flat), np.uint32), [], 0
        for order in ORDERS:
            while back < order:
                back += 1
                mixed[back:] = mixed[back:] * np.uint32(0x2C1B3C6D) + self.flat[:-back] + np.uint32(1)
            out.append((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x297A2D39))
        sums, inverse = self.sums()
        gap = (self.flat <= 32) | (self.flat == END)
        places = np.arange(len(gap))
        first = np.maximum.accumulate(np.where(gap, places, 0))
        word = (sums[:-1] - sums[first]) * inverse[first]
        word[1:][gap[:-1]] = LETTERS[self.flat[:-1][gap[:-1]]]
        out.append(((word ^ word >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32))
        return [(row >> np.uint32(16))[at].astype(np.int64) << 8 for row in out]

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Running sums of the letters' numbers times growing powers, and the inverse powers: any stretch's hash in two steps."""
        powers, inverse = _powers(1 << len(self.flat).bit_length())
        return np.r_[np.uint64(0), np.cumsum(LETTERS[self.flat] * powers[:len(self.flat)])], inverse[:len(self.flat)]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all lower-cased words and of one end per text, and the pieces they are in."""
        small = self.flat + ((self.flat >= 65) & (self.flat <= 90)).astype(np.uint8) * np.uint8(32)
        inside = ~((small == 32) | ((small >= 9) & (small <= 13)) | (small == END))
        for i in np.flatnonzero(self.leads).tolist():
            inside[self.starts[i]:self.starts[i] + self.leads[i]] = False
        edges = np.diff(inside.astype(np.int8))
        first, after = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
        powers, inverse = _powers(1 << len(small).bit_length())
        sums = np.r_[np.uint64(0), np.cumsum(LETTERS[small] * powers[:len(small)])]
        hashes = (sums[after] - sums[first]) * inverse[first]
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        hashes = np.maximum(hashes ^ hashes >> np.uint64(32), END_WORD + np.uint64(1))
        owner = np.searchsorted(self.starts, first, "right") - 1
        ends = np.flatnonzero(self.last)
        return np.r_[hashes, np.full(len(ends), END_WORD)], np.r_[owner, ends]


def pieces(number: int, octets: bytes) -> Iterator[Piece]:
    """A text in pieces of at most ``BLOCK`` bytes, longer only where a single word is.

    Every piece but the last ends in white space, so what is predicted and counted does not depend on the cuts.
    """
    begin = 0
    while len(octets) - begin > BLOCK:
        end = max(octets.rfind(space, begin, begin + BLOCK) for space in WHITE_SPACE) + 1
        if end == 0:
            later = [at for space in WHITE_SPACE if (at := octets.find(space, begin + BLOCK)) >= 0]
            if not later:
                break
            end = min(later) + 1
        lead = min(begin, max(ORDERS))
        yield Piece(number, octets[begin - lead:end], lead, False)
        begin = end
    lead = min(begin, max(ORDERS))
    yield Piece(number, octets[begin - lead:], lead)


def blocks(texts: Iterable[str | None]) -> Iterator[Texts]:
    """All texts in their order, about ``BLOCK`` bytes at a time."""
    held, size = [], 0
    for number, text in enumerate(texts):
        for piece in pieces(number, (text or "").encode("utf-8", "replace")):
            if held and size + len(piece.octets) > BLOCK:
                yield Texts(held)
                held, size = [], 0
            held.append(piece)
            size += len(piece.octets)
    if held:
        yield Texts(held)


class Tree:
    """A Huffman tree over bytes. ``path`` holds, byte after byte, twice the node of each decision plus the bit it takes."""

    def __init__(self, counts: np.ndarray):
        heap = [(int(c) + 1, i, (i,)) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        paths: list[list[int]] = [[] for _ in range(256)]
        self.under = np.zeros((256, 256, 2), np.float32)
        for node in range(255):
            (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, side in enumerate((left, right)):
                for symbol in side:
                    paths[symbol].append(2 * node + bit)
                    self.under[symbol, node, bit] = 1
            heapq.heappush(heap, (a + b, 256 + node, left + right))
        self.depth = np.array([len(p) for p in paths])
        self.first = np.cumsum(self.depth) - self.depth
        self.path = np.concatenate(paths)

    def decisions(self, symbols: np.ndarray, contexts: list[np.ndarray], tables: np.ndarray):
        """All decisions of ``STRETCH`` bytes at a time: steps of the path, the votes on them, and where each byte's begin.

        Each row is read once for all bytes before it is read for their decisions, which then find it in the processor's cache.
        """
        for start in range(0, len(symbols), STRETCH):
            some = slice(start, start + STRETCH)
            depth = self.depth[symbols[some]]
            begins = np.cumsum(depth) - depth
            owner = np.repeat(np.arange(len(depth)), depth)
            step = self.path[(self.first[symbols[some]] - begins).take(owner, mode="clip") + np.arange(len(owner))]
            node = step >> 1
            seen = []
            for table, context in zip(tables, contexts):
                rows = context[some]
                table.take(rows + ROOT, mode="wrap")
                seen.append(table.take(rows.take(owner, mode="clip") + node, mode="wrap"))
            yield step, seen, begins


def votes(counts: np.ndarray, tree: Tree) -> np.ndarray:
    """What rows of byte counts say about each decision, as a log-odds that shrinks when little was seen."""
    zero, one = counts @ tree.under[:, :, 0], counts @ tree.under[:, :, 1]
    return np.log((one + 0.05) / (zero + 0.05)) * ((one + zero) / (one + zero + 0.4))


class Mixer:
    """Weighted votes and the refining table. ``tables`` has a row per predictor: votes in steps."""

    def __init__(self, tree: Tree, tables: np.ndarray):
        self.tree, self.tables = tree, tables
        self.weights = np.full((256, PREDICTORS), 0.4, np.float32)
        self.refined = np.repeat(_log_chances()[None], 256, 0)

    def merge(self, lessons: pd.DataFrame) -> None:
        """Take over what was learned about each decision."""
        for node, weights, ones, tries in lessons[["node", "weights", "ones", "tries"]].itertuples(index=False):
            self.weights[node] = np.frombuffer(weights, "<f8")
            prior = np.exp(_log_chances()[:, 1]) * 20
            chance = np.clip((np.frombuffer(ones, "<i8") + prior) / (np.frombuffer(tries, "<i8") + 20), 1e-6, 1 - 1e-6)
            self.refined[node] = np.stack([np.log(1 - chance), np.log(chance)], 1)

    def ready(self) -> None:
        """Put the weights into the tables, so that scoring only adds votes up."""
        size = self.tables.shape[1]
        for i, table in enumerate(self.tables):
            for start in range(0, size, 1 << 20):
                part = table[start:start + (1 << 20)].reshape(-1, 256) * self.weights[:, i]
                table[start:start + (1 << 20)] = np.clip(np.rint(part), -127, 127).ravel()
        self.flat_refined = self.refined.transpose(0, 2, 1).astype(np.float32).ravel()

    def score(self, texts: Texts) -> np.ndarray:
        """The natural logarithm of each text's probability, its end included."""
        at, begins = texts.targets()
        total, done = np.zeros(len(begins) - 1), 0
        for step, seen, firsts in self.tree.decisions(texts.flat[at], texts.contexts(at), self.tables):
            mixed = seen[0].astype(np.int16)
            for vote in seen[1:]:
                mixed += vote
            np.clip(mixed, -REACH, REACH, out=mixed)
            gain = self.flat_refined[step * FORECASTS + (mixed + REACH)]
            # The texts that have a byte in this stretch, and where each begins in it.
            one, end = np.searchsorted(begins, [done, done + len(firsts) - 1], "right") - 1
            starts = firsts[np.maximum(begins[one:end + 1] - done, 0)]
            total[one:end + 1] += np.add.reduceat(gain, starts, dtype=np.float64)
            done += len(firsts)
        return total


class Lesson:
    """What one task learns: weights per decision, and how often each forecast was made and came true."""

    def __init__(self, tree: Tree):
        self.tree = tree
        self.weights = np.full((PREDICTORS, 256), 0.4, np.float32)
        #: Per node and bit, how often each forecast was made.
        self.met = np.zeros(512 * FORECASTS, np.int64)

    def learn(self, texts: Texts, tables: np.ndarray, rate: float = 0.01) -> None:
        """One pass over the texts' decisions: forecast a stretch, then correct the weights."""
        at, _ = texts.targets()
        chances = np.exp(_log_chances()[:, 1]).astype(np.float32)
        # What a forecast was off by, for either bit.
        errors = np.stack([-chances, 1 - chances]).ravel()
        forecasts = []
        for step, seen, _ in self.tree.decisions(texts.flat[at], texts.contexts(at), tables):
            node, bit = step >> 1, step & 1
            mixed = self.weights[0].take(node, mode="clip") * seen[0]
            for w, v in zip(self.weights[1:], seen[1:]):
                mixed += w.take(node, mode="clip") * v
            forecast = np.clip(np.rint(mixed), -REACH, REACH).astype(np.int64) + REACH
            forecasts.append(step * FORECASTS + forecast)
            error = errors[bit * FORECASTS + forecast]
            pace = rate / STEP / np.sqrt(1 + np.bincount(node, minlength=256))
            for w, v in zip(self.weights, seen):
                w += pace * np.bincount(node, error * v, 256)
        self.met += np.bincount(np.concatenate(forecasts), minlength=len(self.met))

    def rows(self) -> pd.DataFrame:
        """One row per decision that was met."""
        met = self.met.reshape(256, 2, FORECASTS)
        ones, tries = met[:, 1].copy(), met.sum(1)
        return pd.DataFrame([(n, self.weights[:, n].astype("<f8").tobytes(), ones[n].tobytes(), tries[n].tobytes())
                             for n in np.flatnonzero(tries.sum(1)).tolist()], columns=["node", "weights", "ones", "tries"])


def _learn(lent):
    """What the documents of a task teach, each half forecast with the counts of the other."""

    def run(batches):
        tree, tables = lent.value
        lesson = Lesson(tree)
        for docs in batches:
            for half, some in docs.groupby("half"):
                for texts in blocks(some["text"]):
                    lesson.learn(texts, tables[1 - half])
        yield lesson.rows()

    return run


def _merge_lessons(rows: pd.DataFrame) -> pd.DataFrame:
    """One decision's lessons as one: counts added up, and weights averaged by how often the decision was met."""
    weights, ones, tries = (np.stack([np.frombuffer(x, kind) for x in rows[c]])
                            for c, kind in (("weights", "<f8"), ("ones", "<i8"), ("tries", "<i8")))
    mean = np.average(weights, 0, tries.sum(1))
    return pd.DataFrame({"node": rows["node"].iloc[:1], "weights": [mean.tobytes()], "ones": [ones.sum(0).tobytes()],
                         "tries": [tries.sum(0).tobytes()]})


def _log_chances() -> np.ndarray:
    """For each mixed vote, the logarithms of the chances of 0 and of 1."""
    mixed = np.arange(-REACH, REACH + 1) / STEP
    return np.stack([-np.logaddexp(0, mixed), -np.logaddexp(0, -mixed)], 1)


def _packed(kind: int, keys: np.ndarray, counts: np.ndarray, part: np.ndarray, parts: int) -> pd.DataFrame:
    bounds = np.searchsorted(part[order := np.argsort(part, kind="stable")], np.arange(parts + 1))
    keys, counts = keys[order], counts[order]
    rows = [(kind, p, keys[a:b].tobytes(), counts[a:b].astype("<i8").tobytes())
            for p, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
    return pd.DataFrame(rows, columns=["kind", "part", "keys", "counts"])


def _gather(parts: int):
    """Counts of the words and of the bytes after each context, summed up within the task."""

    def run(batches):
        held, octets = {WORDS: [], GRAMS: [], OTHER_GRAMS: []}, np.zeros(256, np.int64)

        def pushed(kind: int, keys: np.ndarray) -> bool:
            held[kind].append(count_keys(keys))
            if sum(len(k) for k, _ in held[kind]) > HELD_KEYS:
                held[kind] = [total_by_key(*map(np.concatenate, zip(*held[kind])))]
            return len(held[kind][0][0]) > HELD_KEYS // 2

        def emptied(kind: int) -> pd.DataFrame:
            keys, counts = total_by_key(*map(np.concatenate, zip(*held[kind])))
            held[kind] = []
            if kind == WORDS:
                return _packed(kind, keys, counts, (keys % np.uint64(parts)).astype(np.int16 if parts < 1 << 15 else np.int64), parts)
            return _packed(kind, keys, counts, (keys // np.uint32(PREDICTORS * CONTEXTS * 256 // PARTS)).astype(np.int16), PARTS)

        for docs in batches:
            for half, some in docs.groupby("half"):
                for texts in blocks(some["text"]):
                    at, _ = texts.targets()
                    symbols = texts.flat[at]
                    octets += np.bincount(symbols, minlength=256)
                    grams = np.concatenate([(c + symbols).astype(np.uint32) + np.uint32(i * CONTEXTS * 256)
                                            for i, c in enumerate(texts.contexts(at))])
                    for kind, keys in ((WORDS, texts.words()[0]), (OTHER_GRAMS if half else GRAMS, grams)):
                        if pushed(kind, keys):
                            yield emptied(kind)
        for kind in held:
            if held[kind]:
                yield emptied(kind)
        yield pd.DataFrame({"kind": [BYTES], "part": 0, "keys": None, "counts": [octets.tobytes()]})

    return run


def _sum_words(parts: int):
    """One part of the words with their counts, and its commonest ones."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = total_by_key(np.frombuffer(b"".join(rows["keys"]), "<u8"), np.frombuffer(b"".join(rows["counts"]), "<i8"))
        top = np.argsort(-counts, kind="stable")[:max(1, COMMON_WORDS // parts)]
        return pd.DataFrame({"part": [int(rows["part"].iloc[0])], "keys": [keys.tobytes()], "counts": [counts.tobytes()],
                             "n": [int(counts.sum())], "v": [len(keys)],
                             "top_keys": [keys[top].tobytes()], "top_counts": [counts[top].tobytes()]})

    return run


def _vote_tables(tree: Tree):
    """One part of the predictors' tables: from either half of the documents, and from all."""
    size = PREDICTORS * CONTEXTS * 256 // PARTS

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part, halves = int(rows["part"].iloc[0]), np.zeros((2, size), np.float32)
        for counts, kind in zip(halves, (GRAMS, OTHER_GRAMS)):
            for keys, found in rows.loc[rows["kind"] == kind, ["keys", "counts"]].itertuples(index=False):
                counts[np.frombuffer(keys, "<u4").astype(np.int64) - part * size] += np.frombuffer(found, "<i8")
        out = {}
        for name, counts in (("half", halves[0]), ("other", halves[1]), ("table", halves[0] + halves[1])):
            steps = [np.clip(np.rint(votes(c, tree) * STEP), -127, 127).astype(np.int8)
                     for c in counts.reshape(-1, 2048, 256)]
            out[name] = [np.concatenate(steps).tobytes()]
        return pd.DataFrame({"part": [part], **out})

    return run


def _score(mixer, common, parts: int):
    """Per document, its score and what its common words add; other words go to where their counts are."""

    def run(batches):
        (keys, gains), model, row = common.value, mixer.value, TaskContext.get().partitionId() << 33
        for docs in batches:
            size = len(docs)
            rows = np.arange(row, row + size)
            row += size
            tokens, seen, base, score = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size), np.zeros(size)
            for texts in blocks(docs["text"]):
                np.add.at(score, texts.text, model.score(texts) / math.log(10))
                words, piece = texts.words()
                owner = texts.text[piece]
                place = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
                known = keys[place] == words if len(keys) else np.zeros(len(words), bool)
                tokens += np.bincount(owner, minlength=size)
                seen += np.bincount(owner[known], minlength=size)
                base += np.bincount(owner[known], gains[place[known]], size)
                words, owner = words[~known], owner[~known]
                part = (words % np.uint64(parts)).astype(np.int16 if parts < 1 << 15 else np.int64)
                order = np.argsort(part, kind="stable")
                found, begins = np.unique(part[order], return_index=True)
                yield pd.DataFrame([(p, rows[owner[order[a:b]]].tobytes(), None, words[order[a:b]].tobytes(), None, None, None)
                                    for p, a, b in zip(found.tolist(), begins, [*begins[1:], len(order)])],
                                   columns=["part", "row", "id", "tokens", "known", "base", "score"], dtype=object)
            if size:
                yield pd.DataFrame({"part": -1, "row": [rows.tobytes()], "id": [docs["id"].tolist()], "tokens": [tokens.tobytes()],
                                    "known": [seen.tobytes()], "base": [base.tobytes()], "score": [score.tobytes()]})

    return run


def _rare_words(counted: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """What the rarer words add to each document that has them."""
    keys = np.frombuffer(b"".join(counted["keys"]), "<u8")
    counts = np.frombuffer(b"".join(counted["counts"]), "<i8")
    out = []
    for rows, words in zip(asked["row"], asked["tokens"]):
        rows, words = np.frombuffer(rows, "<i8"), np.frombuffer(words, "<u8")
        place = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
        count = np.where(keys[place] == words, counts[place], 0) if len(keys) else np.zeros(len(words))
        own, at = np.unique(rows, return_inverse=True)
        out.append((own.tobytes(), np.bincount(at[count > 0], minlength=len(own)).tobytes(),
                    np.bincount(at, np.log10(count + 0.1)).tobytes(), int(own[0] >> 33)))
    return pd.DataFrame(out, columns=["row", "known", "base", "origin"])


def _add_up(docs: pd.DataFrame, rare: pd.DataFrame) -> pd.DataFrame:
    """The documents of one input partition with what all their words add."""
    rows = np.frombuffer(b"".join(docs["row"]), "<i8")
    own = {c: np.frombuffer(b"".join(docs[c]), kind).copy()
           for c, kind in (("tokens", "<i8"), ("known", "<i8"), ("base", "<f8"), ("score", "<f8"))}
    order = np.argsort(rows)
    at = order[np.searchsorted(rows[order], np.frombuffer(b"".join(rare["row"]), "<i8"))]
    np.add.at(own["known"], at, np.frombuffer(b"".join(rare["known"]), "<i8"))
    np.add.at(own["base"], at, np.frombuffer(b"".join(rare["base"]), "<f8"))
    ids = pd.array([None if pd.isna(i) else int(i) for part in docs["id"] for i in part], "Int64")
    return pd.DataFrame({"id": ids, "n_tokens": own["tokens"], "n_known": own["known"], "base": own["base"], "score": own["score"]})


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Counts and model come from the rows for which ``training`` holds. Scores are
    base-10 logarithms of the text's probability: by smoothed counts of
    lower-cased words with one end per text, and by the model over the text's
    bytes. Null texts count as empty and have an end only; repeated rows are
    learned from and scored as often as they come; other columns are ignored.
    Without training rows every text is scored by an untrained model.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), training.alias("learn"))
    learned = rows.filter("learn")
    total = learned.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # By text, so that a text is never forecast with the counts of its own copy.
    learned = learned.select("text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))
    word_parts = max(PARTS, math.ceil(total / PART_BYTES))

    gathered = stored(learned.mapInPandas(
        _gather(word_parts), "kind int, part long, keys binary, counts binary"), "corpus-counts")
    words = stored(gathered.filter(F.col("kind") == WORDS).groupBy("part").applyInPandas(
        _sum_words(word_parts), "part long, keys binary, counts binary, n long, v long, top_keys binary, top_counts binary"), "word-counts")
    parts = words.select("n", "v", "top_keys", "top_counts").collect()
    train_tokens, distinct = sum(r["n"] for r in parts), sum(r["v"] for r in parts)
    common, counts = total_by_key(np.frombuffer(b"".join(r["top_keys"] for r in parts), "<u8"),
                                  np.frombuffer(b"".join(r["top_counts"] for r in parts), "<i8"))

    octets = np.zeros(256, np.int64)
    for r in gathered.filter(F.col("kind") == BYTES).select("counts").toLocalIterator():
        octets += np.frombuffer(r["counts"], np.int64)
    tree = Tree(octets)
    tables = {name: np.zeros((PREDICTORS, CONTEXTS * 256), np.int8) for name in ("half", "other", "table")}
    for r in gathered.filter(F.col("kind").isin(GRAMS, OTHER_GRAMS)).groupBy("part").applyInPandas(
            _vote_tables(tree), "part long, half binary, other binary, table binary").toLocalIterator():
        for name, table in tables.items():
            size = table.size // PARTS
            table.reshape(-1)[r["part"] * size:(r["part"] + 1) * size] = np.frombuffer(r[name], np.int8)
    mixer = Mixer(tree, tables.pop("table"))
    context = spark.sparkContext
    lent = context.broadcast((tree, [tables.pop("half"), tables.pop("other")]))
    lesson = "node int, weights binary, ones binary, tries binary"
    mixer.merge(learned.mapInPandas(_learn(lent), lesson).groupBy("node").applyInPandas(_merge_lessons, lesson).toPandas())
    lent.destroy()
    mixer.ready()

    scored = stored(rows.select("id", "text").mapInPandas(
        _score(context.broadcast(mixer), context.broadcast((common, np.log10(counts + 0.1))), word_parts),
        "part long, row binary, id array<long>, tokens binary, known binary, base binary, score binary"), "text-scores")
    rare = words.select("part", "keys", "counts").groupBy("part").cogroup(
        scored.filter("part >= 0").select("part", "row", "tokens").groupBy("part")).applyInPandas(
        _rare_words, "row binary, known binary, base binary, origin long")
    first = F.conv(F.hex(F.reverse(F.substring("row", 1, 8))), 16, 10).cast("long")
    done = scored.filter("part < 0").withColumn("origin", F.shiftright(first, 33)).groupBy("origin").cogroup(
        rare.groupBy("origin")).applyInPandas(_add_up, "id long, n_tokens long, n_known long, base double, score double")
    spread = math.log10(train_tokens + 0.1 * (distinct + 1))
    return done.select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
                       (F.col("base") - F.col("n_tokens") * spread).alias("base_score"), "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's score by the model and by word counts, both learned from nine tenths of the documents."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    tenth = held_out(parts=10, part=0)
    return score_texts(docs, ~tenth).withColumn("held_out", tenth).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
