"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file, in batched numpy merge rounds.

The file's words are lower-cased runs of letters, single digits and runs of
other signs; white space is dropped. Words not seen lately are encoded
together: their symbols stand in one flat array, and each round finds every
word's pair of lowest rank by binary search over the sorted pair keys and
merges it wherever it stands in that word, until no word holds a known pair.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pointcluster.llm.frames import parts_of, without
from pointcluster.sources.tables import load_table

#: The split pattern of the tokenizer file.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+"
#: Long texts are cut at white space into pieces of about this many characters.
PIECE = 1 << 20
#: Words kept with their ids between batches; the store starts afresh beyond it.
KNOWN_WORDS = 400_000
#: Bytes of text that are encoded and handed back to Spark at once, if they are of more than one row.
INPUT_BYTES = 8 << 20

NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next free one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


class WordBpe:
    """A tokenizer file with word ends, as arrays: ``encode`` gives ids, ``decode`` the text of ids."""

    def __init__(self, content: str):
        data = json.loads(content)
        model, end = data["model"], data["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.added_pattern = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.size = max([*vocab.values(), *self.added.values()]) + 1
        self.strings = [""] * self.size
        for token, i in (vocab | self.added).items():
            self.strings[i] = token
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.known: dict[str | int, bytes] = {i: np.uint32(i).tobytes() for i in self.added.values()}
        self.words = Words()

    def pieces(self, text: str) -> Iterator[str | int]:
        """The words of ``text`` in order, and the ids of added tokens where they stand."""
        at = 0
        for hit in self.added_pattern.finditer(text):
            yield from self.words(text[at:hit.start()])
            yield self.added[hit.group()]
            at = hit.end()
        yield from self.words(text[at:])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. New words of many texts are merged together."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for row, text in enumerate(texts):
            for part in cut(text):
                waiting.append((row, list(self.pieces(part)) if self.added_pattern.search(part) else self.words(part)))
                size += len(part)
                if size >= PIECE:
                    self._finish(waiting, out)
                    waiting, size = [], 0
        self._finish(waiting, out)
        return [b"".join(parts) for parts in out]

    def _finish(self, waiting: list[tuple[int, list]], out: list[list[bytes]]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known = {i: np.uint32(i).tobytes() for i in self.added.values()}
        new = list(set().union(*[words for _, words in waiting]).difference(self.known))
        self.known.update(zip(new, self.merge(new)))
        for row, words in waiting:
            out[row].append(b"".join(map(self.known.__getitem__, words)))

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each word, all words merged together in rounds."""
        if not words:
            return []
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        octets = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[octets]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[octets[ends]]
        word = np.repeat(np.arange(len(raw)), sizes)
        done_symbols, done_words = [], []
        while len(symbols):
            ranks = np.full(len(symbols), NO_RANK)
            inside = np.flatnonzero(word[:-1] == word[1:])
            key = symbols[inside] * self.size + symbols[inside + 1]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[place] == key
            ranks[inside[hit]] = self.order[place[hit]]
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            counts = np.diff(np.r_[starts, len(word)])
            least = np.repeat(np.minimum.reduceat(ranks, starts), counts)
            open_words = least != NO_RANK
            done_symbols.append(symbols[~open_words])
            done_words.append(word[~open_words])
            symbols, word, ranks, least = (x[open_words] for x in (symbols, word, ranks, least))
            if not len(symbols):
                break
            chosen = ranks == least
            # In a run such as "aaaa" every other pair merges, from the left.
            at = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], at, -1))
            chosen &= (at - run_start) % 2 == 0
            symbols = np.where(chosen, self.merged[np.where(chosen, ranks, 0)], symbols)
            keep = ~np.r_[False, chosen[:-1]]
            symbols, word = symbols[keep], word[keep]
        ids, owner = np.concatenate(done_symbols), np.concatenate(done_words)
        in_order = np.argsort(owner, kind="stable")
        flat = ids[in_order].astype("<u4").tobytes()
        bounds = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(raw)))] * 4
        return [flat[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def decode(self, ids: bytes) -> str:
        """Tokens joined by a space, word ends and added tokens shown, as the file's missing decoder asks for."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def cut(text: str) -> Iterable[str]:
    """Pieces of a long text that end before white space, where no word can span them."""
    at = 0
    while len(text) - at > PIECE:
        gap = regex.compile(r"\p{White_Space}").search(text, at + PIECE)
        if gap is None:
            break
        yield text[at:gap.start()]
        at = gap.start()
    yield text[at:] if at else text


class Words:
    """The words of a text by the split pattern, as the tokenizers library sees letters, numbers and cases.

    Python, ``regex`` and the library follow different versions of Unicode. A
    text with a sign on which they differ takes the library's own lower-casing
    and leaves out the letters that the library does not know.
    """

    def __init__(self):
        signs = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
        letters = regex.sub(r"[^\p{L}\p{N}]+", "", signs)
        known = tokenizers.pre_tokenizers.Split(tokenizers.Regex(r"[^\p{L}\p{N}]+"), "removed").pre_tokenize_str(letters)
        unknown = set(letters).difference(*[part for part, _ in known])
        news = unknown | {c for c in letters if unicodedata.category(c) == "Cn"}
        self.find = regex.compile(WORDS).findall
        self.agrees = news.isdisjoint
        less = f"--[{''.join(sorted(unknown))}]" if unknown else ""
        self.find_known = regex.compile(
            rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}{less}]+|[\p{{N}}{less}]|[^\p{{White_Space}}[[\p{{L}}\p{{N}}]{less}]]+").findall
        self.normal = tokenizers.normalizers.Sequence([tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()])

    def __call__(self, text: str) -> list[str]:
        if text.isascii():
            return self.find(text.lower())
        if not self.agrees(text):
            return self.find_known(self.normal.normalize_str(text))
        # Letters are lowered one by one: a sigma that ends a word stays a plain one.
        return self.find(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> WordBpe:
    return WordBpe(content)


def encode_and_decode(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded_text``.

    ``tokenizer`` is the content of the tokenizer file. ``token_ids`` is binary:
    little-endian unsigned 32-bit integers, which ``numpy.frombuffer`` reads.
    Null and empty texts give no ids and an empty text; columns already named
    like the two are replaced; other columns and repeated rows stay as they are.
    """
    kept = without(docs, "token_ids", "decoded_text")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.BinaryType()),
                           T.StructField("decoded_text", T.StringType())])
    column = [c.lower() for c in kept.columns].index(text_col.lower())

    def run(batches):
        bpe = _tokenizer(shared.value)
        for batch in batches:
            for part in parts_of(batch, column, INPUT_BYTES):
                ids = bpe.encode_all([text or "" for text in part.column(column).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                    names=[*part.schema.names, "token_ids", "decoded_text"])

    return kept.mapInArrow(run, schema)


def read_tokenizer(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file; ``folder`` defaults to the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text they decode to."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    coded = encode_and_decode(docs, read_tokenizer())
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded_text", "UTF-8"), 256).alias("decoded_sha256"))


def add_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with their token ids and the text that these decode to."""
    return encode_and_decode(docs, read_tokenizer())
