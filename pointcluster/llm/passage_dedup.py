"""Cut out of every document the byte passages that an earlier document also holds.

A passage is any string of 50 bytes. Each one is assigned an anchor: the 20-byte
string inside it with the least hash. Equal passages have equal anchors, so

1. every document lists its anchors, and those that two documents share are kept;
2. around those, documents cut out the bytes of their passages, and
   all cuttings with one anchor meet in one place;
3. there, equal cuttings are one string. Where strings differ, two
   shards of them are turned into Burrows-Wheeler transforms and merged, and the
   intervals of suffixes that share 50 bytes tell which passages are equal;
4. each document removes the passages whose interval holds an earlier document.

Whole copies of an earlier document go as they are and take no part in steps 2
and 3. Anchors travel in a few large rows, dealt by a hash of the anchor, so a
passage-rich text spreads over all tasks. Nothing is cut short or sampled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.bwt import shared_intervals
from pointcluster.sources.tables import load_table

PASSAGE = 50
ANCHOR = 20
WINDOW = PASSAGE - ANCHOR + 1
#: Bytes of the longest cutting: as many passage starts as can share an anchor.
WIDTH = PASSAGE + WINDOW - 1
#: Bits of a key that say where in its block an anchor stands; the rest is its hash.
PLACE_BITS = 24
BLOCK = 1 << 22
#: Bytes of text whose anchors, cuttings or documents are dealt to one group.
GROUP_BYTES = 24 << 20
#: Bytes of cuttings merged at once, unless a single anchor has more.
MERGE_BYTES = 1 << 17

LAST = int(np.iinfo(np.int64).max)

#: What travels of each run of passage starts, packed as binary columns. ``text`` is a hash of
#: the whole text; with the id in ``doc`` it names the row.
ANCHORS = {"anchor": "<u4", "doc": "<i8", "text": "<i8", "start": "<u4", "size": "u1"}


def anchors(octets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, start, size)``: runs of passage starts that share an anchor, over the whole text."""
    found = []
    for begin in range(0, max(len(octets) - PASSAGE + 1, 0), BLOCK):
        part = np.ascontiguousarray(octets[begin:begin + BLOCK + PASSAGE - 1])
        count = len(part) - ANCHOR + 1
        words = [np.ndarray(count, "<u8", part.data, offset, (1,)) for offset in (0, 8, ANCHOR - 8)]
        key = words[0] * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
        key += words[1] * np.uint64(0xC2B2AE3D27D4EB4F)
        key ^= key >> np.uint64(29)
        key += words[2] * np.uint64(0x165667B19E3779F9)
        key ^= key >> np.uint64(32)
        key *= np.uint64(0xD6E8FEB86659FD93)
        key = key >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(count, dtype=np.uint64)
        width = 1
        while 2 * width <= WINDOW:
            key = np.minimum(key[:-width], key[width:])
            width *= 2
        if width < WINDOW:
            key = np.minimum(key[:width - WINDOW], key[WINDOW - width:])
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        found.append((key[starts] >> np.uint64(PLACE_BITS), starts + begin, np.diff(np.r_[starts, len(key)])))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def _unpacked(rows: pd.DataFrame, columns: dict[str, str]) -> dict[str, np.ndarray]:
    return {c: np.frombuffer(b"".join(rows[c]), kind) for c, kind in columns.items()}


def _packed_as(arrays: dict[str, np.ndarray], columns: dict[str, str]) -> dict[str, np.ndarray]:
    return {c: arrays[c].astype(kind) for c, kind in columns.items()}


def _row(doc: np.ndarray, text: np.ndarray) -> np.ndarray:
    """One number for a row's id and text."""
    return (np.asarray(doc).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (
        np.asarray(text).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def _home(arrays: dict[str, np.ndarray], groups: int) -> np.ndarray:
    """The group in which a row's text is found."""
    return (arrays["doc"] % groups + arrays["text"] % groups) % groups


def _dealt(arrays: dict[str, np.ndarray], group: np.ndarray) -> pd.DataFrame:
    """One row per group with each array's values packed."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    bounds = np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(group)] if len(group) else np.zeros(1, int)
    out = {"part": group[bounds[:-1]].astype(np.int64)}
    for name, values in arrays.items():
        values = values[order]
        out[name] = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return pd.DataFrame(out)


def _schema(columns: dict[str, str]) -> str:
    return "part long, " + ", ".join(f"{c} binary" for c in columns)


def _octets(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _list_anchors(groups: int):
    def run(batches):
        for docs in batches:
            found, size = [], 0
            for left, (doc, row, text) in enumerate(zip(docs["doc"], docs["hash"], docs["text"]), 1 - len(docs)):
                key, start, count = anchors(_octets(text))
                found.append((key, np.full(len(key), doc), np.full(len(key), row), start, count))
                size += len(key)
                if size and (size > 1 << 20 or left == 0):
                    arrays = dict(zip(ANCHORS, map(np.concatenate, zip(*found))))
                    group = arrays["anchor"] % np.uint64(groups)
                    arrays["anchor"] = arrays["anchor"] // np.uint64(groups)
                    yield _dealt(_packed_as(arrays, ANCHORS), group)
                    found, size = [], 0

    return run


def _shared_anchors(groups: int):
    """Of one group's anchors, those in more than one document, whole copies aside, dealt by document."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        arrays = _unpacked(rows, ANCHORS)
        order = np.lexsort((arrays["doc"], arrays["start"], arrays["text"], arrays["anchor"]))
        arrays = {name: values[order] for name, values in arrays.items()}
        new = np.ones(len(order), bool)
        new[1:] = np.logical_or.reduce([arrays[c][1:] != arrays[c][:-1] for c in ("anchor", "text", "start")])
        arrays = {name: values[new] for name, values in arrays.items()}
        anchor, doc = arrays["anchor"], arrays["doc"]
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        several = np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first)
        kept = np.repeat(several, np.diff(np.r_[first, len(anchor)]))
        arrays = {name: values[kept] for name, values in arrays.items()}
        return _dealt(arrays, _home(arrays, groups))

    return run


CUTTINGS = ANCHORS | {"octets": "u1"}


def _cut(groups: int):
    """The bytes of a group of documents around their shared anchors, dealt by anchor."""

    def run(docs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or docs.empty:
            return pd.DataFrame(columns=["part", *CUTTINGS])
        arrays = _unpacked(rows, ANCHORS)
        docs = docs.assign(row=_row(docs["doc"], docs["hash"])).drop_duplicates("row").sort_values("row")
        texts = [_octets(t) for t in docs["text"]]
        begins = np.r_[0, np.cumsum([len(t) for t in texts])][:-1]
        at = begins[np.searchsorted(docs["row"].to_numpy(), _row(arrays["doc"], arrays["text"]))] + arrays["start"]
        flat = np.concatenate([*texts, np.zeros(PASSAGE + WINDOW, np.uint8)])
        wide = np.lib.stride_tricks.sliding_window_view(flat, WIDTH)
        group = arrays["anchor"] % groups
        parts = []
        for part in np.unique(group):
            here = np.flatnonzero(group == part)
            here = here[np.argsort(arrays["anchor"][here], kind="stable")]
            used = np.arange(WIDTH) < arrays["size"][here, None] + PASSAGE - 1
            parts.append(_dealt({name: values[here] for name, values in arrays.items()}, group[here])
                         .assign(octets=[wide[at[here]][used].tobytes()]))
        return pd.concat(parts)

    return run


#: The mask of a whole text that an earlier document also has.
WHOLE = 0
REMOVED = {"doc": "<i8", "text": "<i8", "start": "<u4", "mask": "<u4"}


def earlier_passages(arrays: dict[str, np.ndarray], octets: np.ndarray) -> np.ndarray:
    """For each cutting, a bit per passage start: whether a smaller document has the same passage.

    ``octets`` holds the cuttings one after the other, ``size + 49`` bytes each.
    """
    arrays = arrays | {"size": arrays["size"].astype(np.int64)}
    padded = np.zeros((len(arrays["size"]), -(-WIDTH // 8) * 8), np.uint8)
    padded[np.arange(padded.shape[1]) < arrays["size"][:, None] + PASSAGE - 1] = octets
    mixed = arrays["size"].astype(np.uint64)
    for word in padded.view("<u8").T:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    order = np.lexsort((mixed, arrays["anchor"]))
    anchor, sizes, octets = arrays["anchor"][order], arrays["size"][order], padded[order]
    del padded
    # Equal cuttings are one string, with the smallest document that has it.
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (sizes[1:] != sizes[:-1]) | (octets[1:] != octets[:-1]).any(1)]
    string = np.cumsum(new) - 1
    least = np.minimum.reduceat(arrays["doc"][order], np.flatnonzero(new))
    anchor, sizes, octets = anchor[new], sizes[new], octets[new]
    # The smallest document per string and passage start.
    first = np.repeat(least[:, None], WINDOW, 1)
    bounds = np.r_[np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]]), len(anchor)]
    counts = np.diff(bounds)
    differing = np.flatnonzero(np.repeat(counts > 1, counts))
    limit = max(1, MERGE_BYTES // WIDTH)
    while len(differing):
        # Whole anchors only, as their strings must meet.
        end = int(np.searchsorted(anchor[differing], anchor[differing[min(limit, len(differing)) - 1]], "right"))
        some, differing = differing[:end], differing[end:]
        lengths = sizes[some] + PASSAGE - 1
        used = np.arange(octets.shape[1]) < lengths[:, None]
        interval = np.full(used.shape, -1)
        interval[used] = shared_intervals(octets[some][used], lengths, PASSAGE)
        starts = np.arange(WINDOW) < sizes[some][:, None]
        owner = np.repeat(least[some][:, None], WINDOW, 1)[starts]
        number = interval[:, :WINDOW][starts]
        smallest = np.full(number.max() + 1, LAST)
        np.minimum.at(smallest, number, owner)
        block = first[some]
        block[starts] = smallest[number]
        first[some] = block
    masks = np.zeros(len(order), np.uint32)
    places = np.arange(WINDOW, dtype=np.uint32)
    for start in range(0, len(order), 1 << 15):
        some = order[start:start + (1 << 15)]
        earlier = first[string[start:start + (1 << 15)]] < arrays["doc"][some][:, None]
        masks[some] = (earlier & (places < arrays["size"][some][:, None])) @ (np.uint32(1) << places)
    return masks


def _compare(groups: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        arrays = _unpacked(rows, CUTTINGS)
        arrays["mask"] = earlier_passages(arrays, arrays.pop("octets"))
        removed = {name: arrays[name][arrays["mask"] > 0] for name in REMOVED}
        return _dealt(removed, _home(removed, groups))

    return run


def covered(length: int, start: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Which of a document's bytes lie in a removed passage."""
    if not len(start):
        return np.zeros(length, bool)
    places = np.arange(WINDOW, dtype=np.uint32)
    at = (start[:, None] + places)[(mask[:, None] >> places & 1).astype(bool)]
    change = np.bincount(at, minlength=length + 1) - np.bincount(at + PASSAGE, minlength=length + 1)
    return np.cumsum(change[:-1]) > 0


def _copies(groups: int):
    def run(batches):
        for rows in batches:
            none = np.zeros(len(rows), np.int64)
            arrays = {"doc": rows["doc"].to_numpy(), "text": rows["hash"].to_numpy(), "start": none, "mask": none + WHOLE}
            arrays = _packed_as(arrays, REMOVED)
            yield _dealt(arrays, _home(arrays, groups))

    return run


def _rest(docs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    arrays = _unpacked(rows, REMOVED)
    row = _row(arrays["doc"], arrays["text"])
    order = np.argsort(row, kind="stable")
    start, mask = arrays["start"][order].astype(np.int64), arrays["mask"][order]
    bounds = [np.searchsorted(row[order], _row(docs["doc"], docs["hash"]), side) for side in ("left", "right")]
    out = []
    for doc, text, a, b in zip(docs["id"], docs["text"], *bounds):
        octets = _octets(text)
        copied = (mask[a:b] == WHOLE).any()
        gone = np.full(len(octets), len(octets) >= PASSAGE) if copied else covered(len(octets), start[a:b], mask[a:b])
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
        out.append((doc, len(octets), edges.reshape(-1, 2).tolist(), octets[~gone].tobytes()))
    return pd.DataFrame(out, columns=["id", "n_bytes", "removed", "kept"])


def _positive(hashed: Column) -> Column:
    """A hash without its sign."""
    return hashed.bitwiseAND(F.lit(LAST))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, removed, kept`` for every row.

    ``removed`` lists the maximal removed runs as [first byte, byte after];
    ``kept`` is what is left, as binary, since a passage may end inside a
    character. A passage goes if a document with a smaller id holds it
    too; rows without an id count as the last ones. Documents with the same id
    do not remove one another's passages. Null texts count as empty.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(1, math.ceil(total / GROUP_BYTES))
    doc = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST))
    whole = F.xxhash64(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), doc.alias("doc"), F.col(text_col).alias("text"),
                       _positive(whole).alias("hash"))
    part = (F.pmod("doc", F.lit(groups)) + F.col("hash") % groups) % groups
    by_part = rows.withColumn("part", part.cast("long")).groupBy("part")

    listed = rows.select("doc", "hash", "text").mapInPandas(_list_anchors(groups), _schema(ANCHORS))
    shared = listed.groupBy("part").applyInPandas(_shared_anchors(groups), _schema(ANCHORS))
    cuttings = by_part.cogroup(shared.groupBy("part")).applyInPandas(_cut(groups), _schema(CUTTINGS))
    removed = cuttings.groupBy("part").applyInPandas(_compare(groups), _schema(REMOVED))

    texts = docs.select(doc.alias("doc"), whole.alias("whole"), F.octet_length(text_col).alias("size"))
    firsts = texts.groupBy("whole", "size").agg(F.min("doc").alias("first"))
    copies = texts.join(firsts, ["whole", "size"]).filter("doc > first").select(
        "doc", _positive(F.col("whole")).alias("hash"))
    removed = removed.unionByName(copies.mapInPandas(_copies(groups), _schema(REMOVED)))
    return by_part.cogroup(removed.groupBy("part")).applyInPandas(
        _rest, "id long, n_bytes long, removed array<array<long>>, kept binary").withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its bytes, how many go, in how many runs, and a digest of the rest."""
    rest = remove_repeated_passages(load_table(spark, base_dir, "documents").select("doc_id", "text"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return rest.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))

