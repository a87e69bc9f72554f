"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is the bag of its letter sequences of one to four letters, word edges
included, each hashed to a bucket with an embedding. The mean embedding of all
of them goes through a linear softmax. Both layers are trained by stochastic
gradient descent in numpy on a bounded sample of labelled documents; the
executors turn those into bucket counts, so no text reaches the driver. A part
of the sample is held back to set the softmax temperature and the score below
which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.frames import without
from pointcluster.sources.tables import load_table

BUCKETS = 1 << 14
LONGEST = 4
#: Labelled documents the classifier is fitted on, at most about so many in all.
SAMPLE_ROWS = 2000
#: Long texts are counted in pieces of so many characters.
PIECE = 1 << 20
#: Factor on mean embeddings, which are short; it spares the first layer a learning rate of its own.
SCALE = 20.0
#: The language of a text without letters.
UNDETERMINED = "und"

NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")


def bucket_counts(text: str | None) -> np.ndarray:
    """How often each bucket occurs among the letter sequences of the whole text."""
    counts = np.zeros(BUCKETS, np.int64)
    plain = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not LETTER.search(plain):
        return counts
    for start in range(0, len(plain), PIECE):
        part = f" {plain[start:start + PIECE]} "
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        gap = codes == 32
        mixed = np.zeros(len(codes), np.uint32)
        usable = np.ones(len(codes), bool)
        for n in range(1, LONGEST + 1):
            size = len(codes) - n + 1
            if size <= 0:
                break
            mixed = mixed[:size] * np.uint32(0x01000193) ^ codes[n - 1:] * np.uint32(0x9E3779B1)
            # A space may only start or end a sequence.
            usable = usable[:size] & ~gap[n - 2:n - 2 + size] if n > 2 else usable[:size]
            kept = mixed[usable if n > 1 else ~gap]
            hashed = (kept ^ kept >> np.uint32(15)) * np.uint32(0x85EBCA6B) + np.uint32(n)
            counts += np.bincount(hashed >> np.uint32(18), minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """``weights`` holds, per bucket, its embedding times the softmax layer: what it adds to each language's logit."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return counts @ self.weights / np.maximum(counts.sum(-1, keepdims=True), 1) + self.bias

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(self.logits(counts) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def shortened(counts: np.ndarray, rng: np.random.Generator, least: int = 20) -> np.ndarray:
    """Counts thinned at random, which stand for shorter texts of the same language, down to ``least`` sequences."""
    total = np.maximum(counts.sum(1, keepdims=True, dtype=np.int64), 1)
    share = np.minimum(1, least / total) ** rng.uniform(0, 1, (len(counts), 1))
    return rng.binomial(counts, share)


def train(counts: np.ndarray, labels: np.ndarray, languages: list[str], dims: int = 16, epochs: int = 8,
          batch: int = 32, rate: float = 0.5, seed: int = 1, lost: float = 0.0005) -> LanguageModel:
    """Fit on rows of bucket counts; every fifth row calibrates.

    The temperature is the one of least log loss on shortened calibration rows.
    The rejection score is the highest that loses no more than a share ``lost``
    of those that are labelled right.
    """
    rng = np.random.default_rng(seed)
    known = len(languages)
    embeddings = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    layer = np.zeros((dims, known), np.float32)
    bias = np.zeros(known, np.float32)
    rows = rng.permutation(len(counts))
    calibrate, fit = (rows[::5], np.delete(rows, np.s_[::5])) if len(rows) >= 50 else (rows, rows)
    share = np.bincount(labels[fit], minlength=known)
    weight = (len(fit) / known / np.maximum(share, 1)).astype(np.float32)
    truth = np.eye(known, dtype=np.float32)[labels]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(fit), max(1, len(fit) // batch)):
            bags = shortened(counts[part], rng).astype(np.float32)
            bags *= SCALE / np.maximum(bags.sum(1, keepdims=True), 1)
            means = bags @ embeddings
            error = (softmax(means @ layer + bias) - truth[part]) * weight[labels[part], None] / len(part)
            back = error @ layer.T
            layer -= step * means.T @ error
            bias -= step * error.sum(0)
            embeddings -= step * bags.T @ back
    model = LanguageModel(languages, SCALE * embeddings @ layer, bias)
    calibrate = np.repeat(calibrate, 5)
    logits = np.concatenate([model.logits(shortened(counts[part], rng)) for part in np.array_split(calibrate, 50)])
    held = labels[calibrate]
    at = np.arange(len(held))
    grid = np.geomspace(0.02, 20, 80)
    losses = [-np.log(softmax(logits / t)[at, held] + 1e-12).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(losses))])
    chances = softmax(logits / model.temperature)
    right = np.sort(chances.max(1)[chances.argmax(1) == held])
    model.least_score = float(right[int(lost * len(right))]) if len(right) else 0.0
    return model


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Train on at most about ``sample_rows`` rows with a language, spread evenly over the languages.

    A row's place in the sample hangs on a hash of its id, so it is the same
    however the table is partitioned.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        "lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang")
             .limit(sample_rows).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    languages = sorted(sizes)
    due = max(1, sample_rows // len(languages))
    chance = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 40)) / (1 << 40)
    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, due / sizes[lang]))])
    sample = rows.filter(chance < F.try_element_at(rates, F.col("lang")))

    def count(batches):
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                counts = bucket_counts(text)
                if len(found := np.flatnonzero(counts)):
                    yield pd.DataFrame({"lang": [lang], "buckets": [found.astype("<u2").tobytes()],
                                        "counts": [np.minimum(counts[found], 65535).astype("<u2").tobytes()]})

    # The order of arrival differs from run to run; training must not.
    found = sorted(sample.mapInPandas(count, "lang string, buckets binary, counts binary").toLocalIterator(),
                   key=lambda r: (r["lang"], bytes(r["buckets"]), bytes(r["counts"])))
    if not found:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    counts = np.zeros((len(found), BUCKETS), np.uint16)
    for row, r in enumerate(found):
        counts[row, np.frombuffer(r["buckets"], "<u2")] = np.frombuffer(r["counts"], "<u2")
    return train(counts, np.array([languages.index(r["lang"]) for r in found]), languages)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``.

    Texts that are null or have no letter get ``und``, a score of 0, and are
    not accepted; so does every text if the model was given nothing to learn
    from. Columns already named like the three are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        out = []
        for text in texts:
            counts = bucket_counts(text)
            if not counts.any() or not model.languages:
                out.append((UNDETERMINED, 0.0))
                continue
            chances = model.probabilities(counts)
            best = int(chances.argmax())
            out.append((model.languages[best], min(1.0, float(chances[best]))))
        return pd.DataFrame(out, columns=["lang_pred", "lang_score"])

    accepted = (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.lang_score") >= model.least_score)
    kept = without(docs, "lang_pred", "lang_score", "lang_accepted")
    named = kept.select(F.struct(*[kept[c] for c in kept.columns]).alias("row"), predict(kept[text_col]).alias("found"))
    return named.select("row.*", "found.lang_pred", "found.lang_score", accepted.alias("lang_accepted"))


def held_out(id_col: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """Whether the checksum of an id puts its document in the part that no model learns from."""
    return F.coalesce(F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's predicted language, from a model that has not seen the held-out third."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(~held_out()))
    return identify(docs.drop("lang"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents whose language is recognised; the others go."""
    accepted = identify(docs, fit_languages(docs)).filter("lang_accepted")
    return accepted.select(*docs.columns)
