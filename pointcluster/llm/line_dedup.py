"""Delete the later copies of passages that repeat line by line.

Only lines that occur more than once can be part of a repeated passage, so all
others drop out first. The rest form a suffix array by prefix doubling: after
round k, suffixes that agree in their first 2^k lines share a rank, and ranks
follow the order of the suffixes. Ranks are counted over groups of equal
suffixes, never over the suffixes themselves, so a line that fills a third of
the corpus is one row there.

A passage counts if it has at least ``min_words`` words. For every line, the
shortest such runs that start and that end with it are looked up: two
overlapping blocks of 2^k lines tell whether the run also stands earlier. If so,
its lines go. Together these runs cover every longer repeated run, so what is
deleted are whole maximal repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.llm.frames import stored, without
from pointcluster.sources.tables import load_table

DOC = ["id", "key"]
#: Scripts that put no spaces between words; each of their letters counts as a word.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
WORD = rf"[^\s\p{{Z}}{UNSPACED}]+|[{UNSPACED}]"


def _written_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\f\v")) != "")


def _words(line: Column) -> Column:
    """How many words a written line has, one at least."""
    ascii_only = F.octet_length(line) == F.length(line)
    return F.greatest(F.when(ascii_only, F.regexp_count(line, F.lit(r"\S+"))).otherwise(F.regexp_count(line, F.lit(WORD))), F.lit(1))


def _key(id_: Column, text: Column) -> Column:
    return F.xxhash64(text, id_)


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """``id, key, pos, line, words``: each line that has a copy somewhere; ``line`` is a 96-bit hash of it."""
    lines = docs.select("id", _key(F.col("id"), F.col("text")).alias("key"),
                        F.posexplode(_written_lines(F.col("text"))).alias("pos", "written")).select(
        "id", "key", "pos", F.xxhash64("written").alias("line"), F.hash("written").alias("check"),
        _words(F.col("written")).alias("words"))
    lines = stored(lines, "lines")
    common = lines.groupBy("line", "check").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    repeated = lines.join(common, ["line", "check"]).withColumn("line", F.struct("line", "check")).drop("check")
    return repeated.dropDuplicates(["id", "key", "pos"])


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """``lines`` with its stretch of neighbours and how many lines the shortest runs from and up to it have.

    ``ahead`` and ``back`` are null where the stretch ends before ``min_words`` words.
    """
    in_doc = Window.partitionBy(*DOC).orderBy("pos")
    lines = lines.withColumn("stretch", F.col("pos") - F.row_number().over(in_doc))
    stretch = Window.partitionBy(*DOC, "stretch")
    lines = lines.withColumn("ends", F.sum("words").over(stretch.orderBy("pos"))) \
        .withColumn("starts", F.col("ends") - F.col("words")).withColumn("all_words", F.sum("words").over(stretch))
    reach = min_words - 1
    ahead = F.count("*").over(stretch.orderBy("starts").rangeBetween(Window.currentRow, reach))
    back = F.count("*").over(stretch.orderBy("ends").rangeBetween(-reach, Window.currentRow))
    lines = lines.withColumn("ahead", F.when(F.col("starts") + min_words <= F.col("all_words"), ahead)) \
        .withColumn("back", F.when(F.col("ends") >= min_words, back))
    return lines.filter(F.col("all_words") >= min_words).select(
        *DOC, "stretch", "pos", "line", "ahead", "back", F.max(F.greatest("ahead", "back")).over(stretch).alias("longest"))


def _doubled(ranked: DataFrame, width: int) -> DataFrame:
    """Ranks over blocks of twice ``width`` lines; null where a block has no copy."""
    order = Window.partitionBy(*DOC, "stretch").orderBy("pos")
    pairs = ranked.withColumn("next", F.lead(F.struct("line", "rank"), width).over(order))
    pairs = stored(pairs.withColumn("next", F.when(F.col("rank").isNotNull() & F.col("next.rank").isNotNull(),
                                                   F.col("next"))), "line-pairs")
    groups = pairs.filter("next IS NOT NULL").groupBy("line", "rank", "next").agg(F.count("*").alias("n")).filter("n > 1")
    smaller = Window.partitionBy("line", "rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("new", F.col("rank") + F.coalesce(F.sum("n").over(smaller), F.lit(0))).drop("n")
    return pairs.join(groups, ["line", "rank", "next"], "left").drop("rank", "next").withColumnRenamed("new", "rank")


def _copies(ranked: DataFrame, width: int) -> DataFrame:
    """``id, key, first, last``: runs of ``width`` to ``2 * width - 1`` lines that also stand earlier."""
    order = Window.partitionBy(*DOC, "stretch").orderBy("pos")
    block = F.when(F.col("rank").isNotNull(), F.struct("line", "rank"))
    blocks = ranked.withColumn("starting", block).withColumn("ending", F.lag(block, width - 1).over(order))
    # A run is its first and its last block; one stands at the line itself, the other is looked up.
    ahead = blocks.filter(F.col("ahead").between(width, 2 * width - 1) & F.col("starting").isNotNull()).select(
        *DOC, F.lit("ahead").alias("kind"), F.col("ahead").alias("size"), F.col("pos").alias("first"),
        F.col("starting").alias("near"), (F.col("pos") + F.col("ahead") - width).alias("at"))
    back = blocks.filter(F.col("back").between(width, 2 * width - 1) & F.col("ending").isNotNull()).select(
        *DOC, F.lit("back").alias("kind"), F.col("back").alias("size"), (F.col("pos") - F.col("back") + 1).alias("first"),
        F.col("ending").alias("near"), (F.col("pos") - F.col("back") + 1).alias("at"))
    runs = ahead.unionByName(back)
    run = ["kind", "size", "near"]
    if width > 1:
        others = blocks.filter("starting IS NOT NULL").select(
            F.col("id").alias("other_id"), F.col("key").alias("other_key"), F.col("pos").alias("at"),
            F.col("starting").alias("far"))
        runs = runs.join(others, (runs["key"] == others["other_key"]) & (runs["at"] == others["at"])
                         & runs["id"].eqNullSafe(others["other_id"])).select(*DOC, *run, "first", "far")
        run.append("far")
    runs = stored(runs.select(*DOC, *run, "first"), "line-runs")
    place = F.struct("id", "key", "first")
    earliest = runs.groupBy(*run).agg(F.min(place).alias("earliest"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return runs.join(earliest, run).filter(place > F.col("earliest")).select(
        *DOC, "first", (F.col("first") + F.col("size") - 1).alias("last"))


def _gone_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``id, key, gone``: for each document with later copies, the positions of those lines among its written ones."""
    ranked = stored(_runs(_repeated_lines(docs), min_words).withColumn("rank", F.lit(0).cast("long")), "line-ranks")
    width, copies = 1, _copies(ranked, 1)
    while 2 * width <= min_words:
        ranked = stored(_doubled(ranked.filter(F.col("longest") >= 2 * width), width), "line-ranks")
        width *= 2
        if ranked.isEmpty():
            break
        copies = copies.unionByName(_copies(ranked, width))
    gone = copies.select(*DOC, F.explode(F.sequence("first", "last")).alias("pos"))
    return gone.groupBy(*DOC).agg(F.collect_set("pos").alias("gone"))


def delete_repeated_lines(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with the later copies of repeated passages deleted from its texts, and ``lines_removed``.

    A passage is a run of whole lines with at least ``min_words`` words,
    blank lines aside. White space of any kind and length separates words, and in
    scripts that use none each letter counts as a word. The copy in the document of least id stays, and within a
    document the first. A text that loses lines is put together from the rest
    without its blank lines, and is empty if nothing is left; all other texts
    stay as they are. Null texts stay null. Rows alike in id and text count as
    one document. A column named ``lines_removed`` is replaced.
    """
    kept = without(docs, "lines_removed")
    gone = _gone_lines(kept.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), min_words)
    gone = gone.select(F.col("id").alias("_gone_id"), F.col("key").alias("_gone_key"), F.col("gone").alias("_gone"))
    joined = kept.join(gone, (_key(kept[id_col], kept[text_col]) == gone["_gone_key"])
                       & kept[id_col].eqNullSafe(gone["_gone_id"]), "left")
    written = _written_lines(kept[text_col])
    rest = F.array_except(F.sequence(F.lit(0), F.size(written) - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), kept[text_col]).otherwise(
        F.array_join(F.transform(rest, lambda i: F.get(written, i)), "\n"))
    return joined.select(*[text.alias(c) if c.lower() == text_col.lower() else kept[c] for c in kept.columns],
                         F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the later copies of passages, and how many lines it lost."""
    return delete_repeated_lines(load_table(spark, base_dir, "documents").select("doc_id", "text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents with their texts deduplicated; one that was nothing but later copies goes."""
    cleaned = delete_repeated_lines(docs)
    return cleaned.filter("lines_removed = 0 OR text <> ''").select(*docs.columns)
