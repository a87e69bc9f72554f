"""The corpus pipeline: from raw documents to clean, tokenised ones.

Every stage works on all documents that the one before it kept, and its result
is written to the shared work folder, so a run that loses executors repeats at
most the tasks they were on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointcluster.llm.bpe import add_tokens
from pointcluster.llm.decontamination import drop_leaked_items
from pointcluster.llm.frames import stored
from pointcluster.llm.language import keep_known_languages
from pointcluster.llm.line_dedup import drop_repeated_lines
from pointcluster.llm.simhash import keep_one_of_each_group
from pointcluster.sources.tables import load_table

STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_items),
    ("tokenisation", add_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table after all stages."""
    docs = load_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
