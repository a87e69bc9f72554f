"""Searches of many queries in many small indexes, one index per cell.

A cell's rows arrive first and are indexed; its queries then stream past the
index. So a task holds one cell's rows, whose number callers bound, and one
batch of queries, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_cells(rows: DataFrame, queries: DataFrame, index: Callable[[pa.Table], Any],
                 search: Callable[[Any, pa.Table], Iterator[pa.RecordBatch]], schema: str, tasks: int) -> DataFrame:
    """What ``search`` yields for each cell's index and the queries sent to that cell.

    Both tables have a ``cell`` (long, not negative); columns that only one of them has are null for the other.
    Queries in a cell without rows yield nothing.
    """
    both = rows.withColumn("asked", F.lit(False)).unionByName(queries.withColumn("asked", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members, built = None, [], None
        for batch in batches:
            cells = batch.column("cell").to_numpy(zero_copy_only=False)
            asked = batch.column("asked").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (asked[1:] != asked[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if a == b:
                    continue
                if not asked[a]:
                    if cells[a] != cell:
                        cell, members = cells[a], []
                    members.append(batch.slice(a, b - a))
                    built = None
                elif cells[a] == cell:
                    if built is None:
                        built = index(pa.Table.from_batches(members))
                    yield from search(built, pa.Table.from_batches([batch.slice(a, b - a)]))

    dealt = both.repartitionById(tasks, F.pmod("cell", F.lit(tasks)).cast("int")).sortWithinPartitions("cell", "asked")
    return dealt.mapInArrow(run, schema)
