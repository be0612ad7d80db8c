"""Searches of many query rows in indexes that are built inside tasks.

A unit is a part of the indexed rows, small enough for one task, together with the
queries to be run on it. Its queries pass through in batches, so their number is
not bounded by memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unit_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """Each batch of a unit's queries with the unit's indexed rows, which are the same object for all of them."""
    unit, held, index = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        units = batch["unit"].to_numpy()
        query = batch["query"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((units[1:] != units[:-1]) | (query[1:] != query[:-1])) + 1
        for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if units[begin] != unit:
                unit, held, index = units[begin], [], None
            part = batch.slice(begin, end - begin)
            if query[begin]:
                if index is None:
                    index = pa.Table.from_batches(held, batch.schema).combine_chunks()
                yield index, part
            else:
                held.append(part)


def search_units(rows: DataFrame, units: int, search: Callable[[Iterator[tuple[pa.Table, pa.RecordBatch]]], Iterator[pa.RecordBatch]],
                 schema: str) -> DataFrame:
    """Run ``search`` on every ``unit`` of the rows, a number from 0 to ``units`` - 1.

    Rows with ``query`` are queries on their unit, the others its index. Each unit is one task.
    """
    return (rows.repartitionById(max(1, units), F.col("unit").cast("int")).sortWithinPartitions("unit", "query")
            .mapInArrow(lambda batches: search(unit_queries(batches)), schema))
