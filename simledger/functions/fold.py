"""Ordered folds: per-key sequential logic streamed over sorted partitions.

Some rules read the state left by every earlier row of the same key (a contract is
admitted only if it conflicts with no earlier admitted one; a call takes minutes
left by the calls before it). Such a fold is inherently sequential within a key,
and parallel across keys. ``ordered_fold`` hash-partitions rows on the key, sorts
each partition by key and order, and streams the sorted rows through a Python
step in Arrow batches. State is carried across batch boundaries, so a key's rows
are never collected into one in-memory group: memory per task is one batch plus
the state of one key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ordered_fold(df: DataFrame, key: list[str], order: list[str],
                 make_step: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                 schema: T.StructType | str, partitions: int | None = None) -> DataFrame:
    """Stream each key's rows, in ``order``, through a fresh step of ``make_step``.

    The step gets consecutive pandas batches of one partition (rows of a key are
    contiguous and ordered, and may continue into the next batch) and returns the
    output rows of each batch. A step with a ``finish`` method is called once more
    at the end of the partition, to emit what it still holds for the last key.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Hash on an expression of the key rather than the key columns: an input that
    # already claims hash partitioning on the key (a union of shuffled inputs does)
    # could otherwise let adaptive execution drop this shuffle.
    ordered = df.repartition(n, F.xxhash64(*key)).sortWithinPartitions(*key, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = make_step()
        for pdf in batches:
            out = step(pdf)
            if out is not None and len(out):
                yield out
        finish = getattr(step, "finish", None)
        if finish is not None:
            out = finish()
            if out is not None and len(out):
                yield out

    return ordered.mapInPandas(run, schema)
