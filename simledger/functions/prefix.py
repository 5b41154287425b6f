"""Running sums per key that stay parallel when one key holds most of the rows.

A window partitioned by the key alone sorts all of a key's rows in one task. Keys with very
many rows are therefore cut into parts by their order, of about as many rows each: every part is
summed by itself, and the totals of the parts before it are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of one key that a task may sort.
BUSY_ROWS = 1_000_000


def spread_busy_keys(df: DataFrame, key: list[str], steps: list[str], rows: int = BUSY_ROWS) -> tuple[DataFrame, str | None]:
    """``df`` with a column that numbers the parts of keys with over ``rows`` rows, and that column's name.

    ``steps`` are the leading columns of the keys' order, without nulls; a part holds whole steps.
    Without such keys ``df`` stays as it is and the name is None. ``df`` is read several times,
    so it should be a stored table.
    """
    busy = df.groupBy(*key).agg(F.count("*").alias("_n")).where(F.col("_n") > rows).select(*key)
    if busy.isEmpty():
        return df, None
    counts = df.join(busy, key, "left_semi").groupBy(*key, *steps).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*key).orderBy(*steps).rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.select(*key, *steps, F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / rows).alias("_part"))
    return df.join(parts, [*key, *steps], "left").fillna(0, ["_part"]), "_part"


def running_sum(df: DataFrame, key: list[str], order: list[str], value: Column | str, name: str, part: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one.

    Order columns must make rows unique within a key. ``part`` is the column that
    ``spread_busy_keys`` gave, if any.
    """
    value = F.col(value) if isinstance(value, str) else value
    within = Window.partitionBy(*key, *([part] if part else [])).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = df.withColumn(name, F.sum(value.cast("long")).over(within))
    if part is None:
        return summed
    totals = df.groupBy(*key, part).agg(F.sum(value.cast("long")).alias("_total"))
    before = Window.partitionBy(*key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, part, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    return summed.join(offsets, [*key, part]).withColumn(name, F.col(name) + F.col("_offset")).drop("_offset")


def previous_row(df: DataFrame, key: list[str], order: list[str], columns: list[str], name: str, part: str | None = None) -> DataFrame:
    """Add ``name``: ``columns`` of the key's row before this one as a struct, null for the first.

    The same conditions hold as for ``running_sum``.
    """
    row = F.struct(*columns)
    within = Window.partitionBy(*key, *([part] if part else [])).orderBy(*order)
    found = df.withColumn(name, F.lag(row).over(within))
    if part is None:
        return found
    # The first row of a part follows the last one of the part before.
    ends = df.groupBy(*key, part).agg(F.max_by(row, F.struct(*order)).alias("_end"))
    before = ends.select(*key, part, F.lag("_end").over(Window.partitionBy(*key).orderBy(part)).alias("_end"))
    return found.join(before, [*key, part]).withColumn(name, F.coalesce(name, "_end")).drop("_end")
