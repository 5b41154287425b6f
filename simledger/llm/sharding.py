"""Deal rows into shards that all match the mixture of sources.

Within each source rows are shuffled by a seeded hash and ranked; (rank + offset) / count
spreads every source evenly over 0..1 (the offset, fixed for a source, keeps the rows of
many small sources apart), so sorting all rows by that fraction interleaves the
sources in proportion, and any contiguous cut holds the mixture. Cuts are made at equal
row counts: shard sizes differ by one row at most.

No window holds a whole source or the whole table. Ranks are exact sums of two parts: the
counts of all earlier slices of the (uniform) sort key, and the rank within one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from simledger.llm.texts import written

#: Slices of a sort key; a slice of one is what a task sorts at once.
SLICES = 4096


def _rank(df: DataFrame, group: list[str], slice_: str, order: list) -> DataFrame:
    """``df`` with ``rank``: the exact position (from 0) in its group by (slice, order), and ``count``."""
    counts = df.groupBy(*group, slice_).agg(F.count("*").alias("n"))
    in_group = Window.partitionBy(*group).orderBy(slice_)
    starts = counts.select(*group, slice_, (F.sum("n").over(in_group) - F.col("n")).alias("before"),
                           F.sum("n").over(Window.partitionBy(*group)).alias("count"))
    inside = F.row_number().over(Window.partitionBy(*group, slice_).orderBy(*order))
    return (df.withColumn("inside", inside).join(starts, [*group, slice_])
            .withColumn("rank", F.col("before") + F.col("inside") - 1).drop("inside", "before", slice_))


def interleave(rows: DataFrame, shards: int, source: str = "source", seed: int = 42, slices: int = SLICES) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (0 upwards without gaps in each shard).

    ``rows`` should be narrow (ids and sizes, not texts), as it is sorted twice. All its
    columns seed the shuffle and break ties, so the result doesn't depend on the order
    or partitioning of the input; equal rows share the slots they get. Rows without a
    source form a source of their own. With fewer rows than shards some stay empty. Existing
    columns of these names are replaced.
    """
    spark, columns = rows.sparkSession, rows.columns
    own = rows.select(F.struct(*columns).alias("row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("of"),
                      F.col(source).isNull().alias("none"))
    mixed = own.withColumn("mix", F.xxhash64(F.lit(seed), "row"))
    sliced = mixed.withColumn("part", F.pmod("mix", F.lit(slices)))
    ranked = _rank(sliced, ["of", "none"], "part", ["mix", "row"])
    offset = F.pmod(F.xxhash64(F.lit(seed), "of", "none"), F.lit(1 << 20)) / (1 << 20)
    placed = written(spark, ranked.withColumn("place", (F.col("rank") + offset) / F.col("count"))
                     .select("row", "mix", "place", "of", F.floor(F.col("place") * slices).alias("part")), "interleave")
    dealt = _rank(placed.withColumn("all", F.lit(0)), ["all"], "part", ["place", "of", "mix", "row"])
    return (dealt.withColumn("shard", F.expr(f"int(rank * {shards} div count)"))
            # The first row of shard s has the smallest rank r with r * shards >= s * count.
            .withColumn("slot", F.expr(f"rank - (shard * count + {shards - 1}) div {shards}"))
            .select(*(F.col("row")[c].alias(c) for c in columns if c not in ("shard", "slot")), "shard", "slot"))


def run_shard_plan(spark: SparkSession, path: str) -> DataFrame:
    """The shard and slot of every document, in 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = spark.read.parquet(f"{path}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleave(rows, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
                                       F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
