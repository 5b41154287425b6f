"""Near-duplicate texts by SimHash, with exact linking of all fingerprints within a few bits.

Fingerprints are cut into five segments around a ring. If two differ by at most ``4`` bits
in all, some start on the ring has, for every chain length, no more differing bits in its
first segments than their proportional share: none in the first, one in two, two in three,
three in four. So candidates must agree in one segment and differ by at most one bit in the
next, which a join finds by key; the longer chains and then the whole distance are checked
before a pair is kept.

Where a key is shared by more than ``CROWD`` fingerprints (a large family of near copies),
no pairs are formed. Each of them is expanded to all values within half the distance instead:
two fingerprints are linked exactly when they share such a value, and linking all holders of a
value to its smallest gives the same groups with work in proportion to their number.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simledger.llm.components import smallest_reachable
from simledger.llm.texts import map_texts, packed, unpacked, written

SHINGLE = 4
MAX_BITS = 4
#: Most fingerprints of one key that are compared in pairs.
CROWD = 512
#: (first bit, width) of the five ring segments.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Bits that are set in over half of the hashes of the text's word shingles; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    starts = [0, *ends.tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops)], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        counts += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``simhash`` (signed 64-bit); null and empty texts have 0."""
    return map_texts(docs, text, T.StructType([T.StructField("simhash", T.LongType())]),
                     lambda: lambda texts, rows: [[fingerprint(t, shingle) for t in texts]])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _mask(segment: int, length: int = 1) -> int:
    """The bits of ``length`` segments from one on, around the ring."""
    return sum(((1 << w) - 1) << at for at, w in (SEGMENTS[(segment + i) % 5] for i in range(length)))


def _keys() -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """(chain start, kept bits, flipped bits): each fingerprint's own keys, and the keys one bit off in the second segment."""
    own = [(i, _signed(_mask(i, 2)), 0) for i in range(5)]
    near = [(i, keep, _signed(1 << bit)) for i, keep, _ in own for at, w in [SEGMENTS[(i + 1) % 5]] for bit in range(at, at + w)]
    return own, near


def _expand(prints: DataFrame, keys) -> DataFrame:
    table = F.array(*(F.struct(F.lit(i).alias("chain"), F.lit(keep).cast("long").alias("keep"), F.lit(flip).cast("long").alias("flip")) for i, keep, flip in keys))
    return (prints.select("simhash", F.explode(table).alias("k"))
            .select("simhash", F.col("k.chain").alias("chain"), F.col("simhash").bitwiseAND(F.col("k.keep")).bitwiseXOR(F.col("k.flip")).alias("key")))


def _within(a, b, bits: int = MAX_BITS):
    """Whether a and b pass the chains of three and four segments from ``chain`` on, and the whole distance."""
    apart = F.col(a).bitwiseXOR(F.col(b))
    chain = lambda n, most: F.bit_count(apart.bitwiseAND(F.element_at(F.array(*(F.lit(_signed(_mask(i, n))).cast("long") for i in range(5))), F.col("chain") + 1))) <= most
    return chain(3, 2) & chain(4, 3) & (F.bit_count(apart) <= bits)


def _balls(prints: DataFrame) -> DataFrame:
    """Links (a, b) between holders of a common value at most two bits from each."""
    one = [1 << i for i in range(64)]
    masks = [0, *one, *(x | y for i, x in enumerate(one) for y in one[i + 1:])]
    near = prints.select("simhash", F.explode(F.expr(f"array({','.join(f'{_signed(m)}L' if _signed(m) > -(1 << 63) else 'bigint(-9223372036854775808)' for m in masks)})")).alias("m"))
    value = near.select(F.col("simhash").bitwiseXOR(F.col("m")).alias("value"), "simhash")
    smallest = value.groupBy("value").agg(F.min("simhash").alias("b"), F.max("simhash").alias("most")).where("b < most").drop("most")
    return value.join(smallest, "value").where("simhash > b").select(F.col("simhash").alias("a"), "b").distinct()


def link_fingerprints(spark: SparkSession, prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect exactly the groups of distinct fingerprints at most four bits apart.

    A pair is found from either side: unless both have crowded keys, one of them probes
    the other's key. Pairs with two crowded keys are linked by common values.
    """
    own, near = _keys()
    held = _expand(prints, own)
    crowded = held.groupBy("chain", "key").agg(F.count("*").alias("size")).where(F.col("size") > crowd).select("chain", "key")
    crowded = written(spark, crowded, "simhash-crowds")
    sparse = held.join(crowded, ["chain", "key"], "left_anti").withColumnRenamed("simhash", "b")
    probes = _expand(prints, own + near).withColumnRenamed("simhash", "a")
    pairs = written(spark, probes.join(sparse, ["chain", "key"]).where((F.col("a") != F.col("b")) & _within("a", "b")).select("a", "b"), "simhash-pairs")
    if crowded.isEmpty():
        return pairs
    dense = held.join(crowded, ["chain", "key"], "left_semi").select("simhash").distinct()
    return pairs.union(written(spark, _balls(dense), "simhash-pairs"))


def group_near_duplicates(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, crowd: int = CROWD) -> DataFrame:
    """One row for each of ``docs``: doc_id, text_hash, simhash and component_id.

    The component_id is the smallest doc_id that is reachable over fingerprints at most
    four bits apart; equal texts always share it. Null and empty texts have fingerprint 0
    and are linked like others. Rows without a doc_id take part, but give no
    component_id; a group of only such rows has none.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
    prints = written(spark, add_fingerprints(rows.withColumn("text_hash", F.xxhash64("text")), "text", shingle).drop("text"), "simhash")
    distinct = written(spark, prints.groupBy("simhash").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = smallest_reachable(spark, link_fingerprints(spark, distinct.select("simhash"), crowd)).withColumnsRenamed({"a": "simhash", "b": "root"})
    rooted = distinct.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("simhash", "component_id"), "simhash")


def drop_near_duplicates(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest doc_id.

    Between rows of one doc_id the text's hash decides; repeated rows count once. Groups of
    rows without a doc_id keep one too.
    """
    groups = group_near_duplicates(docs, text, shingle)
    # The group's own fingerprints name it where it has no doc_id.
    name = F.when(F.col("component_id").isNull(), F.col("simhash"))
    kept = (groups.groupBy("component_id", name.alias("name")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("k"))
            .select(F.col("k.doc_id").alias("_id"), F.col("k.text_hash").alias("_hash")))
    hashed = packed(docs, "doc_id", text).withColumn("_hash", F.xxhash64(F.coalesce(text, F.lit(""))))
    first = hashed.join(kept, hashed.doc_id.eqNullSafe(kept._id) & (hashed._hash == kept._hash), "left_semi").dropDuplicates(["doc_id", "_hash"])
    return unpacked(first, docs.columns)


def run_near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = group_near_duplicates(spark.read.parquet(f"{path}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
