"""Benchmark decontamination: find and remove test-set word windows in training texts.

The windows of all benchmark items form a hash set that is broadcast to the tasks. A
set over ``max_words`` benchmark words is split into blocks, each broadcast for a pass
of its own, so the size of a broadcast is bounded whatever the benchmark's size. Every
text is scanned whole; a hit is a lookup of the exact words, not of a digest.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simledger.llm.texts import map_texts, packed, unpacked, words_of

#: Most benchmark words in one broadcast (about 150 bytes each in a task's memory).
MAX_WORDS = 1_000_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("hit_items", T.ArrayType(T.StringType()))])


class WindowSet:
    """The distinct word windows of some benchmark items, with the items that hold each."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.ids: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = {}
        for item, text in items:
            words = words_of((text or "").encode())
            if not words:
                continue
            row = np.array([self.ids.setdefault(w, len(self.ids)) for w in words], np.int32)
            n = min(size, len(row))
            held = self.windows.setdefault(n, {})
            for i in range(len(row) - n + 1):
                held.setdefault(row[i:i + n].tobytes(), set()).add(item)

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged word spans [start, end) inside hit windows, and the items hit."""
        ids, get = self.ids, self.ids.get
        if not ids or not words:
            return [], set()
        row = np.array([get(w, -1) for w in words], np.int32)
        known = np.concatenate(([0], np.cumsum(row >= 0)))
        found, items = [], set()
        for n, held in self.windows.items():
            for i in np.flatnonzero(known[n:] - known[:-n] == n).tolist() if len(row) >= n else ():
                hit = held.get(row[i:i + n].tobytes())
                if hit:
                    found.append([i, i + n])
                    items |= hit
        return merge(found), items


def merge(spans: list[list[int]]) -> list[list[int]]:
    """Union of [start, end) spans as disjoint spans in order."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def find_benchmark_windows(docs: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text",
                           max_words: int = MAX_WORDS) -> DataFrame:
    """``docs`` with n_words, hit_spans (word positions [start, end)) and hit_items.

    A window is ``size`` consecutive words of an item; a shorter item is one window.
    Null or empty texts have no words and no hits; an item without an id or without
    words is skipped; rows of one item_id count as one item. An empty benchmark hits
    nothing. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.size(F.split("text", r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+")).cast("long"))).first()[0] or 0
    blocks = -(-total // max_words) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in part.collect()], size))

        def start(shared=shared, later=block > 0):
            windows = shared.value

            def compute(texts, rows):
                spans, hits, counts = [], [], []
                before = zip(rows.column("hit_spans").to_pylist(), rows.column("hit_items").to_pylist()) if later else (((), ()) for _ in texts)
                for t, (old, old_items) in zip(texts, before):
                    words = words_of(t)
                    found, got = windows.find(words)
                    counts.append(len(words))
                    spans.append(merge([*old, *found]))
                    hits.append(sorted(got.union(old_items)))
                return counts, spans, hits
            return compute

        docs = map_texts(docs, text, _FOUND, start)
    return docs


def cut_words(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` without the given word spans; a line break stands where one was."""
    at = [m.span() for m in _WORD.finditer(text)]
    out, last = [], 0
    for a, b in spans:
        out.append(text[last:at[a][0]])
        last = at[b - 1][1]
    return b"\n".join([*out, text[last:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, size: int = 10, remove: str = "documents", text: str = "text") -> DataFrame:
    """``docs`` without benchmark text: hit documents go, or (``remove="spans"``) only the hit words."""
    found = find_benchmark_windows(packed(docs, text), benchmark, size, text)
    if remove == "documents":
        return unpacked(found.where(F.size("hit_spans") == 0), docs.columns)
    if remove != "spans":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")

    def start():
        def compute(texts, rows):
            return [[cut_words(t, s).decode() if s else old for t, s, old in
                     zip(texts, rows.column("hit_spans").to_pylist(), rows.column(text).to_pylist())]]
        return compute

    return unpacked(map_texts(found, text, T.StructType([T.StructField(text, T.StringType())]), start), docs.columns)


def run_benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark words and items found in each document of a folder's tables."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_windows(docs, spark.read.parquet(f"{path}/benchmark.parquet"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))
