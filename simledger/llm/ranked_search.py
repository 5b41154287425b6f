"""Ranked lexical search of stated items over all documents, with hashed max-sketches.

A term's score in a document is its weight (how few documents have it) times its impact (how
often the document has it, for its length). Each document's impacts fold into a sketch: a
short vector of hashed places, each with the largest impact that fell there. A place is never
below the impact of any of its terms, so one matrix product gives, for a batch of documents and
all items, sums that no true score exceeds. Each item then has its documents scored exactly in
descending order of these bounds, until a bound is below the worst score that still ranks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from heapq import heappush, heappushpop
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from simledger.llm.texts import as_bytes, in_small_batches, pieces, words_of

#: Places of a sketch.
PLACES = 2048
#: Characters of items that are searched in one pass over the documents.
MAX_CHARS = 1 << 20
#: Share of a document's length in its impacts, in hundredths, and the constants of impacts.
LENGTH_SHARE = 75
GAIN, DAMPING = 10**9, 8


def weigh(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` have, in thousandths."""
    return floor(1000 * log((2 * documents + 2) / (2 * holding + 1)))


def stretch(words, documents: int, total: int):
    """Length of a document relative to the mean of ``total / documents``, in hundredths."""
    return 100 - LENGTH_SHARE + LENGTH_SHARE * words * documents // total


def impact(times, length):
    """What ``times`` occurrences count in a document of the given relative length."""
    return GAIN * times // (1000 * times + DAMPING * length)


def _narrow(docs: DataFrame, text: str) -> DataFrame:
    return in_small_batches(docs.select("doc_id", F.col(text).alias("text")))


def count_terms(docs: DataFrame, text: str = "text", wanted: Iterable[bytes] = ()) -> tuple[int, int, dict[bytes, int]]:
    """Over all documents: those with a term, their terms with repeats, and those holding each wanted term."""
    shared = docs.sparkSession.sparkContext.broadcast(frozenset(wanted))

    def run(batches):
        holding, some, total = Counter(), 0, 0
        for batch in batches:
            for piece in pieces(batch, "text"):
                for t in as_bytes(piece.column("text")):
                    words = words_of(t)
                    some += bool(words)
                    total += len(words)
                    holding.update(shared.value.intersection(words))
        # The empty term carries the task's totals.
        yield pa.RecordBatch.from_pydict({"term": pa.array([b"", *holding], pa.binary()), "holding": pa.array([some, *holding.values()], pa.int64()),
                                          "words": pa.array([total] + [0] * len(holding), pa.int64())})

    counted = _narrow(docs, text).mapInArrow(run, "term binary, holding long, words long").groupBy("term").agg(F.sum("holding"), F.sum("words")).collect()
    known = {bytes(term): (holding, words) for term, holding, words in counted}
    some, total = known.pop(b"", (0, 0))
    return some, total, {term: holding for term, (holding, _) in known.items()}


class Search:
    """Items as terms with weights, and the best documents that each has met."""

    def __init__(self, items: list[dict[bytes, int]], documents: int, total: int, top: int):
        self.items, self.documents, self.total, self.top = items, documents, total, top
        self.best: list[list[tuple[int, int]]] = [[] for _ in items]
        self.places = np.zeros((PLACES, len(items)))
        for i, terms in enumerate(items):
            for term, weight in terms.items():
                self.places[crc32(term) % PLACES, i] += weight

    def bounds(self, counts: list[Counter], lengths: list[int]) -> np.ndarray:
        """For each document and item a sum that the score doesn't exceed; whole numbers, exact as doubles."""
        sizes = [len(c) for c in counts]
        of = np.repeat(np.arange(len(counts)), sizes)
        place = np.fromiter((crc32(t) for c in counts for t in c), np.int64, sum(sizes)) % PLACES
        times = np.fromiter((n for c in counts for n in c.values()), np.int64, sum(sizes))
        worth = impact(times, np.repeat(np.array(lengths, np.int64), sizes))
        # Of several values for one place the last stays, which is the largest.
        order = np.argsort(worth, kind="stable")
        sketches = np.zeros((len(counts), PLACES))
        sketches[of[order], place[order]] = worth[order]
        return sketches @ self.places

    def add(self, numbers: list[int], texts: list[bytes]) -> None:
        """Rank a batch of documents among those met before."""
        words = [words_of(t) for t in texts]
        counts, lengths = [Counter(w) for w in words], [stretch(len(w), self.documents, self.total) for w in words]
        bounds = self.bounds(counts, lengths)
        for i, (terms, best) in enumerate(zip(self.items, self.best)):
            column = bounds[:, i]
            open_ = np.flatnonzero(column >= (best[0][0] if len(best) == self.top else 1))
            for d in open_[np.argsort(-column[open_], kind="stable")].tolist():
                if len(best) == self.top and column[d] < best[0][0]:
                    break
                held = counts[d]
                score = sum(weight * impact(held[t], lengths[d]) for t, weight in terms.items() if t in held)
                if score:
                    (heappush if len(best) < self.top else heappushpop)(best, (score, -numbers[d]))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, text: str = "text", max_chars: int = MAX_CHARS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each item with a score above 0.

    Equal scores rank by ascending doc_id. Rows of one item_id are one item with the words of its
    distinct texts; those without an id or text are skipped. Documents without an id count in the
    statistics, but don't rank. Every item meets all documents: items of over ``max_chars``
    characters in all are searched in several passes.
    """
    spark = docs.sparkSession
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id long, score long"
    known = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = (known.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // max_chars + 1
    found = spark.createDataFrame([], schema)
    kinds = [to_arrow_type(f.dataType) for f in found.schema]
    for block in range(blocks):
        terms: dict = {}
        for item, words in known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            terms.setdefault(item, Counter()).update(words_of(words.encode()))
        documents, total, holding = count_terms(docs, text, {t for own in terms.values() for t in own})
        weighted = {item: {t: n * weigh(documents, holding[t]) for t, n in own.items() if t in holding} for item, own in terms.items()}
        if not holding:
            continue
        shared = spark.sparkContext.broadcast((weighted, documents, total))

        def run(batches, shared=shared):
            weighted, documents, total = shared.value
            search = Search(list(weighted.values()), documents, total, top)
            for batch in batches:
                for piece in pieces(batch, "text"):
                    search.add(piece.column("doc_id").to_pylist(), as_bytes(piece.column("text")))
            rows = [(item, -number, score) for item, best in zip(weighted, search.best) for score, number in best]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["item_id", "doc_id", "score"])

        found = found.union(_narrow(docs.where("doc_id is not null"), text).mapInArrow(run, schema))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, path: str) -> DataFrame:
    """The ten best documents of each benchmark item of a folder."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    return rank_documents(docs, spark.read.parquet(f"{path}/benchmark.parquet"))
