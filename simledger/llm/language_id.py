"""Language of texts, by sparse multinomial logistic regression on character n-grams.

Features are the frequencies of letter n-grams in a text, weighted by how few texts have
them, in hashed buckets. The weights are learned by follow-the-regularised-leader with an
elastic net: each coordinate has its own step size, and the absolute part of the penalty
keeps most weights at zero. Rows are dealt to a few tasks, which learn from the state that
the pass before left; their states are averaged. Last, one temperature is fitted on texts
that were kept aside, so that a score says how often the prediction is right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simledger.llm.texts import as_bytes, in_small_batches, map_texts, pieces, written

#: Lengths of n-grams, and the number of hashed buckets.
WIDTHS = (1, 2, 3)
BUCKETS = 1 << 16
#: Texts to learn from, for each language (about; by their hash).
SAMPLE_ROWS = 3000
#: Characters whose n-grams are computed at once.
BLOCK = 1 << 18
#: Passes over the sample, and the tasks that share each.
PASSES, SHARDS = 4, 4
#: Step size, its smoothing, and the absolute and the squared penalty.
ALPHA, BETA, L1, L2 = 0.5, 0.1, 0.02, 0.01
#: Frequencies count for each so many n-grams, which brings features near 1.
PER = 100

UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else a space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def letters_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one space for all between them, and the text that each belongs to."""
    plain = [f" {t.decode().lower()} " for t in texts]
    code = _letters()[np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(p) for p in plain])
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] != 32) | (code[:-1] != 32) | (owner[1:] != owner[:-1])
    return code[keep], owner[keep]


def grams(code: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of each n-gram, in blocks; none spans two texts."""
    longest = max(WIDTHS)
    for at in range(0, len(code), BLOCK):
        part, text = code[at:at + BLOCK + longest - 1], owner[at:at + BLOCK + longest - 1]
        hashed = np.zeros(min(BLOCK, len(code) - at), np.uint32)
        for width in range(1, longest + 1):
            n = min(len(hashed), len(part) - width + 1)
            hashed = (hashed[:n] + part[width - 1:width - 1 + n]) * np.uint32(0x9E3779B1)
            if width in WIDTHS:
                one = text[:n] == text[width - 1:width - 1 + n]
                yield text[:n][one], ((hashed ^ (hashed >> np.uint32(15))) % np.uint32(BUCKETS))[one].astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, a row of weights for each bucket, and the temperature of scores."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def evidence(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A row of logits for each text, and whether it has a letter."""
        code, owner = letters_of(texts)
        sums, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for text, bucket in grams(code, owner):
            count += np.bincount(text, minlength=len(texts))
            for k in range(len(self.languages)):
                sums[:, k] += np.bincount(text, self.weights[k][bucket], len(texts))
        return sums / np.maximum(count, 1)[:, None], np.bincount(owner, code != 32, len(texts)) > 0

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability; no letters give ``und`` and 0."""
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        logits, known = self.evidence(texts)
        best, sure = logits.argmax(1), softmax(logits / self.temperature).max(1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, sure, 0.0).tolist()


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def sample_texts(labelled: DataFrame, text: str, lang: str, rows: int) -> DataFrame:
    """(label, key, text): about ``rows`` distinct texts of each language, those with the smallest hashes."""
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("label"), F.col(text).alias("text"))
    # One row for each language.
    sizes = F.broadcast(known.groupBy("label").agg(F.count("*").alias("size")))
    drawn = known.withColumn("key", F.xxhash64("text")).join(sizes, "label").where(F.pmod("key", F.lit(1 << 30)) * F.col("size") < rows * (1 << 30))
    return drawn.groupBy("label", "key").agg(F.first("text").alias("text"))


def count_grams(sample: DataFrame) -> DataFrame:
    """(label, key, buckets, shares): the n-grams of each sampled text and their frequencies."""
    def run(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                held = [np.unique(text.astype(np.int64) * BUCKETS + bucket, return_counts=True) for text, bucket in grams(*letters_of(as_bytes(piece.column("text"))))]
                keys, back = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
                counts = np.bincount(back, np.concatenate([n for _, n in held]))
                text = keys // BUCKETS
                shares = counts * PER / np.bincount(text, counts, piece.num_rows)[text]
                at = pa.array(np.searchsorted(text, np.arange(piece.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("label"), piece.column("key"), pa.ListArray.from_arrays(at, pa.array((keys % BUCKETS).astype(np.int32))),
                     pa.ListArray.from_arrays(at, pa.array(shares.astype(np.float32)))], ["label", "key", "buckets", "shares"])

    return in_small_batches(sample).mapInArrow(run, "label string, key long, buckets array<int>, shares array<float>")


class Leader:
    """State of follow-the-regularised-leader: for each class and bucket the gradients' adjusted sum and sum of squares."""

    def __init__(self, adjusted: np.ndarray, squares: np.ndarray):
        self.adjusted, self.squares = adjusted, squares

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.adjusted[:, at], self.squares[:, at]
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    def learn(self, at: np.ndarray, features: np.ndarray, label: int) -> None:
        old, n = self.weights(at), self.squares[:, at]
        error = softmax(old @ features)
        error[label] -= 1
        gradient = error[:, None] * features
        grown = n + gradient**2
        self.adjusted[:, at] += gradient - (np.sqrt(grown) - np.sqrt(n)) / ALPHA * old
        self.squares[:, at] = grown


def _rows(batch: pa.RecordBatch, rarity: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Label, buckets and weighted frequencies of each row."""
    buckets, shares = batch.column("buckets"), batch.column("shares")
    at, every, share = buckets.offsets.to_numpy(), buckets.values.to_numpy(), shares.values.to_numpy()
    for label, a, b in zip(batch.column("label").to_pylist(), at, at[1:]):
        yield label, every[a:b], share[a:b] * rarity[every[a:b]]


def _learn_pass(counted: DataFrame, languages: list[str], rarity: np.ndarray, state: Leader) -> Leader:
    """The average of the states that all shards reach from ``state``."""
    shared = counted.sparkSession.sparkContext.broadcast((rarity, state.adjusted, state.squares))

    def run(batches):
        rarity, adjusted, squares = shared.value
        own, number, seen = Leader(adjusted.copy(), squares.copy()), {x: i for i, x in enumerate(languages)}, 0
        for batch in batches:
            for label, at, features in _rows(batch, rarity):
                own.learn(at, features, number[label])
                seen += 1
        if seen:
            yield pa.RecordBatch.from_pydict({n: pa.array([x.astype("<f4").tobytes()], pa.binary()) for n, x in (("adjusted", own.adjusted), ("squares", own.squares))})

    dealt = counted.repartition(SHARDS, F.pmod(F.xxhash64("key"), F.lit(SHARDS))).sortWithinPartitions(F.xxhash64("key"), "label")
    reached = dealt.mapInArrow(run, "adjusted binary, squares binary").collect()
    return Leader(*(np.mean([np.frombuffer(r[i], "<f4").reshape(len(languages), -1) for r in reached], 0, np.float64) for i in (0, 1)))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature at which the labels are likeliest, by halving steps in its logarithm.

    One more wrong row is taken to exist than was seen, so a flawless sample gives no certainty.
    """
    doubt = 1 / (len(labels) + 2)
    target = np.full(logits.shape, doubt / max(logits.shape[1] - 1, 1))
    target[np.arange(len(labels)), labels] = 1 - doubt
    loss = lambda t: -(target * np.log(softmax(logits / np.exp(t)) + 1e-300)).sum(1).mean()
    at, step = 0.0, 2.0
    while step > 1e-3:
        at = min((at - step, at, at + step), key=loss)
        step /= 2
    return float(np.exp(at))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of the languages in ``labelled``, from about ``rows`` texts of each.

    Rows without text or language are skipped, and equal texts of a language count once. A
    fifth of the sample is for the temperature only. No rows give a model that knows none.
    """
    spark = labelled.sparkSession
    counted = written(spark, count_grams(sample_texts(labelled, text, lang, rows)), "language-sample")
    languages = sorted(r.label for r in counted.select("label").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS)))
    aside = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(5)) == 0
    held = np.zeros(BUCKETS)
    spread = counted.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n")).toPandas()
    held[spread["bucket"]] = spread["n"]
    rarity = np.log((counted.count() + 1) / (held + 1)) + 1
    state = Leader(*np.zeros((2, len(languages), BUCKETS)))
    taught = counted.where(~aside)
    if taught.isEmpty():
        taught = counted
    for _ in range(PASSES):
        state = _learn_pass(taught, languages, rarity, state)
    weights = state.weights()
    shared = spark.sparkContext.broadcast((rarity, weights))

    def run(batches):
        rarity, weights = shared.value
        for batch in batches:
            rows = [(label, (weights[:, at] @ features).tolist()) for label, at, features in _rows(batch, rarity)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.float64()))], ["label", "logits"])

    seen = counted.where(aside).mapInArrow(run, "label string, logits array<double>").collect()
    heat = fit_temperature(np.array([r.logits for r in seen]), np.array([languages.index(r.label) for r in seen])) if seen else 1.0
    return LanguageModel(languages, (weights * rarity * PER).astype(np.float32), heat)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and lang_score (0 to 1).

    Null texts and texts without a letter get ``und`` and a score of 0, as do all texts if the
    model knows no language. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, T.StructType.fromDDL("lang_pred string, lang_score double"), lambda: lambda texts, rows: shared.value.predict(texts))


def held_out() -> Column:
    """Whether a document is kept from learning: a third, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def run_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document by a model that has not seen the held-out third."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    model = learn_languages(docs.where(~held_out()).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
