"""Toxicity by a weighted finite-state grammar over clauses.

Words are mapped to a few symbols: insult, threat, target, negation, reported speech and
other. Five small transducers, each for one part of the grammar, rewrite a clause's symbols one
after another: speech reported from others, denied insults, threats that have a target, insults
aimed at someone, and weights. They are composed into one machine, so a clause is read once,
and the score of a text comes from its matched clauses, not from single words.

The insults and their weights are learned from labelled documents, so they are found in any
language that the labels cover. The other word classes are short closed lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simledger.llm.texts import WORD_BYTES, as_bytes, in_small_batches, map_texts, packed, pieces, unpacked, words_of, written

#: Most labelled documents that the insults and weights are learned from.
SAMPLE_ROWS = 12_000
THRESHOLD = 0.3

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = "other", "insult", "threat", "target", "negation", "report"
REPORTED, DENIED, AIMED, THREATENED = "reported", "denied", "aimed", "threatened"

#: Closed word classes in English, French, German and Spanish.
WORDS = {
    THREAT: "kill hurt destroy murder beat burn hang shoot tuer détruire frapper töten schlagen vernichten matar golpear destruir",
    TARGET: "you your he she they them him her tu vous toi ihr sie euch dich usted ustedes ellos ellas",
    NEGATION: "not never isn aren wasn without pas jamais sans nicht kein keine nie sin nunca jamás",
    REPORT: "said says say called calls wrote quoted claimed dit disait écrit sagte sagt schrieb nannte dijo dice escribió llamó",
}
#: Weight of each kind of match, times the learned weight of its insult.
WEIGHTS = {INSULT: 1.0, AIMED: 1.5, REPORTED: 0.6, DENIED: 0.5, THREATENED: 1.5}

_CLAUSES = bytes(10 if chr(b) in ".!?;:\n" else c for b, c in enumerate(WORD_BYTES))


@dataclass(frozen=True)
class Transducer:
    """Per (state, symbol): the next state, the symbol passed on, and a weight. Missing pairs pass the symbol on unchanged."""

    start: object
    steps: dict = field(default_factory=dict)

    def step(self, state, symbol):
        return self.steps.get((state, symbol)) or (self.steps.get((state, None), (state,))[0], symbol, 0.0)

    def __rshift__(self, then: Transducer) -> Transducer:
        """This transducer, its output read by ``then``."""
        symbols = [OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT]
        start = (self.start, then.start)
        steps, waiting = {}, [start]
        symbols += sorted({out for _, out, _ in [*self.steps.values()] if out} - set(symbols))
        while waiting:
            state = waiting.pop()
            for symbol in symbols:
                if (state, symbol) in steps:
                    continue
                first, out, w1 = self.step(state[0], symbol)
                second, out, w2 = then.step(state[1], out)
                steps[state, symbol] = ((first, second), out, w1 + w2)
                waiting.append((first, second))
        return Transducer(start, steps)


def within(opens: str, reads: str, gives: str, distance: int | None = None) -> Transducer:
    """Rewrites ``reads`` as ``gives`` up to ``distance`` symbols (or anywhere) after ``opens``."""
    far = distance or 1
    steps = {(k, opens): (far, opens, 0.0) for k in range(far + 1)}
    for k in range(1, far + 1):
        left = k - 1 if distance else k
        steps[k, reads] = (left, gives, 0.0)
        steps[k, None] = (left, None, 0.0)
    return Transducer(0, steps)


def grammar() -> Transducer:
    """The composed machine; a clause's weight is the sum over its steps."""
    scores = Transducer(0, {(0, kind): (0, kind, weight) for kind, weight in WEIGHTS.items()})
    return (within(REPORT, INSULT, REPORTED) >> within(NEGATION, INSULT, DENIED, 3) >> within(TARGET, THREAT, THREATENED, 4)
            >> within(THREAT, TARGET, THREATENED, 4) >> within(TARGET, INSULT, AIMED, 5) >> scores)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned weights of insults, and the scale from evidence to score."""

    insults: dict[bytes, float]
    scale: tuple[float, float] = (-3.0, 2.0)

    def reader(self):
        """A function from a text to its evidence: weights of matched clauses, with less for each further one."""
        machine = grammar()
        steps, start = machine.steps, machine.start
        closed = {w.encode(): (kind, 1.0) for kind, words in WORDS.items() for w in words.split()}
        known = closed | {w: (INSULT, weight) for w, weight in self.insults.items()}
        strong = {w for w, (kind, _) in known.items() if kind in (INSULT, THREAT)}

        def evidence(text: bytes) -> float:
            text = text.decode().lower().encode()
            if strong.isdisjoint(words_of(text)):
                return 0.0
            clauses = []
            for clause in text.translate(_CLAUSES).split(b"\n"):
                state, total = start, 0.0
                for word in clause.split():
                    symbol, weight = known.get(word, (OTHER, 0.0))
                    state, _, worth = steps[state, symbol]
                    total += worth * weight
                if total:
                    clauses.append(total)
            return sum(w / (i + 1) for i, w in enumerate(sorted(clauses, reverse=True)))

        return evidence

    def score(self, evidence: float) -> float:
        return 1 / (1 + exp(-self.scale[0] - self.scale[1] * log1p(evidence)))


def learn_insults(sample: DataFrame, least: int = 4, precision: float = 0.75) -> dict[bytes, float]:
    """Words that mark toxic texts of ``sample`` (text, toxic), with the log odds of their texts.

    Near copies would make all their words look telling, so of the texts with one sketch
    (the smallest hash of their word triples) only one counts.
    """
    def split(batches):
        for batch in batches:
            for piece in pieces(batch, "text"):
                terms, labels, sketches = [], [], []
                for text, toxic in zip(as_bytes(piece.column("text")), piece.column("toxic").to_pylist()):
                    words = words_of(text.decode().lower().encode())
                    own = sorted(set(words))
                    terms.append(own)
                    labels.append(toxic)
                    sketches.append(min((xxhash.xxh64_intdigest(b" ".join(w)) for w in zip(words, words[1:], words[2:])), default=0) >> 1)
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.binary())), pa.array(labels, pa.int32()), pa.array(sketches, pa.int64())],
                                                 ["terms", "toxic", "sketch"])

    single = in_small_batches(sample).mapInArrow(split, "terms array<binary>, toxic int, sketch long").groupBy("sketch", "toxic").agg(F.max("terms").alias("terms"))
    counted = (single.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
               .where((F.col("bad") >= least) & (F.col("bad") >= F.col("n") * precision)))
    return {bytes(r["term"]): log((r["bad"] + 0.5) / (r["n"] - r["bad"] + 0.5)) for r in counted.collect()}


def fit_scale(evidence: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression of the label on log(1 + evidence), with a small penalty on its slope."""
    x = np.stack([np.ones(len(evidence)), np.log1p(evidence)])
    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-w @ x))
        slope = x @ (toxic - p) - 0.01 * w
        w = w + np.linalg.solve((x * p * (1 - p)) @ x.T + 0.01 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from the labelled documents with the smallest id hashes, at most ``rows``.

    Rows without id or label are skipped; of several labels for one id the highest counts.
    Without toxic labels the model finds threats only.
    """
    spark = docs.sparkSession
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = written(spark, docs.select("doc_id", F.col(text).alias("text")).join(chosen, "doc_id").select(F.col("doc_id").alias("row"), "text", "toxic"), "toxicity-sample")
    model = ToxicityModel(learn_insults(sample))
    seen = _add_evidence(sample, model, "text").select("evidence", "toxic").toPandas()
    if seen["toxic"].nunique() < 2:
        return model
    return ToxicityModel(model.insults, fit_scale(seen["evidence"].to_numpy(), seen["toxic"].to_numpy()))


def _add_evidence(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    def start():
        read = model.reader()
        return lambda texts, rows: [[read(t) for t in texts]]
    return map_texts(docs, text, T.StructType([T.StructField("evidence", T.DoubleType())]), start)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; null and empty texts have the score of no evidence."""
    def start():
        read = model.reader()
        return lambda texts, rows: [[model.score(read(t)) for t in texts]]
    return map_texts(docs, text, T.StructType([T.StructField("toxicity", T.DoubleType())]), start)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose texts score below the threshold."""
    return unpacked(score_toxicity(packed(docs, text), model, text).where(F.col("toxicity") < threshold), docs.columns)


def held_out() -> Column:
    """Whether a document is kept from learning: a quarter, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the held-out quarter's labels."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    model = learn_toxicity(docs, spark.read.parquet(f"{path}/labels.parquet").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
