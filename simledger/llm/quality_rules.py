"""Quality rules learned from labelled documents, as ordered threshold conditions.

Every text is measured with built-in functions (words, symbols, repeated lines and
repeated three-word windows). A decision list is learned from a bounded sample of
labelled rows: Spark counts the labels in cells of binned measurements, and sequential
covering grows one conjunction of thresholds after another on two thirds of the counts,
prunes each on the rest and takes out what it covers. The list becomes one ordered
``CASE WHEN`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simledger.llm.texts import packed, unpacked, written

SPACE = r"[\x20\x09-\x0D]"
#: Most labelled rows that the rules are learned from (those with the smallest id hashes).
SAMPLE_ROWS = 20_000
BINS = 16

#: What is counted in a text: words, their characters, kinds of characters, lines and what repeats.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_upper", "n_marks", "n_repeat_words", "n_lines", "n_dup_lines")
#: Measurements that conditions compare with thresholds, from the columns of ``measure``.
FEATURES = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, first places included.

    Windows are compared by a 64-bit hash, sorted with their places so that equal ones are neighbours.
    """
    def count(w):
        hashed = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                             lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("i")))
        twice = lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1).h == x.h) | (F.get(s, k + 1).h == x.h))
        found = bind(F.sort_array(hashed), twice)
        return F.size(F.array_distinct(F.flatten(F.transform(found, lambda x: F.array(x.i, x.i + 1, x.i + 2)))))
    return F.when(F.size(words) >= 4, bind(words, count)).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the MEASURES of each whole text; a null text counts as empty.

    Existing columns of these names are replaced.
    """
    only = lambda kept: F.length(F.regexp_replace("_text", f"[^{kept}]+", "")).cast("long")
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    columns = [c for c in docs.columns if c not in MEASURES]
    split = (packed(docs.select(columns), text).withColumn("_text", F.coalesce(text, F.lit("")))
             .withColumn("_words", F.array_remove(F.split("_text", f"{SPACE}+"), "")))
    counted = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": only("#*$%&|<>"), "n_upper": only("A-Z"), "n_marks": only("!?"),
        "_lines": bind(lines, lambda x: F.array(F.size(x), F.size(F.array_distinct(x)))),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
    }).withColumns({"n_lines": F.col("_lines")[0].cast("long"), "n_dup_lines": (F.col("_lines")[0] - F.col("_lines")[1]).cast("long")})
    return unpacked(counted, [*columns, *MEASURES])


@dataclass(frozen=True)
class Condition:
    """``feature > value`` if above, else ``feature <= value``; ``cut`` is the value's place among the bins."""

    feature: str
    cut: int
    above: bool
    value: float

    def holds(self, bins: dict[str, int]) -> bool:
        return (bins[self.feature] > self.cut) == self.above

    def __str__(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.value!r}D"


Rule = tuple[Condition, ...]


def _covered(cells, rule):
    """Counts (rejected label, kept label) of the cells for which all conditions hold."""
    bad = good = 0
    for bins, b, g in cells:
        if all(c.holds(bins) for c in rule):
            bad, good = bad + b, good + g
    return bad, good


def _grow(cells, conditions) -> Rule:
    """Add the condition of the highest information gain until no labelled-good row is covered or none gains."""
    rule: Rule = ()
    bad, good = _covered(cells, rule)
    while good:
        def gain(c):
            b, g = _covered(cells, (c,))
            return b * (log2(b / (b + g)) - log2(bad / (bad + good))) if b else 0.0
        best = max(conditions, key=gain)
        if gain(best) <= 1e-9:
            break
        rule, cells = (*rule, best), [x for x in cells if best.holds(x[0])]
        bad, good = _covered(cells, ())
    return rule


def _prune(rule: Rule, cells) -> Rule:
    """The prefix of the rule with the best balance of right and wrong rejections on unseen counts."""
    def worth(n):
        bad, good = _covered(cells, rule[:n])
        return (bad - good) / (bad + good + 1)
    return rule[:max(range(1, len(rule) + 1), key=worth)] if rule else rule


def learn_rules(measured: DataFrame, label: str = "quality", bins: int = BINS, precision: float = 0.75) -> list[Rule]:
    """Ordered rejection rules from labelled measurements (label 0: reject, 1: keep).

    Only label counts of binned measurements reach the driver, one row for each
    occupied cell. Without rows of both labels there are no rules.
    """
    named = measured.where(F.col(label).isin(0, 1)).select(label, F.pmod(F.hash(*map(F.expr, FEATURES.values())), F.lit(3)).alias("fold"),
                                                          *(F.expr(e).alias(n) for n, e in FEATURES.items()))
    shares = [i / bins for i in range(1, bins)]
    cuts = named.agg(*(F.percentile_approx(n, shares, 10_000).alias(n) for n in FEATURES)).first().asDict()
    cuts = {n: sorted(set(v or ())) for n, v in cuts.items()}
    binned = [sum((F.col(n) > v).cast("int") for v in cuts[n]) + F.lit(0) for n in FEATURES]
    counted = (named.select("fold", label, *(b.alias(n) for n, b in zip(FEATURES, binned)))
               .groupBy("fold", *FEATURES).agg(F.count_if(F.col(label) == 0).alias("bad"), F.count_if(F.col(label) == 1).alias("good")))
    rows = [({n: r[n] for n in FEATURES}, r["bad"], r["good"], r["fold"]) for r in counted.collect()]
    grow, prune = ([r[:3] for r in rows if (r[3] == 2) == held] for held in (False, True))
    conditions = [Condition(n, i, above, float(v)) for n, vs in cuts.items() for i, v in enumerate(vs) for above in (True, False)]
    rules: list[Rule] = []
    while conditions and _covered(grow, ())[0]:
        rule = _prune(_grow(grow, conditions), prune)
        bad, good = (sum(x) for x in zip(_covered(grow, rule), _covered(prune, rule)))
        if not rule or bad < precision * (bad + good):
            break
        rules.append(rule)
        grow, prune = ([x for x in cells if not all(c.holds(x[0]) for c in rule)] for cells in (grow, prune))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """One ordered expression: false for a text that some rule rejects, else true."""
    whens = "".join(f" WHEN {' AND '.join(map(str, rule))} THEN false" for rule in rules)
    return F.expr(f"CASE{whens} ELSE true END") if rules else F.lit(True)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents, those whose ids have the smallest hashes."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.drop(label).join(chosen, "doc_id")


def base_failure() -> Column:
    """Too short, or mostly made of repeated word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def run_quality_rules(spark: SparkSession, path: str) -> DataFrame:
    """Counts and verdict for every document; the rules are learned from the ``quality`` labels."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    sample = labelled_sample(docs, spark.read.parquet(f"{path}/labels.parquet"), "quality")
    # Written first, or Spark measures all documents before it joins the labels.
    measured = measure(written(spark, sample, "quality-sample")).where(~base_failure()).drop("text")
    rules = learn_rules(written(spark, measured, "quality-measures"))
    judged = measure(docs).withColumn("base_failed", base_failure())
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & verdict(rules)).alias("kept"))
