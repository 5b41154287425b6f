"""Groups of spelling variants, by permuterm rotations.

Every word gets an end mark and is written in all its rotations. Sorted, rotations with a
common beginning stand together. Where two words differ in one character, the rotations that
end with it agree in all before it; where one word lacks the character, its whole rotation is
that same beginning. So each beginning that skips a rotation's last character is a range that
holds all words one edit apart there, and scanning the ranges finds every such pair. A range
has at most one word for each character and one without, however large the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simledger.llm.texts import WORD_BYTES, as_bytes, in_small_batches, pieces, written

#: Runs of Latin letters.
WORD = re.compile("[a-zÀ-ÿ]+")
_LOWER = bytes(WORD_BYTES[b] if 65 <= b <= 90 else b for b in range(256))
#: End of a word in its rotations; no word holds it.
MARK = "$"
#: Words that a task counts before it sends them on.
HELD_WORDS = 1 << 18
#: A word is a variant of a near one that is so many times as frequent.
RATIO = 2


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often each word stands in all texts, with A-Z in lower case. Null texts have none."""
    def run(batches):
        counts = Counter()
        send = lambda: pa.RecordBatch.from_pydict({"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())})
        for batch in batches:
            for piece in pieces(batch, "text"):
                for t in as_bytes(piece.column("text")):
                    counts.update(WORD.findall(t.translate(_LOWER).decode()))
                if len(counts) > HELD_WORDS:
                    yield send()
                    counts.clear()
        yield send()

    found = in_small_batches(docs.select(F.col(text).alias("text"))).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def find_near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, nearest): for words with others one edit away, their number and the most frequent one.

    ``words`` has distinct words and their counts. ``nearest`` is a struct of form_n and form;
    of equally frequent words it is the first in code point order.
    """
    # gap tells how a word stands in a range: 0 lacks the character, 1 has it, 2 has it
    # behind an equal one. Dropping either of two equal characters gives the same word, which counts once.
    turned = f"concat(word, '{MARK}', word)"
    ranges = F.expr(f"""flatten(transform(sequence(1, length(word) + 1), i -> filter(array(
        struct(substring({turned}, i, length(word) + 1) AS beginning, 0 AS gap),
        struct(substring({turned}, i + 1, length(word)) AS beginning, IF(i > 1 AND substring(word, i, 1) = substring(word, i - 1, 1), 2, 1) AS gap)
    ), r -> r.gap = 0 OR i <= length(word))))""")
    spread = words.select("word", "n", F.explode(ranges).alias("r")).select("r.beginning", F.struct("word", "n", "r.gap").alias("member"))
    groups = spread.groupBy("beginning").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    others = F.expr("filter(members, o -> o.word != m.word AND abs(o.gap - m.gap) < 2)")
    near = groups.select(F.explode("members").alias("m"), "members").select(F.col("m.word").alias("word"), others.alias("others")).where(F.size("others") > 0)
    least = F.array_min(F.transform("others", lambda o: F.struct((-o["n"]).alias("below"), o["word"].alias("form"))))
    best = near.select("word", F.size("others").alias("found"), least.alias("least")).groupBy("word").agg(F.sum("found").alias("n_near"), F.min("least").alias("least"))
    return best.select("word", "n_near", F.struct((-F.col("least.below")).alias("form_n"), F.col("least.form").alias("form")).alias("nearest"))


def follow_forms(links: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) of each word end.

    Every pass doubles the steps taken, and a form is more frequent than its word, so chains are short.
    """
    spark = links.sparkSession
    now = written(spark, links.select("word", F.col("form").alias("root")), "spelling-roots")
    moved = True
    while moved:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(spark, now.join(further, "root", "left"), "spelling-roots")
        moved = not step.where("next is not null").isEmpty()
        now = step.select("word", F.coalesce("next", "root").alias("root"))
    return now


def group_variants(words: DataFrame, letters: int = 5, least: int = 3, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for counted ``words`` of enough letters and occurrences.

    Two words are near if one edit apart: a character inserted, deleted or replaced. A word's
    form is its most frequent near word, if that is at least ``ratio`` times as frequent; the
    root is where following forms ends. An empty table gives no rows.
    """
    spark = words.sparkSession
    held = written(spark, words.where((F.length("word") >= letters) & (F.col("n") >= least)).select("word", "n"), "spelling-words")
    joined = held.join(find_near_words(held), "word", "left")
    frequent = F.col("nearest.form_n") >= ratio * F.col("n")
    near = written(spark, joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("nearest.form")).alias("form"),
                                        F.when(frequent, F.col("nearest.form_n")).alias("form_n")), "spelling-near")
    roots = follow_forms(near.where("form is not null").select("word", "form"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
