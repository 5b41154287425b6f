"""License notices in texts: exact phrases, and fuzzy matches of the phrases and of short notices.

A notice may differ by up to ``max_edits`` characters. It is split into one more piece
than that, so at least one piece stands unchanged in every match (pigeonhole); exact
searches for the pieces find the places worth a look, and only there a bounded-error
regular expression verifies the match and counts its edits. A phrase may differ less the
shorter it is, and never in the word that names its license: one letter turns "cc by nc"
into another license. That word is then what is searched for. All matching is on the
text's lower-case words joined by single spaces, so line breaks and marks don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simledger.llm.texts import map_texts, words_of

#: Phrases that name a license wherever their words stand in a row, with its label.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
#: Words of the phrases that tell licenses apart, so a fuzzy match has them unchanged.
NAMES = frozenset({"mit", "2", "nc"})
#: A phrase may have one edit for so many characters.
EDIT_CHARS = 8

#: Short notices searched with errors, with the label of their license.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person", "mit"),
    ("redistribution and use in source and binary forms", "bsd"),
    ("gnu general public license", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("mozilla public license", "mpl-2"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("creative commons attribution sharealike", "cc-by-sa"),
    ("all rights reserved", "proprietary"),
)
MAX_EDITS = 2

_SPAN = T.StructType([T.StructField("label", T.StringType()), T.StructField("start_word", T.LongType()),
                      T.StructField("end_word", T.LongType()), T.StructField("edits", T.LongType())])
_ADDED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("exact_spans", T.ArrayType(_SPAN)),
                       T.StructField("fuzzy_spans", T.ArrayType(_SPAN)), T.StructField("license_score", T.DoubleType())])


@dataclass(frozen=True)
class Notice:
    """A notice's words, its pieces with their places in it, and the expression that verifies a match.

    With a ``name``, one of its words, a match has that word unchanged and starts and ends with whole words.
    """

    text: bytes
    label: str
    max_edits: int
    name: bytes = b""

    @property
    def pattern(self) -> regex.Pattern:
        near = lambda part: rb"(?:%s){e<=%d}" % (part, self.max_edits)
        if not self.name:
            return regex.compile(b"(?b)" + near(self.text))
        before, after = (b" %s " % self.text).split(b" %s " % self.name, 1)
        parts = [near(before.strip())] * bool(before) + [self.name] + [near(after.strip())] * bool(after)
        return regex.compile(b"(?b)(?<= )%s(?= )" % b" ".join(parts))

    @property
    def seeds(self) -> list[tuple[bytes, int]]:
        if self.name:
            word = b" %s " % self.name
            return [(word, (b" %s " % self.text).index(word) - 1)]
        n = self.max_edits + 1
        cuts = [len(self.text) * i // n for i in range(n + 1)]
        return [(self.text[a:b], a) for a, b in zip(cuts, cuts[1:])]


def places(text: bytes, piece: bytes):
    """Every start of ``piece`` in ``text``, overlapping ones too."""
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def matches_between(text: bytes, start: int, stop: int, pattern: regex.Pattern, max_edits: int):
    """Every match in a region, in order. A search gives the region's best match, so worse ones before it are searched for too."""
    while (m := pattern.search(text, start, stop)) and sum(m.fuzzy_counts) <= max_edits:
        yield from matches_between(text, start, m.start(), pattern, max_edits)
        yield (*m.span(), sum(m.fuzzy_counts))
        start = m.end()


def matches_in_region(text: bytes, start: int, stop: int, notice: Notice, pattern: regex.Pattern):
    """Every match in a region of any length, searched in windows of a few matches' length.

    A match that ends near its window's end is left to the next window, which holds it whole.
    """
    longest = len(notice.text) + notice.max_edits + 2
    while start < stop:
        edge = min(start + 16 * longest, stop)
        for a, b, edits in matches_between(text, start, edge, pattern, notice.max_edits):
            if edge < stop and b > edge - longest:
                break
            yield a, b, edits
            start = b
        start = stop if edge == stop else max(start, edge - 2 * longest)


def fuzzy_matches(text: bytes, notice: Notice, seeds, pattern) -> list[tuple[int, int, int]]:
    """(start, end, edits) of the notice's matches with at most its number of edits.

    Neighbouring candidate places are verified as one region, so each match is reported once.
    """
    reach = notice.max_edits + 1
    regions: list[list[int]] = []
    for a, b in sorted((s - at - reach, s - at + len(notice.text) + reach) for piece, at in seeds for s in places(text, piece)):
        if regions and a <= regions[-1][1]:
            regions[-1][1] = max(b, regions[-1][1])
        else:
            regions.append([max(a, 0), b])
    return [m for a, b in regions for m in matches_in_region(text, a, min(b, len(text)), notice, pattern)]


def scan_licenses(docs: DataFrame, text: str = "text", phrases=PHRASES, notices=NOTICES, max_edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` with n_words, exact_spans, fuzzy_spans (word positions) and license_score.

    The score is 1 for an exact phrase, else the share of unchanged characters of the
    best fuzzy match, else 0. Null and empty texts have no spans. A text that repeats a
    notice has a span for each place; a phrase within a span of its license has none of its
    own among the fuzzy ones. Existing columns of these names are replaced.
    """
    exact = [(f" {p} ".encode(), label, p.count(" ") + 1) for p, label in phrases]
    fuzzy = [Notice(n.encode(), label, max_edits) for n, label in notices]
    short = [Notice(p.encode(), label, min(max_edits, len(p) // EDIT_CHARS), next((w.encode() for w in p.split() if w in NAMES), b""))
             for p, label in phrases]

    def start():
        search = [(n, n.seeds, n.pattern, is_phrase) for group, is_phrase in ((fuzzy, False), (short, True)) for n in group]

        def compute(texts, rows):
            counts, exacts, fuzzies, scores = [], [], [], []
            for t in texts:
                words = words_of(t)
                line = b" %s " % b" ".join(words)
                # The blank before a word has as many blanks before it as the word has words.
                found = [(label, w := line.count(b" ", 0, at), w + n, 0) for p, label, n in exact for at in places(line, p)]
                near, best = [], 1.0 if found else 0.0
                inside = {(label, w) for label, a, b, _ in found for w in range(a, b)}
                for notice, seeds, pattern, is_phrase in search:
                    for a, b, edits in fuzzy_matches(line, notice, seeds, pattern):
                        got = line[a:b]
                        a, b = a + len(got) - len(got.lstrip()), b - len(got) + len(got.rstrip())
                        best = max(best, 1 - edits / len(notice.text))
                        first, end = line.count(b" ", 0, a) - 1, line.count(b" ", 0, b)
                        if is_phrase and {(notice.label, first), (notice.label, end - 1)} <= inside:
                            continue
                        near.append((notice.label, first, end, edits))
                        inside.update((notice.label, w) for w in range(first, end))
                counts.append(len(words))
                exacts.append(found)
                fuzzies.append(near)
                scores.append(best)
            names = [f.name for f in _SPAN]
            return counts, *([[dict(zip(names, s)) for s in row] for row in col] for col in (exacts, fuzzies)), scores
        return compute

    return map_texts(docs, text, _ADDED, start)


def run_license_scan(spark: SparkSession, path: str) -> DataFrame:
    """License labels of every document, with the places of the exact phrases."""
    found = scan_licenses(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text"))
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    exact, fuzzy = F.col("exact_spans"), F.col("fuzzy_spans")
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
                        F.array_min(exact.start_word).alias("first_word"), F.array_max(exact.start_word).alias("last_word"),
                        join(exact.label).alias("base_labels"), join(F.concat(exact.label, fuzzy.label)).alias("labels"),
                        F.col("license_score").alias("score"), "fuzzy_spans")
