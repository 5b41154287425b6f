"""Ranked search against scoring every pair of item and document."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from simledger.llm import ranked_search
from simledger.llm.texts import words_of
from tests.llm.conftest import as_bag


def plain_ranking(texts, items, top):
    held = [(i, Counter(words_of((t or "").encode()))) for i, t in texts]
    documents, total = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * c.total() * documents // total
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words_of(text.encode()) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])]
    return out


# Made-up items: one without matches, one with repeated words, one like many documents.
ITEMS = [("none", "zzzzqq"), ("twice", "The the END end"), ("common", "of the and de la"), ("word", "one")]


@pytest.mark.parametrize("max_chars, top", [(ranked_search.MAX_CHARS, 10), (10_000, 3)])
def test_ranking(spark, folder, docs, texts, none, max_chars, top):
    bench = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").cast("string").alias("item_id"), "text")
    known = [*map(tuple, bench.collect()), *ITEMS]
    items = spark.createDataFrame([*known, known[0], ("null", None), (None, "one")], "item_id string, text string")
    got = ranked_search.rank_documents(docs, items, top, max_chars=max_chars).collect()
    assert as_bag(got) == as_bag(plain_ranking(texts, known, top))
    assert ranked_search.rank_documents(none, items).count() == ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_bounds_are_never_below_scores(texts, monkeypatch):
    monkeypatch.setattr(ranked_search, "PLACES", 16)
    counts = [Counter(words_of((t or "").encode())) for _, t in texts]
    items = [{b"the": 100, b"of": 7}, {b"one": 3}]
    lengths = [ranked_search.stretch(c.total(), len(texts), sum(x.total() for x in counts)) for c in counts]
    bounds = ranked_search.Search(items, len(texts), 1, 5).bounds(counts, lengths)
    exact = [[sum(w * ranked_search.impact(c[t], m) for t, w in terms.items() if c[t]) for terms in items] for c, m in zip(counts, lengths)]
    assert (bounds >= np.array(exact)).all() and np.array(exact).any()
