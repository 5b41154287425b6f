"""Language identification: held-out accuracy, and plain versions of its parts."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from simledger.llm import language_id
from tests.llm.conftest import as_bag


def test_languages_of_held_out_documents(spark, folder):
    path = folder.replace("sf0.001", "sf0.01")
    known = spark.read.parquet(f"{path}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    got = language_id.run_languages(spark, path).where("held_out").join(known, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.98 * len(got) > 200
    assert all(0 < r.score < 1 for r in got)


def test_odd_texts(spark, docs, texts, none):
    model = language_id.learn_languages(docs.select("text", F.when(F.length("text") % 2 == 0, "even").otherwise("odd").alias("lang")), rows=50)
    assert model.languages == ["even", "odd"]
    clash = docs.withColumn("lang_pred", F.lit(7))
    got = language_id.identify_languages(clash, model).collect()
    assert len(got) == len(texts)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) == (r.lang_score == 0) for r in got)
    again = {(r.doc_id, r.text): (r.lang_pred, r.lang_score) for r in language_id.identify_languages(docs.repartition(2), model).collect()}
    assert all(again[r.doc_id, r.text][0] == r.lang_pred and abs(again[r.doc_id, r.text][1] - r.lang_score) < 1e-9 for r in got)
    nothing = language_id.learn_languages(none.select("text", F.lit("x").alias("lang")))
    assert not nothing.languages and {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    assert language_id.identify_languages(none, model).count() == 0


def test_grams_do_not_span_texts_or_blocks(monkeypatch):
    texts = ["Ab  c!", "", "é1漢", "x" * 50]
    monkeypatch.setattr(language_id, "BLOCK", 7)
    held = Counter()
    for text, bucket in language_id.grams(*language_id.letters_of([t.encode() for t in texts])):
        held.update(text.tolist())
    plain = [" ab c ", " ", " é 漢 ", f" {'x' * 50} "]
    assert [held[i] for i in range(4)] == [sum(max(0, len(p) - w + 1) for w in language_id.WIDTHS) for p in plain]


def test_penalty_keeps_useless_weights_at_zero():
    rng = np.random.default_rng(1)
    state = language_id.Leader(*np.zeros((2, 2, 20)))
    for _ in range(2000):
        label = int(rng.integers(2))
        state.learn(np.array([label, 5]), np.array([1.0, 0.05]), label)
    weights = state.weights()
    assert weights[0, 0] > 1 > 0 > weights[1, 0] and not weights[:, 6:].any() and abs(weights[:, 5]).max() < 0.5


def test_temperature_matches_the_share_of_right_answers():
    logits = np.tile([5.0, 0.0], (1000, 1))
    labels = (np.arange(1000) % 4 == 0).astype(int)
    sure = language_id.softmax(logits[0] / language_id.fit_temperature(logits, labels))[0]
    assert abs(sure - 0.75) < 0.01


def test_sample_takes_one_of_equal_texts(spark):
    rows = spark.createDataFrame([("same", "a")] * 50 + [(f"text {i}", "b") for i in range(400)], "text string, lang string")
    got = as_bag(language_id.sample_texts(rows, "text", "lang", 100).groupBy("label").count().collect())
    assert "('a', 1)" in got and 50 < int(got[-1].split(", ")[1][:-1]) < 150
