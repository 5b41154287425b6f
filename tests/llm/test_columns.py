"""Input columns with the names that operators use inside come back as they were."""

import pytest
from pyspark.sql import functions as F

from simledger.llm import byte_bpe, decontamination, language_id, license_scan, quality_rules, sharding, simhash, toxicity

NAMES = ("_", "_rest", "_text", "_words", "_lines", "_hash", "_id", "_null", "_marks", "_number", "text_key", "at", "piece", "part", "row", "rank",
         "count", "mix", "place", "of", "none", "all", "key", "name", "text_hash", "simhash", "component_id", "evidence", "ids", "shard", "n_words", "kept")
TEXTS = [(1, "one two three " * 30), (2, "another text, of " + "one two three " * 20), (3, None), (4, "")]
MODEL = toxicity.ToxicityModel({})


@pytest.mark.parametrize("work, replaced", [
    (lambda d, b: toxicity.drop_toxic(d, MODEL), ()),
    (lambda d, b: simhash.drop_near_duplicates(d), ()),
    (lambda d, b: decontamination.decontaminate(d, b), ()),
    (lambda d, b: decontamination.decontaminate(d, b, remove="spans"), ()),
    (lambda d, b: byte_bpe.encode(d, chunk=50, overlap=20), ("ids",)),
    (lambda d, b: quality_rules.measure(d), ("n_words",)),
    (lambda d, b: sharding.interleave(d, 2, "_rest", slices=4), ("shard",)),
    (lambda d, b: license_scan.scan_licenses(d), ("n_words",)),
    (lambda d, b: language_id.identify_languages(d, language_id.learn_languages(b.limit(0).withColumn("lang", F.lit("x")))), ()),
])
def test_columns_come_back(spark, work, replaced):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumns({n: F.lit(f"own {n}") for n in NAMES})
    benchmark = spark.createDataFrame([("i", "another text")], "item_id string, text string")
    got = work(docs, benchmark)
    same = [n for n in NAMES if n not in replaced]
    assert len(set(got.columns)) == len(got.columns) and {*docs.columns} <= {*got.columns}
    rows = got.select("doc_id", *(F.col(f"`{n}`") for n in same)).collect()
    assert rows and all(r[1:] == tuple(f"own {n}" for n in same) for r in rows)
