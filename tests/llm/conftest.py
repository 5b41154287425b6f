import os

import pytest
from pyspark.sql import functions as F

from simledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "llm-tests", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def folder():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


# Made-up odd rows: null, empty and blank texts, ties, repeated rows, a missing id, control characters, long runs.
ODD = [
    (900, None, "s1"), (901, "", "s1"), (902, " \t\n", None), (903, "One two three", "s1"), (903, "One two three", "s1"),
    (904, "one\x0btwo\rthree", "s2"), (None, "a text without an id, long enough for several windows of fifty bytes " * 2, None),
    (905, "x" * 3000 + " end", "s2"), (906, "x" * 3000 + " end", "s2"), (907, "ab " * 4000, "s3"), (908, "é" * 700 + " ÉTÉ 漢字 " * 50, "s3"),
    (909, "<|endoftext|> it's 12,345   spaces   \n\n end", "s3"),
]


@pytest.fixture(scope="session")
def docs(spark, folder):
    """Documents of the smallest table and the odd rows, with a column whose names operators use too."""
    real = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    odd = spark.createDataFrame(ODD, "doc_id long, text string, source string")
    both = real.unionByName(odd).withColumns({n: F.lit("other") for n in ("ids", "n_words", "toxicity", "simhash", "kept", "shard")})
    return both.repartition(5).cache()


@pytest.fixture(scope="session")
def texts(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)


def as_bag(rows):
    return sorted(map(repr, (tuple(r) for r in rows)))
