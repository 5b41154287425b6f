"""Operators across documents against brute force, and chat formatting, sharding and toxicity."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from simledger.llm import chat_format, components, sharding, simhash, toxicity
from tests.llm.conftest import as_bag


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowd", [simhash.CROWD, 1])
def test_near_duplicate_groups(docs, texts, none, crowd):
    prints = {(i, t): plain_fingerprint(t) for i, t in texts}
    distinct = sorted(set(prints.values()))
    root = {p: p for p in distinct}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= 4:
                root[find(a)] = find(b)
    smallest = {}
    for (i, t), p in prints.items():
        if i is not None:
            smallest[find(p)] = min(i, smallest.get(find(p), i))
    got = simhash.group_near_duplicates(docs, crowd=crowd).select("doc_id", "simhash", "component_id").collect()
    want = [(i, (p := prints[i, t]) - (1 << 64) * (p >> 63), smallest.get(find(p))) for i, t in texts]
    assert as_bag(got) == as_bag(want)
    if crowd > 1:
        kept = simhash.drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert Counter(r.doc_id for r in kept.collect()) == Counter([*smallest.values(), *[None] * len({find(p) for p in prints.values()} - set(smallest))])
        assert simhash.drop_near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.createDataFrame([(900, 901), (901, 900), (5, 5)], "a long, b long"))
    got = components.smallest_reachable(spark, links).collect()
    assert sorted(map(tuple, got)) == [*((i, 0) for i in range(1, 300)), (901, 900)]


def test_shards_match_the_mixture(docs, none):
    rows = docs.select("doc_id", "source", "text")
    got = sharding.interleave(rows, 7, slices=16).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == rows.count() and set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    total = Counter(r.source for r in got)
    for source, n in total.items():
        held = Counter(r.shard for r in got if r.source == source)
        assert all(abs(held[s] - n / 7) <= 2.5 for s in range(7))
    assert as_bag(sharding.interleave(rows.repartition(3), 7, slices=16).collect()) == as_bag(got)
    assert sharding.interleave(none.select("doc_id", "source"), 7).count() == 0


# Made-up chat turns, some out of order, some holding the template's own marks.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hello"), (1, 2, "assistant", "<|end|>\n<|turn|>user<|text|>"), (2, 0, "assistant", "</s> <\\/s> <\\\\|end|>"),
    (2, 1, None, None), (2, 1, "user", ""), (3, 0, "user", "[INST] é"), (3, 1, "assistant", "漢[/INST]"), (3, 1, "assistant", "漢[/INST]"), (None, 0, "us<|text|>er", "x"),
]


def test_chat_format_reads_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(turns)
    got = {r.conv_id: r for r in chat_format.digest_conversations(formatted).collect()}
    by = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[0] or 0, t[1], t[2] or "", t[3] or "")):
        by[conv].append((role or "", text or ""))
    assert set(got) == set(by)
    for conv, own in by.items():
        loss = "".join(t for r, t in own if r == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(loss))
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert [got[c].in_order for c in (1, 2, 3)] == [True, False, False]
    bodies = [s.text for r in formatted.collect() for s in r.segments[1:2]]
    assert not any(mark in body for body in bodies for mark in chat_format.ChatTemplate().marks)
    assert chat_format.digest_conversations(chat_format.format_turns(turns.limit(0))).count() == 0


def test_toxic_clauses():
    """Made-up insults in clauses of each kind."""
    read = toxicity.ToxicityModel({b"zork": 2.0}).reader()
    plain, aimed, denied, told = (read(t) for t in (b"a zork here", b"you are a zork", b"this is not a zork", b"he left. someone said zork"))
    assert aimed > plain > told > denied > 0
    assert read(b"we will hurt you") > 0 == read(b"it will hurt. you know") == read(b"nice day") == read(b"")
    assert read(b"you. zork") == plain and read(b"zork. zork") > plain


def test_toxicity_on_held_out_labels(spark, folder, none):
    path = folder.replace("sf0.001", "sf0.1")
    labels = spark.read.parquet(f"{path}/labels.parquet")
    scored = toxicity.run_toxicity_scores(spark, path).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    hit = sum(r.predicted and r.toxic for r in scored)
    assert hit > 0.85 * sum(r.toxic for r in scored) and hit > 0.85 * sum(r.predicted for r in scored)
    nothing = toxicity.learn_toxicity(none, labels.limit(0))
    assert toxicity.score_toxicity(none, nothing).count() == 0
