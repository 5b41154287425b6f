"""Operators on whole texts against plain single-row versions."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from simledger.llm import byte_bpe, decontamination, license_scan, quality_rules, token_store
from simledger.llm.texts import words_of
from tests.llm.conftest import as_bag

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_words(texts):
    assert all([w.decode() for w in words_of((t or "").encode())] == words(t) for _, t in texts)


@pytest.mark.parametrize("blocks", [1, 3])
def test_benchmark_windows(spark, folder, docs, texts, none, blocks):
    bench = spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").cast("string").alias("item_id"), "text")
    bench = bench.union(spark.createDataFrame([("short", "ONE, two three!"), ("none", None), (None, "x")], "item_id string, text string"))
    held = {}
    for item, text in bench.collect():
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w and item else 0):
            held.setdefault(tuple(w[i:i + n]), set()).add(item)
    want = []
    for i, text in texts:
        w, hit, items = words(text), set(), set()
        for n in {len(k) for k in held}:
            for a in range(len(w) - n + 1):
                if (got := held.get(tuple(w[a:a + n]))):
                    hit.update(range(a, a + n))
                    items |= got
        want.append((i, len(w), len(hit), sorted(items)))
    total = sum(len(words(t)) for _, t in bench.collect())
    found = decontamination.find_benchmark_windows(docs, bench, max_words=-(-total // blocks))
    got = [(r.doc_id, r.n_words, sum(b - a for a, b in r.hit_spans), r.hit_items) for r in found.collect()]
    assert as_bag(got) == as_bag(want) and any(w[2] for w in want)
    clean = decontamination.decontaminate(docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not w[2] for w in want)
    cut = decontamination.decontaminate(docs, bench, remove="spans")
    assert cut.count() == len(texts) and cut.where("doc_id = 903").first().text == "\n"
    assert decontamination.decontaminate(none, bench).count() == 0
    assert decontamination.decontaminate(docs, bench.limit(0)).count() == len(texts)


@pytest.mark.parametrize("chunk, overlap", [(byte_bpe.CHUNK, byte_bpe.OVERLAP), (300, 40)])
def test_byte_bpe(docs, texts, none, chunk, overlap):
    with open(byte_bpe.default_ranks(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode(docs, chunk=chunk, overlap=overlap)
    assert as_bag((r.doc_id, r.ids) for r in coded.collect()) == as_bag((i, whole.encode_ordinary(t or "")) for i, t in texts)
    back = byte_bpe.decode(coded).collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in back)
    assert byte_bpe.encode(none).count() == 0


@pytest.mark.parametrize("gap", ["\n\n", " \t", "\n \n", "\n" * 60])
def test_byte_bpe_of_white_space_before_a_chunk(spark, gap):
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_ranks()), special_tokens={})
    text = ("word " * 60)[:299 - len(gap)] + "." + gap + "foo bar " * 60
    assert text[300:303] == "foo"
    coded = byte_bpe.encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), chunk=300, overlap=40)
    assert coded.first().ids == whole.encode_ordinary(text)


def test_licenses(spark, docs, texts, none):
    made = [(1, "Released under the MIT License. Released under the MIT license"), (2, "Lisensed under the Apache license, version 2.0"), (3, "under the mit")]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(made, "doc_id long, text string").select(F.col("doc_id") + 5000, "text"))
    found = {r.doc_id: r for r in license_scan.scan_licenses(rows).collect()}
    for i, text in [*texts, *((a + 5000, t) for a, t in made)]:
        w = words(text)
        want = [(label, a) for p, label in license_scan.PHRASES for a in range(len(w)) if w[a:a + len(p.split())] == p.split()]
        assert [(s.label, s.start_word) for s in found[i].exact_spans] == want
    assert [(s.label, s.start_word, s.end_word, s.edits) for s in found[5001].fuzzy_spans] == [("mit", 0, 5, 0), ("mit", 5, 10, 0)]
    assert ("apache-2", 0, 8, 1) in [(s.label, s.start_word, s.end_word, s.edits) for s in found[5002].fuzzy_spans]
    assert found[5001].license_score == 1 and not found[5003].fuzzy_spans and found[5003].license_score == 0
    assert license_scan.scan_licenses(none).count() == 0


# Made-up notices with spelling mistakes, and such of other licenses that differ by as little.
@pytest.mark.parametrize("text, want", [
    ("Distributed under the MIT Licence", [("mit", 1, 5, 1)]),
    ("Available under the Apache Licence, Version 2.0", [("apache-2", 3, 7, 1)]),
    ("pictures: CC-BI-NC", [("cc-by-nc", 1, 4, 1)]),
    ("Released under the MIT Licence", [("mit", 0, 5, 1)]),
    ("Mozilla Publik License, Mozilla Public License", [("mpl-2", 0, 3, 1), ("mpl-2", 3, 6, 0)]),
    ("Mozila Publik License, Mozilla Publik License, Mozilla Public License, Mozilla Publik License",
     [("mpl-2", 0, 3, 2), ("mpl-2", 3, 6, 1), ("mpl-2", 6, 9, 0), ("mpl-2", 9, 12, 1)]),
    ("CC-BI-NC, CC-BY-NC and CC-B-NC", [("cc-by-nc", 0, 3, 1), ("cc-by-nc", 7, 10, 1)]),
    ("CC-BY-ND", []), ("Distributed under the MPL License", []), ("the Apache License, Version 1.1", []), ("Undr teh MIT Licence", []),
])
def test_misspelt_phrases(spark, text, want):
    found = license_scan.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert [tuple(s) for s in found.fuzzy_spans] == want
    assert bool(want) == (found.license_score > 0.85)


def test_measures(docs, texts, none):
    want = []
    for i, text in texts:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, inside = {}, set()
        for k in range(len(w) - 2):
            seen.setdefault(tuple(w[k:k + 3]), []).append(k)
        for at in seen.values():
            inside.update(k + d for k in at if len(at) > 1 for d in range(3))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want.append((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert as_bag(quality_rules.measure(docs).select(columns).collect()) == as_bag(want)
    assert quality_rules.measure(none).count() == 0


def test_rules_learned_on_one_part_hold_on_another(spark, folder):
    path = folder.replace("sf0.001", "sf0.1")
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id")
    seen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2
    measured = quality_rules.measure(docs).drop("text").cache()
    rules = quality_rules.learn_rules(measured.where(seen))
    assert rules and quality_rules.learn_rules(measured.limit(0)) == []
    right = measured.where(~seen).select(F.avg((quality_rules.verdict(rules) == (F.col("quality") == 1)).cast("double")),
                                         F.avg((F.col("quality") == 1).cast("double"))).first()
    assert right[0] > max(0.9, right[1] + 0.03)


def test_token_files(spark, docs, texts, none, tmp_path):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    index = spark.createDataFrame(token_store.write_tokens(docs, str(tmp_path)).collect(), "file string, ids long, doc_ids array<long>")
    got = token_store.read_tokens(index, str(tmp_path)).select("doc_id", "start", "n_tokens", F.crc32("ids")).collect()
    start, want = 0, []
    for i, text in sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, (x[1] or "").encode())):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), zlib.crc32(b"".join(k.to_bytes(4, "little") for k in ids))))
        start += len(ids)
    assert as_bag(got) == as_bag(want)
    assert token_store.write_tokens(none, str(tmp_path)).count() == 0


def test_running_sum_over_files_leaves_out_their_documents(spark, tmp_path, capsys):
    spark.createDataFrame([("a", 3, [1, 2]), ("b", 4, [3])], "file string, ids long, doc_ids array<long>").write.parquet(f"{tmp_path}/index")
    token_store.read_tokens(spark.read.parquet(f"{tmp_path}/index"), str(tmp_path)).explain("formatted")
    single = [x for x in capsys.readouterr().out.split("\n\n") if "SinglePartition" in x]
    assert single and not any("doc_ids" in x for x in single)


def test_words_encoded_together_keep_their_own_ids():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made up for the test: words of several tokens, one without any letter, and one that holds the mark itself.
    plain = [f"wörd{i}'s-end." for i in range(token_store.WORDS_AT_ONCE + 3)] + ["\u0301", "..."]
    for given in (plain, [*plain, f"a{token_store.MARK}b"], [token_store.MARK], []):
        assert token_store.encode_words(tokenizer, given, "<u2") == [np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u2").tobytes() for w in given]


def test_bounds_of_a_token_file():
    import numpy as np
    counts = np.random.default_rng(0).integers(1, 5000, 3000)
    ends = np.cumsum(counts)
    held = token_store.TokenFile(token_store.write_file(ends, np.zeros(int(ends[-1]), "<u2").tobytes(), 2))
    assert [held.end(i) for i in range(len(ends))] == ends.tolist()
    assert len(held.document(1234)) == counts[1234] and held.high.nbytes + held.low_bits.nbytes < 3000 * 2


def test_digests_are_of_the_whole_text(docs, texts):
    got = byte_bpe.digest_tokens(byte_bpe.encode(docs)).select("doc_id", "decoded_sha256").collect()
    assert as_bag(got) == as_bag((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts)


def test_byte_bpe_of_very_long_white_space(spark):
    text = "a" + " " * 3_000_000 + "b" + "\n" * 70_000
    coded = byte_bpe.encode(spark.createDataFrame([(1, text, 5)], "doc_id long, text string, text_key long"))
    row = coded.first()
    assert row.text_key == 5 and coded.columns == ["doc_id", "text", "text_key", "ids"]
    assert bytes(byte_bpe.decode(coded).first().decoded) == text.encode()
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(byte_bpe.default_ranks()), special_tokens={})
    shorter = "a" + " " * 300_000 + "b"
    assert byte_bpe.encode(spark.createDataFrame([(1, shorter)], "doc_id long, text string")).first().ids == whole.encode_ordinary(shorter)


def test_misspelt_notices_one_after_another():
    """Made-up text that repeats a misspelt notice for a megabyte."""
    notice = license_scan.Notice(b"mozilla public license", "mpl-2", 2)
    one = b"mozilla publik license "
    text = one * (1_000_000 // len(one))
    found = license_scan.fuzzy_matches(text, notice, notice.seeds, notice.pattern)
    assert len(found) == text.count(one)
    assert all(e == 1 and a % len(one) == 0 and b - a == len(one) - 1 for a, b, e in found)
