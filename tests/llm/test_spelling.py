"""Spelling groups against comparing every pair of words."""

import re
from collections import Counter

from simledger.llm import spelling
from tests.llm.conftest import as_bag


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts, letters, least, ratio=2):
    held = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    form, near = {}, {}
    for w, n in held.items():
        near[w] = [x for x in held if abs(len(x) - len(w)) < 2 and one_edit_apart(w, x)]
        best = min(near[w], key=lambda x: (-held[x], x), default=None)
        form[w] = best if best and held[best] >= ratio * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return [(w, form[w], root(w), n, len(near[w]), held.get(form[w])) for w, n in held.items()]


def test_variants_of_words_in_texts(docs, texts, none):
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    counts = Counter(w for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = spelling.count_words(docs)
    assert as_bag(words.collect()) == as_bag(counts.items())
    want = plain_groups(counts, 4, 4)
    got = spelling.group_variants(words, 4, 4).collect()
    assert as_bag(got) == as_bag(want) and sum(w[1] is not None for w in want) > 20
    assert spelling.group_variants(spelling.count_words(none)).count() == 0


# Made-up words: doubled characters, chains of forms, ties, a change at either end.
WORDS = {"aaaa": 3, "aaaaa": 9, "aaaaaa": 40, "baaaa": 9, "aabaa": 18, "hello": 100, "helo": 5, "hellos": 50, "hallo": 50, "jello": 7, "éllo": 4, "ello": 8, "ßllo": 8, "word": 1, "x": 5, "y": 6}


def test_variants_of_odd_words(spark):
    words = spark.createDataFrame(list(WORDS.items()), "word string, n long")
    got = spelling.group_variants(words, 1, 1)
    assert as_bag(got.collect()) == as_bag(plain_groups(WORDS, 1, 1))
    assert spelling.group_variants(words.limit(0)).count() == 0
