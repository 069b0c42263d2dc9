"""Spelling groups of made-up words, against a comparison of all pairs."""

import random
import re
from collections import Counter

from pipecheck.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def made_up(seed, size, letters="abceéi"):
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(size)]
    return [" ".join(rng.choices(words, k=40)) + rng.choice([".", "; Aİ", "\n"]) for _ in range(size // 2)] + [None, "", "ABCDE abcde Ébcde"]


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PART", 100)
    texts = made_up(3, 400)
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(5)
    found = spelling.spelling_variants(docs)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_force(texts), key=str)


def test_large_blocks_are_cut_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CUT", 4)
    texts = made_up(4, 300, "aei")  # letters of one class: almost all words share blocks
    found = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute_force(texts), key=str)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
