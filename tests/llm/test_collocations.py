"""Collocations against plain counting of made-up texts."""

import re
from collections import Counter

import numpy as np

from visitflow.llm import collocations


def plain(rows, max_words, min_count, covered, top):
    counts, n = {}, Counter()
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            of.update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        every = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in every.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            longer = [b for q, b in every.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= covered * a for b in longer):
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up(seed=5):
    rng = np.random.default_rng(seed)
    words = ["the", "The", "of", "über", "new", "york", "city", "ÉTÉ", "a", "b c", "x", "😀", "ice", "cream"]
    ends = [" ", "  ", "\t", ". ", ",", "\n", "\r", " ", " ", " ", " "]
    rows = []
    for i in range(300):
        picked = rng.integers(0, len(words), 40)
        text = "".join(words[w] + ends[rng.integers(0, len(ends))] for w in picked) + "New York City ice cream"
        rows.append((text, ["en", "de", None][i % 3]))
    return rows + [rows[0]] * 20 + [(None, "en"), ("", "fr"), (" \t.", None), ("word", "xx")]


def test_same_as_plain_counts(spark):
    rows = made_up()
    frame = spark.createDataFrame([(*r, "own") for r in rows], "text string, lang string, phrase string").repartition(7)
    for settings in ({}, {"max_words": 4, "min_count": 3, "covered": 80, "top": 15}):
        chosen = {"max_words": 3, "min_count": 10, "covered": 50, "top": 2000} | settings
        got = sorted(map(tuple, collocations.find_collocations(frame, **settings).collect()))
        assert got == plain(rows, **chosen) and got


def test_small_chunks_and_long_text(spark, monkeypatch):
    text = "alpha beta gamma " * 60_000 + "z" * 1_200_000 + " alpha beta"
    got = collocations.find_collocations(spark.createDataFrame([(text, "en")], "text string, lang string")).collect()
    assert [(r.phrase, r.a, r.n) for r in got][:1] == [("alpha beta gamma", 60_000, 180_003)]


def test_scores_beyond_64_bits(spark):
    many = 3 * 10**12
    rows = [("en", 1, "a", many), ("en", 1, "b", many + 1), ("en", 2, "a b", many - 1)]
    got = collocations.score_phrases(spark.createDataFrame(rows, "lang string, words int, phrase string, times long")).collect()
    assert [r.score for r in got] == [1_000_000 * (many - 1) ** 2 // (many * (many + 1))]


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
