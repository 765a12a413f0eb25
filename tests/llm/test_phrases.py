"""Phrase mining against a plain-Python version, on rows made up for the tests."""

import random
import re
from collections import Counter

import pytest

from quotemill.llm import phrases

SCHEMA = "lang string, text string, phrase string, f int, counts int"


def plain(rows, min_count, top):
    found, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        count = found.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^ \t]+", piece)
            words[lang] += len(w)
            count.update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        rows = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    pool = ["the", "The", "of", "é", "x y", "zéro", "Ab", "q", "new york city", "in the end", "a\tb"] + [f"w{i}" for i in range(30)]
    made = [(rng.choice(["en", "fr", None]), "".join(rng.choice(pool) + rng.choice([" "] * 12 + [", ", "\n", " . ", "\x0b"]) for _ in range(rng.randrange(300)))) for _ in range(300)]
    return made + [("en", None), ("xx", ""), ("xx", " ,. \n"), ("en", "the " * 5000)] + made[:3] * 2


@pytest.mark.parametrize("range_bytes, shard_words, piece_bytes, top", [(1 << 30, 10**9, 4 << 20, 2000), (20_000, 3_000, 4 << 20, 2000), (9_000, 700, 50, 20)])
def test_phrases_equal_a_plain_count(spark, rows, monkeypatch, range_bytes, shard_words, piece_bytes, top):
    """However the text is cut into shards, ranges and pieces."""
    for name, value in (("RANGE_BYTES", range_bytes), ("SHARD_WORDS", shard_words), ("_PIECE_BYTES", piece_bytes)):
        monkeypatch.setattr(phrases, name, value)
    table = spark.createDataFrame([(*r, "", 1, 2) for r in rows], SCHEMA).repartition(5)
    got = sorted(map(tuple, phrases.collocations(table, min_count=10, top=top).collect()))
    assert got == plain(rows, 10, top) and len(got) > 50


def test_many_different_words(spark):
    """Over 65,535 words in a shard, and an empty table."""
    texts = [("en", " ".join(f"x{i} y{i % 7} z" for i in range(j, 70_000, 7))) for j in range(7)]
    table = spark.createDataFrame([(*t, "", 1, 2) for t in texts], SCHEMA).coalesce(1)
    got = {tuple(r) for r in phrases.phrase_counts(table).collect()}
    assert ("en", "", 0, 210_000) in got and ("en", "y3 z", 2, 10_000) in got and ("en", "z", 1, 70_000) in got and len(got) == 16
    assert phrases.collocations(table.limit(0)).count() == 0
