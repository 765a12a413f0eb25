"""Document operators against plain-Python versions, on rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash

from quotemill.llm import bit_mixing, byte_bpe, compression_quality, line_rules, mixing, passages, simhash
from quotemill.llm.components import connected_components
from quotemill.llm.tables import fold_of

SCHEMA = "doc_id long, text string, source string, hash int, n int, seed int, block int"


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def docs(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    sources = sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, s, 1, 2, 3, 4) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    base = " ".join(words(rng, 120))
    near = base.split()
    near[60] = "changed"
    return [None, "", " \n\t ", "one", "two words", base, base, " ".join(near), "Same line.\nSame line.\n" * 9, "é ñ " * 3000, " ".join(words(rng, 900))]


def test_components_equal_a_plain_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(500, i) for i in range(501, 560)] + [(7, 7), (7, 7)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: root[n] for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    runs = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


@pytest.mark.parametrize("full_cell", [256, 1])
def test_fingerprints_and_groups(spark, odd_texts, monkeypatch, full_cell):
    monkeypatch.setattr(simhash, "FULL_CELL", full_cell)
    monkeypatch.setattr(simhash, "BLOCK", 2)
    got = {r.doc_id: (r.hex, r.component_id) for r in simhash.simhash_groups(docs(spark, odd_texts)).withColumn("hex", simhash.fingerprint_hex("fp")).collect()}
    want = [plain_fingerprint(t) for t in odd_texts]
    assert [got[i][0] for i in range(len(want))] == [f"{f:016x}" for f in want]
    group = list(range(len(want)))
    for _ in want:
        for i, a in enumerate(want):
            for j, b in enumerate(want):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    assert [got[i][1] for i in range(len(want))] == group
    assert simhash.simhash_groups(docs(spark, [])).count() == 0


def test_line_rule_figures(spark, odd_texts):
    texts = [*odd_texts, "Prose that ends well.\n" + "More prose of another kind ends here, too. " * 9 + "\nHome | About | Contact | Help"]
    rows = {r.doc_id: r for r in line_rules.apply_line_rules(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {k for j in range(len(w) - 2) if runs[tuple(w[j : j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w)) and not (r.base_failed and r.kept)
    assert "Home |" not in rows[len(texts) - 1].clean_text and rows[len(texts) - 1].n_removed_lines == 1


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(3)
    good = [" ".join(words(rng, 60)) + "." for _ in range(120)]
    bad = [" ".join(w.upper() + "!!" for w in words(rng, 60)) for _ in range(120)]
    table = docs(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240)], "doc_id long, quality int")
    held = fold_of("doc_id", 5) == 0
    model = compression_quality.fit_quality(compression_quality.labelled_sample(table, labels.where(~held)))
    scores = dict(table.where(held | (table.doc_id >= 240)).select("doc_id", model.score("text")).collect())
    right = [(s >= 0.5) == (i < 120) for i, s in scores.items() if i < 240]
    assert len(right) > 30 and sum(right) >= 0.95 * len(right)
    assert 0 <= scores[240] == scores[241] <= 1
    empty = compression_quality.fit_quality(compression_quality.labelled_sample(table, labels.limit(0)))
    assert {r[0] for r in table.select(empty.score("text")).collect()} == {0.5}


def test_a_very_long_labelled_text_keeps_no_other_out(spark):
    rng = random.Random(11)
    ids = [r[0] for r in spark.range(100).selectExpr("id as _id", "xxhash64(id) as h").orderBy("h").collect()]
    texts = {i: " ".join(w.upper() if i % 2 else w for w in words(rng, 60)) for i in ids}
    texts[ids[0]] *= 2_000
    sample = spark.createDataFrame([(i, t, i % 2, 0.5) for i, t in texts.items()], "_id long, text string, label int, share double")
    model = compression_quality.fit_quality(sample, max_bytes=400_000)
    assert model.good and model.bad


def test_shared_passages_exact_and_fuzzy(spark):
    rng = random.Random(4)
    passage = words(rng, 80, 10_000)
    fuzzy = [w if i % 25 else "other" for i, w in enumerate(passage)]
    own = lambda n: words(rng, n, 100_000)
    texts = [own(200) + passage + own(50), own(90) + passage + own(10), fuzzy + own(100), own(300), passage[:30] + own(60), passage]
    table = docs(spark, [" ".join(t) for t in texts] + [None, ""])
    found = {r.doc_id: r for r in passages.shared_passages(table).collect()}
    assert set(found) == {1, 2, 5}
    assert (found[1].start_word, found[1].end_word, found[1].first_docs) == (90, 170, [0])
    left = {r.doc_id: r.text for r in passages.remove_shared_passages(table).collect()}
    assert left[1].split() == texts[1][:90] + texts[1][170:]
    assert set(left) == {0, 1, 2, 3, 4, 6, 7} and left[0] == " ".join(texts[0]) and left[6] is None
    assert passages.shared_passages(table.limit(0)).count() == 0


def test_every_copy_of_a_shared_passage_is_found(spark):
    rng = random.Random(8)
    passage = words(rng, 80, 10_000)
    own = lambda n: words(rng, n, 100_000)
    texts = [own(40) + passage + own(40), own(100) + passage + own(100) + passage + own(30)]
    found = passages.shared_passages(docs(spark, [" ".join(t) for t in texts])).collect()
    assert sorted((r.doc_id, r.start_word, r.end_word) for r in found) == [(1, 100, 180), (1, 280, 360)]


def test_changed_passages_are_found_though_others_share_their_phrases(spark):
    rng = random.Random(9)
    own = lambda n: words(rng, n, 100_000)
    originals = [own(60) for _ in range(100)]
    phrases = [own(20) + p[i : i + 6] + own(20) for p in originals for i in (5, 25, 45)]
    changed = [[w if i in (0, 59) or rng.random() >= 0.1 else "other" for i, w in enumerate(p)] for p in originals]
    texts = phrases + [own(50) + p + own(50) for p in originals] + [own(50) + p + own(50) for p in changed]
    found = {r.doc_id for r in passages.shared_passages(docs(spark, [" ".join(t) for t in texts])).collect()}
    assert found <= set(range(400, 500)) and len(found) >= 90


def test_repeated_and_missing_ids_are_documents_of_their_own(spark):
    rng = random.Random(12)
    own = lambda n: words(rng, n, 100_000)
    passage = " ".join(own(70))
    a, b, c = (" ".join(own(80)) for _ in range(3))
    short = "a short text"
    rows = [(1, f"{a} {passage}"), (1, short), (1, f"{a} {passage}"), (2, f"{b} {passage}"), (2, short), (None, f"{passage} {c}"), (None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    left = sorted((str(r.doc_id), (r.text or "").strip()) for r in passages.remove_shared_passages(table).collect())
    whole = f"{a} {passage}"
    assert left == sorted([("1", whole), ("1", whole), ("1", short), ("2", b), ("2", short), ("None", c), ("None", "")])
    assert {r.doc_id for r in passages.shared_passages(table).collect()} == {2, None}


def test_long_texts_align_in_proportion(spark):
    """Two nearly equal texts of 200,000 words, with words changed, added and left out."""
    rng = random.Random(13)
    text = words(rng, 200_000, 50_000)
    other = [w for i, w in enumerate(text) for w in ([w] if i % 50 else rng.choice([[], ["x"], [w, "y"]]))]
    (found,) = passages.shared_passages(docs(spark, [" ".join(text), " ".join(other)])).collect()
    assert found.doc_id == 1 and found.n_words > 0.99 * len(other) and found.identity > 0.95


def test_common_words_is_the_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(50):
        a, b = words(rng, rng.randrange(30), 6), words(rng, rng.randrange(30), 6)
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert passages.common_words(a, b) == table[-1, -1]


def test_tokens_equal_the_public_encoder(spark, odd_texts):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(6)
    texts = [*odd_texts, "<|endoftext|> it's  \n\n x", "a" * 3000, *("".join(rng.choice("ab \n\t'é1　\x1c.") for _ in range(200)) for _ in range(40))]
    with open(ranks, "rb") as f:
        coder = byte_bpe.ByteBpe(f.read())
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    rows = byte_bpe.tokenize_documents(docs(spark, texts), ranks).withColumn("back", byte_bpe.decode("token_ids", ranks)).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(r.back) == text.encode() and r.n_tokens == len(r.token_ids) // 4
    assert len(rows) == len(texts)


def test_mix_meets_its_weights(spark):
    rng = random.Random(7)
    sources = ["big"] * 600 + ["mid"] * 200 + [None] * 50 + ["empty"] * 2
    texts = [" ".join(words(rng, 20)) for _ in range(850)] + ["", None]
    table = docs(spark, texts, sources)
    rows = mixing.mix_sources(table, max_repeats=2).collect()
    tokens = Counter()
    for r in rows:
        tokens[r.doc.source] += len((r.doc.text or "").split())
        assert 0 <= r.position <= 1
    assert {r.doc.doc_id for r in rows} == set(range(852))
    # The rarest source is read twice, the largest once.
    assert tokens["big"] == 12_000 and abs(tokens[None] - 2_000) <= 20 and 4_000 < tokens["mid"] < 8_000
    few = mixing.mix_sources(table, budget_tokens=1_000).collect()
    assert abs(sum(len((r.doc.text or "").split()) for r in few) - 1_000) <= 60
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_mix_of_rows_without_ids_of_their_own(spark, monkeypatch):
    """Rows that lack an id, share one or are equal still meet their source's weight."""
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 64)
    rows = [(i, f"a{i} b c d", "big") for i in range(3000)] + [(None, f"x{i} y z u", "none") for i in range(1000)]
    rows += [(7, "the same four words", "same")] * 1000
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3), max_repeats=1.5).collect()
    # As computed by hand: shares .6, .2, .2 to the power that reads the rarest 1.5 times.
    reads = Counter(r.doc.source for r in mixed)
    assert reads["big"] == 3000 and abs(reads["none"] - 1500) <= 2 and abs(reads["same"] - 1500) <= 2
    assert len({r.position for r in mixed}) > 0.99 * len(mixed)
    for name in reads:
        part = Counter(int(r.position * 4) for r in mixed if r.doc.source == name)
        assert min(part.values()) > 0.8 * max(part.values()), (name, part)


def test_language_scores(spark, odd_texts):
    long_word = "x" * 200
    texts = [*odd_texts, long_word, "unseen " + long_word]
    table = docs(spark, texts)
    rows = {r.doc_id: r for r in bit_mixing.score_documents(table.union(table.where("doc_id = 5")), table.doc_id < 11).collect()}
    same_id = spark.createDataFrame([(1, None), (1, "None")], "doc_id long, text string")
    assert sorted(r.n_tokens for r in bit_mixing.score_documents(same_id, same_id.doc_id > 0).collect()) == [1, 2]
    seen = Counter(t for text in [*odd_texts, odd_texts[5]] for t in bit_mixing._tokens(text))
    total, distinct = sum(seen.values()), len(seen)
    for i, text in enumerate(texts):
        tokens = bit_mixing._tokens(text)
        base = sum(np.log10((seen[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(t in seen for t in tokens), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0


def test_language_scores_know_the_word_before(spark):
    rng = random.Random(10)
    follower = {f"a{i}": f"b{i}" for i in range(50)}
    text = lambda: [w for a in rng.choices(list(follower), k=30) for w in (a, follower[a])]
    held_out = text()
    mixed = held_out[::2] + held_out[1::2]
    table = docs(spark, [" ".join(t) for t in [*(text() for _ in range(60)), held_out, mixed]])
    rows = {r.doc_id: r for r in bit_mixing.score_documents(table, table.doc_id < 60).collect()}
    assert rows[60].base_score == pytest.approx(rows[61].base_score)
    assert rows[60].score > rows[61].score + 20 and rows[60].score > rows[60].base_score + 20


def test_token_probabilities_sum_to_at_most_one():
    tokens = sorted([b"", *(bytes([a, b]) for a in range(97, 110) for b in range(97, 110))], key=lambda t: t + b" ")
    counts = np.arange(len(tokens), dtype=float) % 5
    table = np.array(bit_mixing.gather_slots(tokens, counts), np.float32)
    mixer = bit_mixing.mean_weights(bit_mixing.learn_weights(tokens, counts, table))
    mixer = bit_mixing.corrected(mixer, bit_mixing.measure_odds(tokens, counts, table, mixer))
    assert 0.3 < (10 ** bit_mixing.score_tokens(tokens, counts, table, mixer)).sum() <= 1 + 1e-9


def test_hashes_match_between_spark_and_python(spark):
    row = spark.sql("select xxhash64(cast('abc' as binary))").first()[0]
    assert row % 2**64 == xxhash.xxh64_intdigest(b"abc", 42)
