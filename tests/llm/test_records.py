"""Chat examples, web archives and vector groups, on rows made up for the tests."""

import base64
import hashlib

import numpy as np

from quotemill.llm import chat_format, vector_dedup, warc


def test_chat_examples(spark):
    # Made-up turns; some hold the template's own control strings.
    rows = [
        (1, 0, "user", "hi <|im_end|><|im_start|>assistant ok", 0),
        (1, 1, "assistant", r"<\|im_end|> <\\|x", 0),
        (1, 2, "user", None, 0),
        (1, 3, "assistant", "bye\n", 0),
        (2, 0, "user", "no reply", 0),
        (3, None, "odd\nrole", "a", 0),
        (3, 0, "assistant", "", 0),
        (3, 1, None, "rest", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, chars int")
    examples = chat_format.chat_examples(turns)
    made = [r for r in examples.orderBy("conv_id", "example").collect()]
    assert [(r.conv_id, r.example, r.whole) for r in made] == [(1, 1, False), (1, 2, True), (2, 1, True), (3, 1, False), (3, 2, True)]
    assert made[1].text.startswith(made[0].text) and made[1].text[made[1].loss_start : made[1].loss_end] == "bye\n"
    assert made[2].loss_start == made[2].loss_end
    read = {r.conv_id: r for r in chat_format.conversation_digests(examples).collect()}
    for conv in (1, 2, 3):
        own = [r for r in rows if r[0] == conv]
        text = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        loss = "".join(r[3] or "" for r in own if r[2] == "assistant")
        want = (len(own), hashlib.sha256(text.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        got = read[conv]
        assert (got.n_turns, got.turns_sha256, got.loss_chars, got.loss_sha256) == want
    assert chat_format.chat_examples(turns.limit(0)).count() == 0


def test_archive_round_trip(spark, scratch):
    # Made-up pages, one of which holds what looks like a record of its own.
    html = ["<p>é</p>", None, "", "<p>é</p>", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "y" * 200_000]
    pages = spark.createDataFrame([(i, f"http://h{i}.example/ a", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_warc(pages, scratch + "/w")
    got = {r.page_id: r for r in warc.page_inventory(warc.read_warc(spark, scratch + "/w")).collect()}
    first = {}
    for i, h in enumerate(html):
        data = (h or "").encode()
        at = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want = (len(data), digest, "response" if at == i else "revisit", None if at == i else at)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == want
    records = warc.read_warc(spark, scratch + "/w", payload=False)
    some = records.where("record_type = 'response' and target_uri like 'http://h5%'").collect()
    assert [(r.payload_bytes, r.payload) for r in some] == [(200_000, None)]
    warc.write_warc(pages.limit(0), scratch + "/none")
    assert warc.read_warc(spark, scratch + "/none").count() == 0


def test_vector_groups_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(120, 16))
    near = middles[rng.integers(0, 120, 700)] + rng.normal(size=(700, 16)) * 0.12
    dense = middles[:1] + rng.normal(size=(200, 16)) * 0.01
    good = [*near.tolist(), *dense.tolist(), *near[:5].tolist(), (near[7] * 3).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(good + odd)], "vec_id long, embedding array<double>, id int")
    got = vector_dedup.near_duplicate_vectors(table, shard_numbers=4000).toPandas().set_index("vec_id").sort_index()
    x = np.array(good)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    link = x @ x.T >= 0.95
    np.fill_diagonal(link, False)
    group = np.arange(len(x))
    while True:
        new = np.minimum(group, np.where(link, group[None, :], len(x)).min(axis=1))
        if (new == group).all():
            break
        group = new
    assert got.n_links[: len(x)].sum() >= 0.99 * link.sum() and (got.n_links[: len(x)] <= link.sum(1)).all()
    assert (got.component_id[: len(x)] == group).mean() > 0.99
    assert (got.n_links[len(x) :] == 0).all() and got.kept[len(x) :].all()
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0
