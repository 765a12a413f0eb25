"""WARC files with odd lengths, and prose in other scripts (texts made up for the test)."""

import os

from pyspark.sql import functions as F

from quotemill.llm import line_rules, warc


def _record(name: str, block: bytes, kind: str = "response", length: str | None = None) -> bytes:
    head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{name}>\r\nContent-Type: application/http; msgtype=response\r\n"
    return head.encode() + f"Content-Length: {length or len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_odd_http_lengths_leave_the_next_record_readable(spark, scratch):
    http = lambda fields, body: b"HTTP/1.1 200 OK\r\n" + fields + b"\r\n" + body
    blocks = [
        (http(b"Content-Length: 5, 5\r\n", b"hello"), "response", 5, b"hello"),
        (http(b"Content-Length: 99\r\n", b"hello"), "response", 5, b"hello"),
        (http(b"Content-Length: many\r\n", b"a\n\nb"), "response", 4, b"a\n\nb"),
        (http(b"", b"hello"), "response", 5, b"hello"),
        (b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n", "response", 0, b""),
        (b"HTTP/1.1 200 OK\r\nServer: x", "response", 0, b""),
        (b"no line end", "response", 0, b""),
        (b"", "response", 0, b""),
        (http(b"Content-Length: 7, 7\r\n", b""), "revisit", 7, None),
        (http(b"Content-Length: 7, 8\r\n", b""), "revisit", 0, None),
        (http(b"Content-Length: 2\r\n", b"ok"), "response", 2, b"ok"),
    ]
    data = b"".join(_record(str(i), block, kind) for i, (block, kind, *_) in enumerate(blocks))
    data += _record("bad", http(b"", b"lost"), length="x") + _record("last", http(b"", b"end"))
    os.makedirs(f"{scratch}/archive")
    with open(f"{scratch}/archive/a.warc", "wb") as out:
        out.write(data)
    rows = {r.record_id: r for r in warc.read_warc(spark, f"{scratch}/archive").collect()}
    for i, (_, _, size, payload) in enumerate(blocks):
        row = rows[f"<urn:page:{i}>"]
        assert (row.payload_bytes, None if row.payload is None else bytes(row.payload)) == (size, payload), i
    assert bytes(rows["<urn:page:last>"].payload) == b"end"


def test_sentences_end_in_every_script(spark):
    lines = ["यह एक वाक्य है।", "هل هذه جملة؟", "یہ ایک جملہ ہے۔", "Սա նախադասություն է։", "ይህ ዓረፍተ ነገር ነው።", "これは文です。", "Home", "मुख्य पृष्ठ"]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string")
    got = frame.select("i", line_rules.line_passes(F.col("t")).alias("ok")).orderBy("i").collect()
    assert [r.ok for r in got] == [True] * 6 + [False] * 2
