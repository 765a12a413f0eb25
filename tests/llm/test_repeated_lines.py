"""Line deduplication against a plain-Python version, on rows made up for the tests."""

import random
import string

import pytest

from quotemill.llm import line_dedup

WHITE = " \t\n\x0b\f\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, id string, h int, keep int, n_lines int"


def key(line):
    return line.strip(WHITE).translate(LOWER)


def plain(rows):
    first = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), doc), doc)
    out = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == doc]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA)


@pytest.mark.parametrize("hot_part", [1000, 3, 1])
def test_lines_stay_in_their_first_document(spark, monkeypatch, hot_part):
    monkeypatch.setattr(line_dedup, "HOT_PART", hot_part)
    rng = random.Random(1)
    lines = [f"  Some line number {i} Éa " * (1 + i % 3) for i in range(40)]
    lines += ["short", "nine char", "ten chars!", "", " \t", "A line that a third of all lines repeat\r"] * 6
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 30)))) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "one long line " * 9000), (903, "\n".join(lines) + "\nONE LONG LINE " + "one long line " * 8999)]
    rng.shuffle(rows)
    got = {r.doc.doc_id: (r.n_lines, r.n_dropped, r.kept_text or "") for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect()}
    assert got == plain(rows)


def test_repeated_and_missing_ids(spark):
    same, other = "a line of some length\nown line of the first", "A LINE OF SOME LENGTH\nanother long line here"
    rows = [(1, same), (1, same), (1, other), (None, same), (None, same), (2, other)]
    got = sorted((str(r.doc.doc_id), r.n_dropped, r.kept_text) for r in line_dedup.drop_repeated_lines(table(spark, rows)).collect())
    assert got == sorted([("1", 0, same), ("1", 0, same), ("1", 0, other), ("None", 2, ""), ("None", 2, ""), ("2", 2, "")])
    assert line_dedup.drop_repeated_lines(table(spark, [])).count() == 0
    no_ids = [r.n_dropped for r in line_dedup.drop_repeated_lines(table(spark, [(None, same), (None, other)])).collect()]
    assert sorted(no_ids) == [0, 1]


def test_bitmaps_are_run_lengths(spark):
    shared = ["the first shared line", "the second shared line"]
    rows = [(1, "\n".join(shared)), (2, "\n".join(["own", *shared, "own", shared[0], "own"]))]
    (row,) = line_dedup.keep_bitmaps(table(spark, rows)).collect()
    assert (row.id, row.keep, row.n_dropped) == (2, [1, 2, 1, 1], 3)
