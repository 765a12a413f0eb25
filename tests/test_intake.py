"""Intake rules on hand-built runs and answers (all values made up for the tests)."""

import datetime as dt
import json

import pytest

from pyspark.sql import functions as F

from quotemill.operators import intake as ops
from quotemill.operators import responses as resp
from quotemill.operators.symbols import normalize_symbol_list, request_plan
from quotemill.plans import intake_jobs, monitor_jobs

RESP_SCHEMA = (
    "response_id bigint, run_id string, fetched_at timestamp, logged_at timestamp, "
    "source string, symbol string, attempt int, http_status int, retry_after string, "
    "body string, transport_error string"
)
RUN_SCHEMA = (
    "run_id string, requested_at timestamp, symbols_arg string, only_alpha boolean, "
    "only_yahoo boolean, only_finnhub boolean, dry_run boolean, save_summary boolean, "
    "concurrency int"
)
WATCH_SCHEMA = "symbol string, position int, added_on date"

T0 = dt.datetime(2024, 2, 1, 18, 0, tzinfo=dt.timezone.utc)
ALPHA_OK = json.dumps({"Time Series (Daily)": {"2024-02-01": {"1. open": "1"}}})
YAHOO_OK = json.dumps({"chart": {"result": []}})
FINN_OK = json.dumps({"s": "ok", "t": [1], "o": [1], "h": [1], "l": [1], "c": [1], "v": [1]})


def run(run_id, symbols_arg, a=False, y=False, f=False, dry=False, save=True):
    return (run_id, T0, symbols_arg, a, y, f, dry, save, 5)


def answer(rid, run_id, source, symbol, http=200, body=None, err=None, attempt=1, retry=None, at=T0):
    return (rid, run_id, at, at, source, symbol, attempt, http, retry, body, err)


@pytest.fixture()
def watchlist(spark):
    rows = [("AAA", 2, dt.date(2022, 1, 1)), ("BBB", 1, dt.date(2022, 1, 1))]
    return spark.createDataFrame(rows, WATCH_SCHEMA)


def test_symbol_lists_are_cleaned_in_order(spark, watchlist):
    runs = spark.createDataFrame(
        [
            run("r1", " AAPL, ,msft,AAPL,\t"),
            run("r2", None),
            run("r3", " , ,"),
            run("r4", " x ,X"),
        ],
        RUN_SCHEMA,
    )
    got = {
        (r.run_id, r.position, r.symbol, r.from_default)
        for r in normalize_symbol_list(runs, watchlist).collect()
    }
    assert got == {
        ("r1", 1, "AAPL", False),
        ("r1", 2, "msft", False),
        ("r2", 1, "BBB", True),
        ("r2", 2, "AAA", True),
        ("r3", 1, "BBB", True),
        ("r3", 2, "AAA", True),
        ("r4", 1, "x", False),
        ("r4", 2, "X", False),
    }


def test_provider_selection(spark, watchlist):
    runs = spark.createDataFrame([run("r1", "A"), run("r2", "A", y=True)], RUN_SCHEMA)
    got = {(r.run_id, r.source, r.selected) for r in request_plan(runs, watchlist).collect()}
    assert got == {
        ("r1", "alpha_vantage", True),
        ("r1", "yahoo", True),
        ("r1", "finnhub", True),
        ("r2", "alpha_vantage", False),
        ("r2", "yahoo", True),
        ("r2", "finnhub", False),
    }


CASES = [
    # (source, http, body, transport_error, retry_after, status, reason, retry_s)
    ("alpha_vantage", 200, ALPHA_OK, None, None, "ok", None, None),
    ("yahoo", 200, YAHOO_OK, None, None, "ok", None, None),
    ("finnhub", 200, FINN_OK, None, None, "ok", None, None),
    ("alpha_vantage", None, None, "TimeoutError: read timed out", None, "error", "transport", None),
    ("yahoo", 200, "<html>", None, None, "error", "not_json", None),
    ("finnhub", 200, "null", None, None, "error", "null_body", None),
    ("alpha_vantage", 200, "null", None, None, "error", "null_body", None),
    ("yahoo", 200, "{}", None, None, "error", "invalid_shape", None),
    ("alpha_vantage", 500, ALPHA_OK, None, None, "ok", None, None),
    ("alpha_vantage", 200, '{"Note": "x"}', None, None, "error", "provider_notice", None),
    ("alpha_vantage", 200, '{"Error Message": "x"}', None, None, "error", "provider_notice", None),
    ("alpha_vantage", 200, '{"Note": "x", "Time Series (Daily)": {}}', None, None, "ok", None, None),
    ("yahoo", 429, "Too many requests", None, " 120 ", "error", "rate_limited", 120),
    ("yahoo", 429, "", None, "Mon, 27 Feb 2023 18:02:04 GMT", "error", "rate_limited", None),
    ("yahoo", 404, YAHOO_OK, None, None, "error", "http_status", None),
    ("yahoo", 200, '{"chart": {"result": null}}', None, None, "ok", None, None),
    ("yahoo", 200, '{"chart": null}', None, None, "error", "invalid_shape", None),
    ("finnhub", 429, FINN_OK, None, "5", "error", "http_status", None),
    ("finnhub", 200, '{"s": "no_data"}', None, None, "error", "invalid_shape", None),
    ("finnhub", 200, '[{"s": "ok"}]', None, None, "error", "invalid_shape", None),
    ("finnhub", 200, '{"s": "OK"}', None, None, "error", "invalid_shape", None),
]


def test_classification_rules(spark):
    rows = [
        answer(i, "r", src, f"S{i}", http, body, err, retry=ra)
        for i, (src, http, body, err, ra, *_) in enumerate(CASES)
    ]
    got = {
        r.symbol: (r.status, r.reason, r.retry_after_s)
        for r in resp.classified_final_responses(spark.createDataFrame(rows, RESP_SCHEMA)).collect()
    }
    for i, case in enumerate(CASES):
        assert got[f"S{i}"] == case[5:], case


def test_final_attempt_wins_and_copies_count_once(spark):
    later = T0 + dt.timedelta(seconds=5)
    rows = [
        answer(1, "r", "yahoo", "A", 500, "x", attempt=1),
        answer(1, "r", "yahoo", "A", 500, "x", attempt=1),
        answer(2, "r", "yahoo", "A", 200, YAHOO_OK, attempt=2, at=None),
        answer(3, "r", "yahoo", "A", 429, "", attempt=2, at=later),
    ]
    final = resp.final_attempts(spark.createDataFrame(rows, RESP_SCHEMA)).collect()
    assert len(final) == 1
    assert final[0].response_id == 3 and final[0].attempts == 3


def _intake(spark, watchlist, runs, answers):
    return ops.outcomes(
        spark.createDataFrame(runs, RUN_SCHEMA),
        spark.createDataFrame(answers, RESP_SCHEMA),
        watchlist,
    )


def test_outcomes_skipped_missing_and_ignored(spark, watchlist):
    runs = [run("20240201T180000Z", "A,B", a=True)]
    answers = [
        answer(1, "20240201T180000Z", "alpha_vantage", "A", body=ALPHA_OK),
        answer(2, "20240201T180000Z", "yahoo", "A", body=YAHOO_OK),
        answer(3, "20240201T180000Z", "alpha_vantage", "Z", body=ALPHA_OK),
    ]
    got = {
        (r.source, r.symbol): (r.status, r.reason, r.ingest_date)
        for r in _intake(spark, watchlist, runs, answers).collect()
    }
    day = dt.date(2024, 2, 1)
    assert got == {
        ("alpha_vantage", "A"): ("ok", None, day),
        ("yahoo", "A"): ("skipped", None, day),
        ("finnhub", "A"): ("skipped", None, day),
        ("alpha_vantage", "B"): ("error", "no_response", day),
        ("yahoo", "B"): ("skipped", None, day),
        ("finnhub", "B"): ("skipped", None, day),
    }


def test_quarantine_documents(spark, watchlist):
    rid = "20240201T180000Z"
    runs = [run(rid, "A,B,C,D,E")]
    answers = [
        answer(1, rid, "alpha_vantage", "A", 200, "<html>"),
        answer(2, rid, "yahoo", "A", 429, "Too many requests", retry=""),
        answer(3, rid, "finnhub", "A", 200, '{"s": "no_data"}'),
        answer(4, rid, "alpha_vantage", "B", None, None, "boom"),
        answer(5, rid, "yahoo", "B", 200, "null"),
        answer(6, rid, "finnhub", "B", 502, "<html>"),
        answer(7, rid, "alpha_vantage", "C", 200, '{"Note": "n"}'),
        answer(8, rid, "yahoo", "D", 429, None, retry=None),
    ]
    docs = {
        (r.source, r.symbol): r.document
        for r in ops.with_documents(_intake(spark, watchlist, runs, answers))
        .where("status = 'error'")
        .collect()
    }
    parsed = {k: json.loads(v) for k, v in docs.items()}
    assert parsed[("alpha_vantage", "A")] == {"error": "<html>"}
    assert parsed[("yahoo", "A")] == {"error": "Yahoo 429: retry-after= text=Too many requests"}
    assert parsed[("yahoo", "D")] == {"error": "Yahoo 429: retry-after=None text=None"}
    assert parsed[("finnhub", "A")] == {"s": "no_data"}
    assert parsed[("alpha_vantage", "B")] == {"error": "boom"}
    assert parsed[("yahoo", "B")] == {"error": {"status": 200, "text": "null"}}
    assert parsed[("finnhub", "B")] == {"error": {"status": 502, "text": "<html>"}}
    assert parsed[("alpha_vantage", "C")] == {"Note": "n"}
    assert parsed[("yahoo", "C")] is None


def test_run_summary_policies(spark, watchlist):
    rid1, rid2 = "20240201T180000Z", "20240201T190000Z"
    runs = [run(rid1, "A,B,C"), run(rid2, "A,B,C", y=True)]
    answers = []
    n = 0
    for sym in "ABC":
        for src, body in (("alpha_vantage", ALPHA_OK), ("yahoo", YAHOO_OK), ("finnhub", FINN_OK)):
            n += 1
            bad = sym == "C" and src == "yahoo"
            answers.append(answer(n, rid1, src, sym, 404 if bad else 200, body))
        n += 1
        answers.append(answer(n, rid2, "yahoo", sym, 200, YAHOO_OK))
    status = ops.symbol_status(_intake(spark, watchlist, runs, answers))
    every = {r.run_id: (r.total, r.fetched, r.errors) for r in ops.run_summary(status, "all").collect()}
    chosen = {
        r.run_id: (r.total, r.fetched, r.errors)
        for r in ops.run_summary(status, "selected").collect()
    }
    assert every == {rid1: (3, 2, 1), rid2: (3, 0, 3)}
    assert chosen == {rid1: (3, 2, 1), rid2: (3, 3, 0)}


def _one_run(spark, bodies, save_summary=True):
    """A made-up run asking yahoo and finnhub for one symbol; bodies are
    ``(response_id, source, attempt, fetched_at, body)``."""
    run = "20240102T100000Z"
    runs = spark.createDataFrame(
        [(run, dt.datetime(2024, 1, 2, 10), "AAA", False, True, True, False, save_summary, 1)],
        "run_id string, requested_at timestamp, symbols_arg string, only_alpha boolean, "
        "only_yahoo boolean, only_finnhub boolean, dry_run boolean, save_summary boolean, concurrency int",
    )
    answers = spark.createDataFrame(
        [(i, run, at, at, s, "AAA", n, 200, None, b, None) for i, s, n, at, b in bodies],
        "response_id long, run_id string, fetched_at timestamp, logged_at timestamp, source string, "
        "symbol string, attempt int, http_status int, retry_after string, body string, transport_error string",
    )
    return runs, answers, spark.createDataFrame([("AAA",)], "symbol string").withColumns(
        {"position": F.lit(1), "added_on": F.current_date()}
    )


# Bodies made up to look like JSON without being it, or to be unusual JSON.
@pytest.mark.parametrize(
    "source,body,reason",
    [
        ("finnhub", '{"s": "ok"} garbage', "not_json"),
        ("finnhub", '{"s":"ok"}{"s":"ok"}', "not_json"),
        ("finnhub", "{'s': 'ok'}", "not_json"),
        ("finnhub", '{"s": "no", "s": "ok"}', None),
        ("yahoo", '{"chart": "{\\"result\\": []}"}', "invalid_shape"),
        ("yahoo", '{"chart": {"result": null}}', None),
        ("alpha_vantage", '{"Time Series (Daily)": {}}<html>', "not_json"),
        ("alpha_vantage", '{"Note": "wait", "Note": "longer"}', "provider_notice"),
    ],
)
def test_one_strict_json_rule(spark, source, body, reason):
    _, answers, _ = _one_run(spark, [(1, source, 1, dt.datetime(2024, 1, 2), body)])
    row = resp.classify(answers).first()
    assert row["reason"] == reason
    assert resp.validity(answers, source).first()["valid"] == (reason is None)


@pytest.mark.parametrize("job", [intake_jobs.run_summary, monitor_jobs.provider_error_rates_daily])
def test_bodies_stay_out_of_the_shuffle(spark, small_dir, job, capsys):
    job(spark, small_dir).explain("formatted")
    parts = capsys.readouterr().out.split("\n\n")
    moved = [p for p in parts if ") Exchange\n" in p]
    assert moved and not any("body#" in p for p in moved)
