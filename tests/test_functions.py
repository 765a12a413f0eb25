import datetime as dt
import json

from pyspark.sql import functions as F

from quotemill.functions import (
    date_key_to_timestamp,
    epoch_to_timestamp,
    is_json,
    is_json_null,
    read_double,
    read_volume,
    run_stamp_date,
    run_stamp_time,
    strip_space,
    utc_date,
    whole_epoch,
)


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_read_double_accepts_numbers_only(spark):
    assert _one(spark, "101.5000", read_double) == 101.5
    assert _one(spark, "1.2E7", read_double) == 12_000_000.0
    assert _one(spark, "-.5", read_double) == -0.5
    for bad in ["n/a", "", "NaN", "Infinity", "1,5", "true", None]:
        assert _one(spark, bad, read_double) is None


def test_read_volume_truncates_toward_zero(spark):
    assert _one(spark, "1200", read_volume) == 1200
    assert _one(spark, "1200.0", read_volume) == 1200
    assert _one(spark, "1.2E7", read_volume) == 12_000_000
    assert _one(spark, "-7.9", read_volume) == -7
    assert _one(spark, "9223372036854775807", read_volume) == 9223372036854775807
    assert _one(spark, "9223372036854775808", read_volume) is None
    assert _one(spark, "1e30", read_volume) is None
    assert _one(spark, "n/a", read_volume) is None


def test_epochs_read_in_utc_and_past_9999_is_null(spark):
    assert _one(spark, "1706797800", epoch_to_timestamp) == dt.datetime(2024, 2, 1, 14, 30)
    # The repeated New York hour stays two distinct instants.
    a = _one(spark, "1730611800", epoch_to_timestamp)
    b = _one(spark, "1730615400", epoch_to_timestamp)
    assert a != b
    assert _one(spark, "99999999999999999", epoch_to_timestamp) is None
    assert _one(spark, "abc", epoch_to_timestamp) is None
    assert _one(spark, "1706797800", whole_epoch) == 1706797800
    assert _one(spark, "1706797800.5", whole_epoch) is None


def test_date_keys_must_be_real_dates(spark):
    assert _one(spark, "2024-02-01", date_key_to_timestamp) == dt.datetime(2024, 2, 1)
    for bad in ["2024-13-40", "2023-02-30", "2024-2-1", "20240201", "x"]:
        assert _one(spark, bad, date_key_to_timestamp) is None


def test_run_stamps(spark):
    assert _one(spark, "20230110T180006Z", run_stamp_time) == dt.datetime(2023, 1, 10, 18, 0, 6)
    assert _one(spark, "20230110T250006Z", run_stamp_time) is None
    assert _one(spark, "20230110T180006Z", run_stamp_date) == dt.date(2023, 1, 10)


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_strip_space_handles_unicode_spaces(spark):
    assert _one(spark, "\t AAPL  ", strip_space) == "AAPL"
    assert _one(spark, "  ", strip_space) == ""


def test_json_predicates(spark):
    assert _one(spark, '{"a": 1, "a": 2}', is_json) is True
    assert _one(spark, "null", is_json) is True
    assert _one(spark, "[1]", is_json) is True
    for bad in ["<html>", "", "Too many requests", None]:
        assert _one(spark, bad, is_json) is False


def test_json_test_equals_a_parser(spark):
    """Texts made up for the test: leftovers, cut ends, single quotes, repeated keys."""
    document = '{"s": "ok"}'
    leftovers = ["]", "}", "],[1", "]]garbage<html>", "}} x", '},"y":{"a":1', document, ",", ' ,"y":2', "\n"]
    texts = [document + x for x in leftovers] + [document[:n] for n in range(len(document))]
    texts += ['{"s":"ok","t":"a, \'b\'","t":1}', "{'s':'ok'}", "{\"s\":'ok'}", '["it\'s"]', "[1, 'a']", '{"a":[1,{"b":\'x\'}]}']
    texts += ["1,2", "01", "1 2", "nul", "[1]],[[2]", '{"x":1}],"y":[2', '{"a":tru}', '{"a":1,}', ' {"a": [1, 2.5e3, null]} ']

    def parses(text):
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", is_json(F.col("v")).alias("j")).collect()
    assert {r.v: r.j for r in rows} == {t: parses(t) for t in texts}


def test_json_null(spark):
    assert _one(spark, " null ", is_json_null) is True
    assert _one(spark, "{}", is_json_null) is False
