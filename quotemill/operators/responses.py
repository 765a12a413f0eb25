"""The response log: final attempts, provider acceptance rules, notices.

``responses`` logs every fetch attempt; retries of one run, provider and
symbol count up ``attempt`` and a row may be logged twice.  The final attempt
of each request is picked with window functions partitioned by the request
key, and the partitioning is reused by the join with the request plan
downstream.  Answers are classified before that shuffle, so bodies only cross
the network for results that return them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.json import (
    has_key,
    is_json,
    is_json_null,
    is_json_object,
    strip_space,
)
from quotemill.operators.carry import carry_greatest

REQUEST_KEY = ("run_id", "source", "symbol")

# Top-level keys with which the daily-series provider reports a notice
# (call limit, plan limit, unknown symbol) instead of data.
NOTICE_KEYS = ("Note", "Information", "Error Message")
# Key of the daily series in a daily-series document.
DAILY_SERIES_KEY = "Time Series (Daily)"


def final_attempts(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The final attempt of each run, provider and symbol.

    The final row has the greatest ``attempt``, then ``fetched_at`` (null
    lowest), then ``response_id``.  ``attempts`` counts distinct
    ``response_id`` values of the key, so rows logged twice count once.
    Output: ``run_id, source, symbol, response_id, attempt, fetched_at,
    http_status, attempts`` and the response columns named in ``carry``.
    """
    key = Window.partitionBy(*REQUEST_KEY)
    latest_first = key.orderBy(
        F.col("attempt").desc(),
        F.col("fetched_at").desc_nulls_last(),
        F.col("response_id").desc(),
    )
    # The distinct ids of one request are its retries, a handful; the
    # unordered window reuses the sort of the ranking window.
    ranked = responses.select(
        *REQUEST_KEY,
        "response_id",
        "attempt",
        "fetched_at",
        "http_status",
        *carry,
        F.row_number().over(latest_first).alias("_rank"),
        F.size(F.collect_set("response_id").over(key)).cast("bigint").alias("attempts"),
    )
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def alpha_vantage_valid(body: Column) -> Column:
    """A JSON object holding the daily series key; its value is not inspected."""
    return is_json(body) & has_key(F.json_object_keys(body), DAILY_SERIES_KEY)


def _chart_has_result(body: Column) -> Column:
    """``chart`` is an object, not a text of one, and holds ``result``."""
    keys = F.json_object_keys(F.get_json_object(body, "$.chart"))
    chart = F.from_json(body, "chart struct<result:string>")["chart"]
    return has_key(keys, "result") & chart.isNotNull()


def _status_ok(body: Column) -> Column:
    """The last ``s`` of the object is the string ``ok``."""
    return F.coalesce(F.from_json(body, "s string")["s"] == "ok", F.lit(False))


def yahoo_valid(body: Column) -> Column:
    """A JSON object whose ``chart`` is an object holding ``result``."""
    return is_json(body) & is_json_object(body) & _chart_has_result(body)


def finnhub_valid(body: Column) -> Column:
    """A JSON object whose ``s`` is the string ``ok``."""
    return is_json(body) & is_json_object(body) & _status_ok(body)


def provider_valid(source: Column, body: Column) -> Column:
    """The acceptance rule of the answer's provider."""
    return (
        F.when(source == "alpha_vantage", alpha_vantage_valid(body))
        .when(source == "yahoo", yahoo_valid(body))
        .when(source == "finnhub", finnhub_valid(body))
        .otherwise(F.lit(False))
    )


def has_notice(body: Column) -> Column:
    """True for an object carrying one of the provider's notice keys."""
    keys = F.json_object_keys(body)
    notices = F.array(*map(F.lit, NOTICE_KEYS))
    return F.coalesce(F.arrays_overlap(keys, notices), F.lit(False))


def retry_after_seconds(header: Column) -> Column:
    """``Retry-After`` as whole seconds when it is only ASCII digits."""
    text = strip_space(header)
    digits = F.coalesce(text.rlike(r"^[0-9]+$"), F.lit(False))
    return F.when(digits, text.try_cast("int"))


def classify(answers: DataFrame) -> DataFrame:
    """Status and reason of each answer by its provider's rules.

    The first matching rule decides: a transport error; a yahoo 429; a
    yahoo or finnhub status other than 200; a body that is not JSON; a JSON
    null body; then the provider's validity, an invalid alpha_vantage object
    with a notice key being a ``provider_notice``.  alpha_vantage ignores
    the HTTP status.  Adds ``status, reason, retry_after_s`` and
    ``body_chars``, the body's length.  The body's top-level keys are read
    once and shared by every rule.
    """
    source = F.col("source")
    body = F.col("body")
    http = F.col("http_status")
    keys = F.col("_keys")
    hosted = source.isin("yahoo", "finnhub")
    not_200 = F.coalesce(http != 200, F.lit(True))
    is_object = keys.isNotNull()
    valid = (
        F.when(source == "alpha_vantage", has_key(keys, DAILY_SERIES_KEY))
        .when(source == "yahoo", is_object & _chart_has_result(body))
        .when(source == "finnhub", is_object & _status_ok(body))
        .otherwise(F.lit(False))
    )
    notices = F.array(*map(F.lit, NOTICE_KEYS))
    reason = (
        F.when(F.col("transport_error").isNotNull(), F.lit("transport"))
        .when(
            (source == "yahoo") & F.coalesce(http == 429, F.lit(False)),
            F.lit("rate_limited"),
        )
        .when(hosted & not_200, F.lit("http_status"))
        .when(~is_json(body), F.lit("not_json"))
        .when(is_json_null(body), F.lit("null_body"))
        .when(valid, F.lit(None).cast("string"))
        .when(
            (source == "alpha_vantage") & F.coalesce(F.arrays_overlap(keys, notices), F.lit(False)),
            F.lit("provider_notice"),
        )
        .otherwise(F.lit("invalid_shape"))
    )
    with_reason = answers.withColumn("_keys", F.json_object_keys(body)).withColumn(
        "reason", reason
    )
    return with_reason.drop("_keys").withColumns(
        {
            "status": F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(
                F.lit("error")
            ),
            "retry_after_s": F.when(
                F.col("reason") == "rate_limited",
                retry_after_seconds(F.col("retry_after")),
            ),
            "body_chars": F.char_length(body).cast("bigint"),
        }
    )


def classified_final_responses(responses: DataFrame) -> DataFrame:
    """Final attempts with their classification and the columns needed later."""
    return final_attempts(
        classify(responses),
        carry=(
            "retry_after",
            "body",
            "transport_error",
            "status",
            "reason",
            "retry_after_s",
            "body_chars",
        ),
    )


def distinct_answers(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; rows logged twice are identical copies."""
    return responses.dropDuplicates(["response_id"])


def validity(responses: DataFrame, source: str) -> DataFrame:
    """Acceptance of each distinct answer of one provider.

    Output: ``response_id, run_id, symbol, valid`` for answers of ``source``
    without a transport error.  The rule is computed before de-duplication
    so only narrow rows are shuffled.
    """
    rules = {
        "alpha_vantage": alpha_vantage_valid,
        "yahoo": yahoo_valid,
        "finnhub": finnhub_valid,
    }
    rule = rules[source]
    answers = responses.where(
        (F.col("source") == source) & F.col("transport_error").isNull()
    ).select("response_id", "run_id", "symbol", rule(F.col("body")).alias("valid"))
    return distinct_answers(answers)


def provider_notices(responses: DataFrame) -> DataFrame:
    """alpha_vantage answers carrying a notice, one row per notice key.

    Output: ``response_id, run_id, symbol, notice_key, notice_text,
    has_series``.  ``notice_text`` is the string itself, other values as JSON
    text and JSON null as null.
    """
    body = F.col("body")
    keys = F.json_object_keys(body)
    answers = responses.where(F.col("source") == "alpha_vantage").select(
        "response_id",
        "run_id",
        "symbol",
        "body",
        keys.alias("keys"),
    ).where(F.col("keys").isNotNull() & is_json(body))
    exploded = answers.select(
        "response_id",
        "run_id",
        "symbol",
        "body",
        has_key(F.col("keys"), DAILY_SERIES_KEY).alias("has_series"),
        F.explode(
            F.array_intersect(
                F.array(*map(F.lit, NOTICE_KEYS)), F.array_distinct(F.col("keys"))
            )
        ).alias("notice_key"),
    )
    text = F.coalesce(
        *[
            F.when(F.col("notice_key") == k, F.get_json_object(body, f"$['{k}']"))
            for k in NOTICE_KEYS
        ]
    )
    return exploded.select(
        "response_id",
        "run_id",
        "symbol",
        "notice_key",
        text.alias("notice_text"),
        "has_series",
    ).dropDuplicates(["response_id", "notice_key"])


def yahoo_rate_limits(responses: DataFrame) -> DataFrame:
    """Yahoo 429 answers with the wait they ask for and when to refetch.

    Output: ``response_id, run_id, symbol, fetched_at, retry_after_s,
    retry_at``.
    """
    limited = responses.where(
        (F.col("source") == "yahoo") & (F.col("http_status") == 429)
    ).select(
        "response_id",
        "run_id",
        "symbol",
        "fetched_at",
        retry_after_seconds(F.col("retry_after")).alias("retry_after_s"),
    )
    wait_micros = F.col("retry_after_s").cast("bigint") * F.lit(1000000)
    return distinct_answers(limited).withColumn(
        "retry_at", F.timestamp_micros(F.unix_micros("fetched_at") + wait_micros)
    )


def requests_during_waits(responses: DataFrame) -> DataFrame:
    """Yahoo requests answered while an earlier answer had asked to wait.

    Output: ``response_id, run_id, symbol, fetched_at, http_status,
    blocked_until, limited_by``.  A wait holds for every run and symbol, from
    the answer that asked for it to its ``retry_at``, both excluded.  A request
    lies in a wait exactly if the latest end of all waits begun before it is
    still to come, so waits are never paired with requests, however many of
    them overlap.
    """
    waits = yahoo_rate_limits(responses).where(F.col("retry_at").isNotNull())
    # Of waits that end together the smallest response id is the greatest value.
    until = F.struct("retry_at", (-F.col("response_id")).alias("id"))
    begun = waits.select(F.col("fetched_at").alias("at"), until.alias("wait"), F.lit(None).alias("request"))
    own = F.struct("response_id", "run_id", "symbol", "fetched_at", "http_status")
    sent = distinct_answers(responses.where((F.col("source") == "yahoo") & F.col("fetched_at").isNotNull()).select(own.alias("request"), "response_id"))
    asked = sent.select(F.col("request.fetched_at").alias("at"), F.lit(None).alias("wait"), "request")
    found = carry_greatest(asked.unionByName(begun), "at", "wait", chunk_seconds=3600)
    blocked = found.where(F.col("request").isNotNull() & (F.col("carried.retry_at") > F.col("at")))
    return blocked.select("request.*", F.col("carried.retry_at").alias("blocked_until"), (-F.col("carried.id")).alias("limited_by"))
