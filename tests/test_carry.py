"""Values carried across time chunks, against plain loops over all rows."""

import datetime as dt

import pytest

from quotemill.operators.carry import carry_greatest
from quotemill.operators.history import consolidated_daily_bars
from quotemill.operators.responses import yahoo_rate_limits
from quotemill.plans import monitor_jobs
from quotemill.plans.context import table

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_requests_during_waits(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    responses = table(spark, path, "responses")
    waits = [(r.fetched_at, r.retry_at, r.response_id) for r in yahoo_rate_limits(responses).where("retry_at is not null").collect()]
    want = {}
    for r in responses.where("source = 'yahoo' and fetched_at is not null").select("response_id", "fetched_at").distinct().collect():
        inside = [(end, -i) for start, end, i in waits if start < r.fetched_at < end]
        if inside:
            want[r.response_id] = (max(inside)[0], -max(inside)[1])
    rows = monitor_jobs.requests_during_rate_limit(spark, path).collect()
    assert {r.response_id: (r.blocked_until, r.limited_by) for r in rows} == want and len(rows) == len(want)


def test_hot_key_over_many_chunks(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("hot", start + dt.timedelta(minutes=7 * (i // 2)), i * 37 % 1000 if i % 3 == 0 else None) for i in range(2000)]
    rows += [(None, start, 5), (None, start + dt.timedelta(days=9), None), ("cold", start, None)]
    got = carry_greatest(spark.createDataFrame(rows, "k string, t timestamp, v int"), "t", "v", by=("k",), chunk_seconds=3600).collect()
    want = [(k, t, v, max((w for j, u, w in rows if j == k and u < t and w is not None), default=None)) for k, t, v in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert carry_greatest(spark.createDataFrame([], "t timestamp, v int"), "t", "v").count() == 0
