"""The external lookup: every distinct key is requested once, failures land
as rows, the rate limit holds, and landed replies are reused."""

import time

from dockflow.operators.lookup import lookup_enrich
from dockflow.plans import locations


def test_each_key_once_and_errors_land(spark):
    calls = spark.sparkContext.accumulator(0)

    # A made-up service: keys ending in 9 time out, the rest echo the key.
    def fetch(key, timeout):
        calls.add(1)
        if key.endswith("9"):
            raise TimeoutError("slow service")
        return '{"echo": "%s"}' % key

    keys = [(f"k{i % 10}",) for i in range(40)] + [(None,)]
    df = spark.createDataFrame(keys, "request_key string")
    rows = {r.request_key: r for r in lookup_enrich(df, fetch, rate_per_second=0, partitions=3).collect()}
    assert set(rows) == {f"k{i}" for i in range(10)}
    assert calls.value == 10
    assert rows["k9"].body is None and "slow service" in rows["k9"].error
    assert rows["k1"].body == '{"echo": "k1"}' and rows["k1"].error is None


def test_rate_limit_spaces_requests(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(6)], "request_key string")
    start = time.monotonic()
    lookup_enrich(df, lambda k, t: "{}", rate_per_second=10, partitions=1).collect()
    assert time.monotonic() - start >= 0.5


def test_unlocated_stations_reuse_landed_replies(spark, odd):
    out = locations.lookup_enrich(spark, odd).collect()
    unlocated = {r.station_id for r in locations.anti_join_unlocated(spark, odd).collect()}
    assert {r.station_id for r in out} == unlocated
    for r in out:
        assert (r.body is None) != (r.error is None)
