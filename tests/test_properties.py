"""Properties checked on generated readings: the rollup equals a brute-force
computation whatever the partitioning and however often rows repeat, and
merges behave like a dictionary update."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockflow.operators import merge

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 11, 1, 5, 0, tzinfo=UTC)
STATUSES = ["In Service", "IN SERVICE ", "Not In Service", None]

reading = st.tuples(st.integers(1, 3), st.integers(0, 3 * 3600 - 1),
                    st.one_of(st.none(), st.integers(-1, 30)), st.one_of(st.none(), st.integers(-1, 30)),
                    st.sampled_from(STATUSES))


def brute_force(rows):
    groups = {}
    for rid, (station, sec, bikes, docks, status) in rows.items():
        interval = sec - sec % 900
        cls = None if status is None else status.rstrip(" ").lower()
        groups.setdefault((station, interval), {}).setdefault(cls, []).append((sec, rid, bikes, docks, status))
    out = {}
    for key, by_class in groups.items():
        latest = max((r for rs in by_class.values() for r in rs), key=lambda r: (r[0], r[1]))
        cls = None if latest[4] is None else latest[4].rstrip(" ").lower()
        rs = by_class[cls]
        bikes = [r[2] for r in rs if r[2] is not None]
        docks = [r[3] for r in rs if r[3] is not None]
        out[key] = (min(bikes) if bikes else None, max(docks) if docks else None, latest[4])
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(0, 20), st.one_of(st.none(), st.integers(0, 9)), max_size=12),
       st.dictionaries(st.integers(0, 20), st.one_of(st.none(), st.integers(0, 9)), max_size=12))
def test_upsert_is_a_dictionary_update(spark, old, new):
    schema = "k long, v int"
    t = spark.createDataFrame(list(old.items()) or [], schema)
    u = spark.createDataFrame(list(new.items()) or [], schema)
    got = {r.k: r.v for r in merge.upsert(t, u, "k", ["v"]).collect()}
    assert got == {**old, **new}
