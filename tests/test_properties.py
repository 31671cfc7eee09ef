"""Properties over generated events: cleaning is idempotent, funnel counts sum
to the rows, results do not depend on partitioning, segments partition the
users, and a hot account holding a third of the rows changes nothing."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, EVENT_SCHEMA
from shoplog.operators import clean, metrics, rfm

W = DEFAULT_WINDOW
behaviors = st.sampled_from(["pv", "cart", "fav", "buy", "PV", "", None])
timestamps = st.one_of(st.integers(W.first_ts - 86400, W.last_ts + 86400), st.none())
event = st.tuples(
    st.one_of(st.integers(1, 6), st.none()),
    st.integers(1, 3),
    st.one_of(st.integers(1, 4), st.none()),
    behaviors,
    timestamps,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@SETTINGS
@given(st.lists(event, max_size=40))
def test_cleaning_idempotent_and_partition_independent(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    once = clean.clean_events(df)
    assert bag(once) == bag(clean.clean_events(once.drop("dt")))
    assert bag(once) == bag(clean.clean_events(df.repartition(5)))
    keys = {(r[0], r[1], r[4], r[3]) for r in rows if r[4] is not None and W.first_ts <= r[4] <= W.last_ts}
    assert once.count() == len(keys)
    f = metrics.funnel(once)
    assert (f.agg(F.sum("cnt")).first()[0] or 0) == len(keys)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=40))
def test_segments_partition_windowed_users(spark, rows):
    windowed = clean.filter_time_window(spark.createDataFrame(rows, EVENT_SCHEMA))
    users = {r[0] for r in rows if r[4] is not None and W.first_ts <= r[4] <= W.last_ts}
    seg = rfm.rfm_segments(rfm.rfm_metrics(windowed))
    got = [r.user_id for r in seg.collect()]
    assert sorted(got, key=repr) == sorted(users, key=repr)
    for r in seg.collect():
        assert 1 <= r.r_score <= 5 and 1 <= r.f_score <= 5


def test_hot_account_with_a_third_of_rows(spark):
    t0 = W.first_ts + 3600
    hot = [(1, i % 50, 7, "pv", t0 + i) for i in range(3000)]
    rest = [(u, u, 3, ("pv", "cart", "fav", "buy")[u % 4], t0 + u) for u in range(2, 6002)]
    df = spark.createDataFrame(hot + rest, EVENT_SCHEMA).repartition(8)
    funnel = {r.behavior: (r.cnt, r.users) for r in metrics.funnel(clean.clean_events(df)).collect()}
    expect = collections.defaultdict(lambda: [0, set()])
    for u, _i, _c, b, _t in hot + rest:
        expect[b][0] += 1
        expect[b][1].add(u)
    assert funnel == {b: (c, len(us)) for b, (c, us) in expect.items()}
    per_user = {r.user_id: r for r in metrics.user_behavior_counts(df).collect()}
    assert per_user[1].pv == 3000 and len(per_user) == 6001
