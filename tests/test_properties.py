"""Ordered scans and sessions equal brute-force answers whatever the range split."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.operators.scan import prefix_scan
from eventflow.operators.sessions import sessions

EPOCH = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", None]), st.integers(-50, 50)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, ranges=st.sampled_from([1, 2, 3, 7]))
def test_running_sum_and_max_match_brute_force(spark, rows, ranges):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    got = prefix_scan(
        df,
        order_by=["seq"],
        aggregates={"total": ("sum", F.col("v")), "top": ("max", F.col("v"))},
        keys=["k"],
        ranges=ranges,
    ).collect()
    running, tops, expected = defaultdict(int), {}, {}
    for seq, k, v in data:
        running[k] += v
        tops[k] = max(tops.get(k, v), v)
        expected[seq] = (running[k], tops[k])
    assert {r["seq"]: (r["total"], r["top"]) for r in got} == expected


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    seqs=st.lists(st.integers(0, 30), min_size=1, max_size=50),
    ranges=st.sampled_from([1, 2, 5]),
)
def test_strictly_before_excludes_ties(spark, seqs, ranges):
    data = [(s, i) for i, s in enumerate(seqs)]
    df = spark.createDataFrame(data, "seq long, v long")
    got = prefix_scan(
        df, order_by=["seq"], aggregates={"m": ("max", F.col("v"))}, strictly_before=True, ranges=ranges
    ).collect()
    for r in got:
        earlier = [v for s, v in data if s < r["seq"]]
        assert r["m"] == (max(earlier) if earlier else None)


def _brute_sessions(points, gap):
    out = []
    for key in sorted({k for k, _ in points}, key=lambda k: (k is None, k or "")):
        times = sorted(t for k, t in points if k == key)
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((key, start, prev + gap, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((key, start, prev + gap, n))
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    points=st.lists(
        st.tuples(st.sampled_from(["p1", "p1", None]), st.integers(0, 40)), min_size=1, max_size=60
    ),
    ranges=st.sampled_from([1, 2, 4, 9]),
    keyed=st.booleans(),
)
def test_sessions_match_brute_force(spark, points, ranges, keyed):
    gap = 3
    if not keyed:
        points = [("all", t) for _, t in points]
    rows = [(k, EPOCH + dt.timedelta(seconds=t)) for k, t in points]
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    got = sessions(df, "ts", float(gap), [F.count("*").alias("n")], keys=["k"] if keyed else [], ranges=ranges)
    actual = sorted(
        (
            (
                r["k"] if keyed else "all",
                int((r["session_start"].replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()),
                int((r["session_end"].replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()),
                r["n"],
            )
            for r in got.collect()
        ),
        key=repr,
    )
    assert actual == _brute_sessions(points, gap)


def _brute_interval_sessions(items, gap):
    items = sorted(items)
    out = []
    start, reach, n = items[0][0], items[0][1], items[0][2]
    for s, e, c in items[1:]:
        if s - reach > gap:
            out.append((start, reach + gap, n))
            start, reach, n = s, e, c
        else:
            reach, n = max(reach, e), n + c
    out.append((start, reach + gap, n))
    return sorted(out)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    items=st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 12), st.integers(1, 5)), min_size=1, max_size=40
    ),
    ranges=st.sampled_from([1, 3, 8]),
)
@example(items=[(0, 0, 1)] * 5 + [(19, 7, 1), (21, 0, 1), (29, 0, 1)], ranges=8)
def test_interval_sessions_match_brute_force(spark, items, ranges):
    gap = 3
    spans = [(s, s + length, c) for s, length, c in items]
    rows = [(EPOCH + dt.timedelta(seconds=s), EPOCH + dt.timedelta(seconds=e), c) for s, e, c in spans]
    df = spark.createDataFrame(rows, "ts timestamp, last timestamp, c long")
    got = sessions(df, "ts", float(gap), [F.sum("c").alias("n")], ranges=ranges, last_col="last")
    actual = sorted(
        (
            int((r["session_start"].replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()),
            int((r["session_end"].replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds()),
            r["n"],
        )
        for r in got.collect()
    )
    assert actual == _brute_interval_sessions(spans, gap)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, stride=st.sampled_from([1, 7, 1000]))
def test_cut_points_from_elsewhere_change_balance_not_results(spark, rows, stride):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long")
    unrelated = spark.range(0, 50).selectExpr(f"id * {stride} AS seq")
    got = prefix_scan(
        df, order_by=["seq"], aggregates={"total": ("sum", F.col("v"))}, keys=["k"], ranges=5, cuts_from=unrelated
    ).collect()
    running, expected = defaultdict(int), {}
    for seq, k, v in data:
        running[k] += v
        expected[seq] = running[k]
    assert {r["seq"]: r["total"] for r in got} == expected
