"""Properties on generated records, including tiny blocks that force cross-block logic."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from keyedflow.operators import aggregates as A
from keyedflow.operators import transforms as T
from keyedflow.operators import windows as W
from keyedflow.operators.joins import all_join_types
from keyedflow.operators.ordering import cluster_by_block, running_max, sequence_numbers, with_block

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
DDL = "topic string, partition int, offset bigint, ts timestamp, key string, value string"
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Keys include a hot key, an empty key and case/space near-duplicates.
keys = st.sampled_from(["alpha", "alpha", "alpha", "beta", "Beta", " beta", "", "gamma"])
values = st.one_of(st.sampled_from(["a", "", "ab c", "x😀", "ß", "A1"]), st.text(max_size=6))


@st.composite
def logs(draw, max_records=40, max_gap_ms=400_000):
    """Records of one topic in 1-3 partitions with rising offsets and jittery times."""
    n = draw(st.integers(1, max_records))
    out, next_offset, clock = [], defaultdict(int), defaultdict(int)
    for _ in range(n):
        p = draw(st.integers(0, 2))
        step = draw(st.integers(-60_000, max_gap_ms))  # negative steps make late records
        clock[p] = max(0, clock[p] + step)
        out.append(("t", p, next_offset[p], BASE + dt.timedelta(milliseconds=clock[p]), draw(keys), draw(values)))
        next_offset[p] += 1
    # a few exact redeliveries
    for r in draw(st.lists(st.sampled_from(out), max_size=3)):
        out.append(r)
    return out


def ms(t):
    return int(t.timestamp() * 1000)


def u16(s):
    return len(s.encode("utf-16-be")) // 2


@SETTINGS
@given(rows=logs())
def test_changelog_and_aggregates_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, DDL).select("key", "partition", "offset", "ts", "value")
    distinct = sorted(set(rows), key=lambda r: (r[1], r[2]))
    running = {}
    want_log, want_final = [], {}
    for _, p, o, t, k, v in distinct:
        n, c, s, mx = running.get(k, (0, 0, None, None))
        n, c = n + 1, c + u16(v)
        s = v if s is None else s + " " + v
        mx = t if mx is None or t > mx else mx
        running[k] = (n, c, s, mx)
        want_log.append((k, p, o, ms(mx), n, c, s))
    want_final = {k: (n, c, s) for k, (n, c, s, _) in running.items()}
    for block in (2, 1 << 20):
        got = [(r.key, r.partition, r.offset, ms(r.ts), r.n_records, r.n_chars, r.reduced)
               for r in A.key_changelog(df, block_size=block).collect()]
        assert sorted(got) == sorted(want_log)
        final = {r.key: (r.n_records, r.n_chars, r.reduced) for r in A.key_aggregates(df, block_size=block).collect()}
        assert final == want_final


@SETTINGS
@given(rows=logs())
def test_stream_time_and_numbering_across_blocks(spark, rows):
    df = spark.createDataFrame(rows, DDL)
    clustered = cluster_by_block(df, ["topic", "partition"], "offset", block_size=3)
    got = {(r.partition, r.offset): r.st for r in running_max(clustered, ["topic", "partition"], "offset", "ts", "st").collect()}
    best = {}
    for _, p, o, t, _, _ in sorted(set(rows), key=lambda r: (r[1], r[2])):
        best[p] = t if p not in best or t > best[p] else best[p]
        assert ms(got[(p, o)]) == ms(best[p])
    numbered = sequence_numbers(with_block(spark.createDataFrame(sorted(set(rows)), DDL), "offset", 3),
                                ["partition"], "offset", "seq").collect()
    per_partition = defaultdict(list)
    for r in numbered:
        per_partition[r.partition].append((r.offset, r.seq))
    for seq in per_partition.values():
        seq.sort()
        assert [s for _, s in seq] == list(range(len(seq)))


@SETTINGS
@given(rows=logs(max_gap_ms=40_000))
def test_tumbling_windows_with_late_records(spark, rows):
    df = spark.createDataFrame(rows, DDL)
    windowed = W.windowed_records(df, 10_000, block_size=4)
    kept = windowed.filter(~F.col("late"))
    got = {(r.key, ms(r.window_start)): r.value for r in W.window_concat(kept).collect()}
    stream, want = {}, defaultdict(list)
    for _, p, o, t, k, v in sorted(set(rows), key=lambda r: (r[1], r[2])):
        stream[p] = max(stream.get(p, 0), ms(t))
        start = ms(t) - ms(t) % 10_000
        if start + 10_000 > stream[p]:
            want[(k, start)].append((p, o, v))
    assert got == {kw: " ".join(v for _, _, v in sorted(vs)) for kw, vs in want.items()}


@SETTINGS
@given(rows=logs(max_gap_ms=200_000))
def test_sliding_and_session_windows(spark, rows):
    recs = sorted(set(rows))
    df = spark.createDataFrame(recs, DDL)
    size, gap = 300_000, 1_800_000
    by_key = defaultdict(list)
    for _, _, _, t, k, v in recs:
        by_key[k].append((ms(t), v))
    want_sliding = {}
    for k, items in by_key.items():
        times = [m for m, _ in items]
        for t in times:
            want_sliding[(k, t - size)] = sum(1 for x in times if t - size <= x <= t)
            after = sum(1 for x in times if t + 1 <= x <= t + 1 + size)
            if after:
                want_sliding[(k, t + 1)] = after
    got = {(r.key, ms(r.window_start)): r.n_records for r in W.sliding_windows(df, size, span_ms=700_000).collect()}
    assert got == want_sliding
    want_sessions = set()
    for k, items in by_key.items():
        items.sort()
        start, last, n, c = items[0][0], items[0][0], 0, 0
        for m, v in items:
            if m - last > gap:
                want_sessions.add((k, start, last, n, c))
                start, n, c = m, 0, 0
            last, n, c = m, n + 1, c + u16(v)
        want_sessions.add((k, start, last, n, c))
    got_sessions = {(r.key, ms(r.session_start), ms(r.session_end), r.n_records, r.n_chars)
                    for r in W.session_windows(df, gap).collect()}
    assert got_sessions == want_sessions


@SETTINGS
@given(left=logs(20, 200_000), right=logs(20, 200_000), bound=st.sampled_from([0, 60_000, 300_000]))
def test_join_matches_brute_force_and_nests(spark, left, right, bound):
    l_df = spark.createDataFrame(left, DDL).select("partition", "offset", "ts", "key", "value")
    r_df = spark.createDataFrame(right, DDL).select("partition", "offset", "ts", "key", "value")
    got = [(r.join_type, r.left_partition, r.left_offset, r.right_partition, r.right_offset, r.value)
           for r in all_join_types(l_df, r_df, bound).collect()]
    L, R = sorted(set(left)), sorted(set(right))
    pairs = [(lp, lo, rp, ro, f"left={lv}, right={rv}") for _, lp, lo, lt, lk, lv in L for _, rp, ro, rt, rk, rv in R
             if lk == rk and abs(ms(lt) - ms(rt)) <= bound]
    l_only = [(lp, lo, None, None, f"left={lv}, right=null") for _, lp, lo, lt, lk, lv in L
              if not any(lk == rk and abs(ms(lt) - ms(rt)) <= bound for _, _, _, rt, rk, _ in R)]
    r_only = [(None, None, rp, ro, f"left=null, right={rv}") for _, rp, ro, rt, rk, rv in R
              if not any(lk == rk and abs(ms(lt) - ms(rt)) <= bound for _, _, _, lt, lk, _ in L)]
    want = ([("inner", *p) for p in pairs] + [("left", *p) for p in pairs + l_only]
            + [("outer", *p) for p in pairs + l_only + r_only])
    assert sorted(got, key=repr) == sorted(want, key=repr)


@SETTINGS
@given(rows=logs())
def test_branches_partition_their_input(spark, rows):
    df = spark.createDataFrame(sorted(set(rows)), DDL)
    labelled = T.branch_labels(df, [("a", lambda k, v: k.startswith("a")), ("b", lambda k, v: v.startswith("a"))],
                               "rest")
    parts = T.split_branches(labelled, ["a", "b", "rest"])
    ids = [(r.partition, r.offset) for p in parts.values() for r in p.collect()]
    assert sorted(ids) == sorted((r[1], r[2]) for r in set(rows))


def test_results_do_not_depend_on_partition_count(spark, sf001):
    from keyedflow.plans import aggregations
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(aggregations.key_aggregates(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(aggregations.key_aggregates(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


@SETTINGS
@given(rows=logs())
def test_segmented_fold_equals_sequential_fold(spark, rows):
    from keyedflow.plans.aggregations import _changes_fold
    initial, step, merge, finish = _changes_fold()
    df = spark.createDataFrame(sorted(set(rows)), DDL).select("key", "partition", "offset", "value")
    sequential = {r.key: r.value for r in A.fold_by_key(df, initial, step, "bigint", finish=finish).collect()}
    segmented = {r.key: r.value for r in A.fold_by_key(df, initial, step, "bigint", finish=finish, merge=merge,
                                                       block_size=2).collect()}
    assert segmented == sequential


@SETTINGS
@given(rows=logs(max_gap_ms=30_000), shape=st.sampled_from([(10_000, 5_000), (10_000, 12_000), (6_000, 4_000)]))
def test_hopping_and_gapped_windows_with_late_records(spark, rows, shape):
    size, advance = shape
    df = spark.createDataFrame(rows, DDL)
    kept = W.windowed_records(df, size, advance, block_size=4).filter(~F.col("late"))
    got = {(r.key, ms(r.window_start)): r.value for r in W.window_concat(kept).collect()}
    stream, want = {}, defaultdict(list)
    for _, p, o, t, k, v in sorted(set(rows), key=lambda r: (r[1], r[2])):
        m = ms(t)
        stream[p] = max(stream.get(p, m), m)
        start = m - m % advance
        while start + size > m:
            if start <= m and start + size > stream[p]:
                want[(k, start)].append((p, o, v))
            start -= advance
    assert got == {kw: " ".join(v for _, _, v in sorted(vs)) for kw, vs in want.items()}
