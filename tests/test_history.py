"""Histories, joins with a table, compaction and corrections on rows where the order decides."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from keyedflow.operators.history import version_history
from keyedflow.operators.joins import table_join
from keyedflow.operators.upsert import versions
from keyedflow.plans import compaction, people, windowing
from tests.helpers import bag

FIELDS = ["id", "first_name", "last_name", "email", "twitter"]
START = dt.datetime(2026, 3, 2)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_people_history_matches_a_walk_through_the_records(spark, sf001, tmp_path):
    rows = people.ingested_people(spark, sf001).where("key is not null and ok").collect()
    want = []
    for key, log in groupby(sorted(rows, key=lambda r: (r.key, r.ts, r.partition, r.offset)), lambda r: r.key):
        last = {r.ts: None if r.deleted else tuple(r[f] for f in FIELDS) for r in log}
        before, current = None, None
        for ts, state in last.items():
            if state != before:
                if current:
                    want.append((key, current[0], ts, *current[1]))
                current = state and (ts, state)
            before = state
        if current:
            want.append((key, current[0], None, *current[1]))
    table = str(tmp_path / "history")
    for _ in range(2):  # the second run changes nothing
        assert bag(people.write_people_history(spark, sf001, table).collect()) == bag(want)
        assert versions(spark, table) == [0]
    now = people.people_upsert(spark, sf001).select("key", *FIELDS).collect()
    assert bag(now) == bag((w[0], *w[3:]) for w in want if w[2] is None)


@pytest.mark.parametrize("span_us", [1_000_000, 3_600_000_000])
def test_versions_open_and_end(spark, span_us):
    rows = [("a", at(0), 0, 0, True, None), ("a", at(1), 0, 1, False, "x"), ("a", at(1), 1, 0, False, "y"), ("a", at(2), 0, 2, False, "y"),
            ("a", at(5), 0, 3, True, None), ("a", at(6), 0, 4, True, None), ("a", at(9), 0, 5, False, "y"), ("b", at(3), 0, 6, False, None)]
    records = spark.createDataFrame(rows + rows[:3], "key string, ts timestamp, partition int, offset long, deleted boolean, name string")
    assert bag(version_history(records, ["name"], span_us).collect()) == bag(
        [("a", at(1), at(5), "y"), ("a", at(9), None, "y"), ("b", at(3), None, None)])
    assert version_history(records.limit(0), ["name"], span_us).count() == 0


@pytest.mark.parametrize("span_ms", [1_000, 3_600_000])
def test_a_left_record_sees_what_its_key_held(spark, span_ms):
    cols = "partition int, offset long, ts timestamp, key string, value string"
    right = spark.createDataFrame([(0, 0, at(0), "a", "old"), (1, 0, at(5), "a", "tie"), (0, 1, at(5), "a", "lost"), (0, 2, at(8), "a", None),
                                   (0, 3, at(9), "b", "later")], cols)
    left = spark.createDataFrame([(0, i, at(s), k, "v") for i, (s, k) in enumerate([(-1, "a"), (4, "a"), (5, "a"), (7, "a"), (8, "a"), (8, "b")])], cols)
    joined = table_join(left.union(left), right.union(right), span_ms).select("offset", "right_value", "right_partition").collect()
    assert bag(joined) == bag([(0, None, None), (1, "old", 0), (2, "tie", 1), (3, "tie", 1), (4, None, None), (5, None, None)])


def test_compacting_again_changes_nothing(spark, sf001):
    once = compaction.topic_compact(spark, sf001)
    assert bag(compaction.compact_records(once).collect()) == bag(once.collect())


def test_corrections_are_published_once(spark, sf001, tmp_path):
    corrections = windowing.window_corrections(spark, sf001)
    late = windowing.late_records_dropped(spark, sf001)
    assert corrections.agg(F.sum("n_late")).first()[0] == late.count()
    out = str(tmp_path / "topic")
    for _ in range(2):
        windowing.publish_corrections(spark, sf001, corrections, out)
        topic = spark.read.parquet(out)
        assert topic.count() == corrections.count() == topic.select("partition", "offset").distinct().count()
