"""Publishing people behind their topic and reading it back."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from keyedflow.plans import people
from tests.helpers import bag

FIELDS = ["id", "first_name", "last_name", "email", "twitter"]


def staged(spark, data_dir):
    """The accepted staged rows in order, by key."""
    rows = {r.row_id: r for r in spark.read.parquet(os.path.join(data_dir, "person_rows.parquet")).collect()}
    found = {}
    for r in sorted(rows.values(), key=lambda r: (r.loaded_ts, r.row_id)):
        if re.fullmatch(r"\s*[+-]?\d+\s*", r.id or "") and -2**31 <= int(r.id) < 2**31 and None not in (r.first_name, r.last_name, r.email):
            found.setdefault(str(int(r.id)), []).append(r)
    return rows, found


def test_refresh_publishes_each_row_once(spark, sf001, tmp_path):
    out = str(tmp_path / "people")
    rows, accepted = staged(spark, sf001)
    want = {r.key: (r.id, r.first_name, r.last_name, r.email, r.twitter, False) for r in people.people_upsert(spark, sf001).collect()}
    want |= {k: (int(k), r[-1].first_name, r[-1].last_name, r[-1].email, r[-1].twitter or "", True) for k, r in accepted.items()}
    for _ in range(2):  # the second run publishes nothing
        found = people.refresh_people(spark, sf001, out).select("key", *FIELDS, "published").collect()
        assert len(found) == len(want) and {r.key: tuple(r)[1:] for r in found} == want
        topic = spark.read.parquet(f"{out}/topic").collect()
        assert len(topic) == sum(map(len, accepted.values()))
        assert spark.read.parquet(f"{out}/rejected").count() == len(rows) - len(topic)
        assert spark.read.parquet(f"{out}/undecodable").count() == people.people_ingest(spark, sf001).where("not ok").count()
    before = spark.read.parquet(os.path.join(sf001, "person_payloads.parquet"))
    ends = {r.partition: r.end for r in before.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
    offsets, homes = {}, {}
    for r in topic:
        offsets.setdefault(r.partition, []).append(r.offset)
        assert homes.setdefault(r.key, r.partition) == r.partition
    assert all(sorted(o) == list(range(ends.get(p, 0), ends.get(p, 0) + len(o))) for p, o in offsets.items())
    assert min(r.ts for r in topic) > before.agg(F.max("ts")).first()[0]


@pytest.mark.parametrize("again", [False, True])
def test_upgraded_records_read_the_same(spark, sf001, again):
    source = people.ingested_people(spark, sf001).where("ok")
    upgraded = people.people_schema_upgrade(spark, sf001)
    schema_id, _ = people.subject_schema(people.registry(spark, sf001), people.PEOPLE_SUBJECT, 2)
    read = people.decoded_topic(spark, sf001, upgraded)
    if again:
        assert bag(people.upgrade_people(read, schema_id).collect()) == bag(upgraded.collect())
    else:
        cols = ["partition", "offset", "ts", "key", "deleted", *FIELDS]
        assert bag(read.select(*cols).collect()) == bag(source.select(*cols).collect())
        assert [r.schema_id for r in read.where("not deleted").select("schema_id").distinct().collect()] == [schema_id]
