"""The command line runs jobs end to end into fresh folders."""

from __future__ import annotations

import os

from keyedflow.__main__ import main
from keyedflow.plans import console, stateless
from tests.helpers import bag


def test_cli_batch_jobs_write_outputs(spark, sf001, tmp_path):
    out = str(tmp_path / "dedupe")
    main(["dedupe", "--source", sf001, "--out", out])
    assert bag(spark.read.parquet(out).collect()) == bag(stateless.dedupe_redeliveries(spark, sf001).collect())
    lines = str(tmp_path / "lines")
    main(["export-lines", "--source", sf001, "--out", lines])
    assert spark.read.text(lines).count() == stateless.export_keyed_lines(spark, sf001).count()
    topics, rejects = str(tmp_path / "ingested"), str(tmp_path / "rejects")
    main(["ingest-lines", "--source", sf001, "--out", topics, "--reject", rejects])
    parsed = console.ingest_keyed_lines(spark, sf001)
    assert spark.read.parquet(topics).count() == parsed.filter("accepted").count()
    assert spark.read.parquet(rejects).count() == parsed.filter("not accepted").count()
    joins = str(tmp_path / "joins")
    main(["joins", "--source", sf001, "--out", joins])
    assert sorted(n for n in os.listdir(joins) if n.startswith("join_type=")) == [
        "join_type=inner", "join_type=left", "join_type=outer"]


def test_outbox_publishing_twice_continues_offsets(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from keyedflow.plans import outbox
    topics, rejects = str(tmp_path / "topics"), str(tmp_path / "rejects")
    first = outbox.publish_to_folders(spark, sf001, topics, rejects)
    second = outbox.publish_to_folders(spark, sf001, topics, rejects)
    written = spark.read.parquet(topics)
    n_delivered = first.filter("delivered").count()
    assert written.count() == 2 * n_delivered == n_delivered + second.filter("delivered").count()
    dupes = written.groupBy("topic", "partition", "offset").count().filter(F.col("count") > 1).count()
    assert dupes == 0


def test_branch_and_decode_writers(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from keyedflow.plans import codecs
    out = str(tmp_path / "branches")
    folders = stateless.write_branches(spark, sf001, out)
    labelled = stateless.branch_by_prefix(spark, sf001)
    for name, folder in folders.items():
        written = spark.read.parquet(folder)
        assert written.count() == labelled.filter(F.col("branch") == name).count()
    decoded, rejects = str(tmp_path / "decoded"), str(tmp_path / "rejects")
    main(["decode", "--source", sf001, "--out", decoded, "--reject", rejects])
    report = codecs.decode_binary_topic(spark, sf001)
    assert spark.read.parquet(decoded).count() == report.filter("ok").count()
    bad = spark.read.parquet(rejects)
    assert bad.count() == report.filter("not ok").count()
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_cli_consume_committed_twice(spark, sf001, tmp_path):
    from keyedflow.plans import consumers
    out, commits = str(tmp_path / "out"), str(tmp_path / "commits")
    main(["consume-committed", "--source", sf001, "--out", out, "--commits", commits])
    first = spark.read.parquet(out).count()
    assert first == consumers.consume_uncommitted(spark, sf001).count()
    main(["consume-committed", "--source", sf001, "--out", out, "--commits", commits])
    assert spark.read.parquet(out).count() == first


def test_ingested_lines_become_ordered_records(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from keyedflow.plans.console import place_lines
    parsed = console.ingest_keyed_lines(spark, sf001).filter("accepted")
    placed = place_lines(parsed, 3).collect()
    by_partition = {}
    for r in placed:
        by_partition.setdefault((r.topic, r.partition), []).append(((r.file, r.line_no), r.offset))
    for rows in by_partition.values():
        rows.sort()
        assert [o for _, o in rows] == list(range(len(rows)))
    # a second ingest continues after the first one's offsets
    topics, rejects = str(tmp_path / "t"), str(tmp_path / "r")
    main(["ingest-lines", "--source", sf001, "--out", topics, "--reject", rejects])
    main(["ingest-lines", "--source", sf001, "--out", topics, "--reject", rejects])
    written = spark.read.parquet(topics)
    assert written.count() == 2 * len(placed)
    assert written.groupBy("topic", "partition", "offset").count().filter(F.col("count") > 1).count() == 0
