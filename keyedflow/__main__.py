"""Command-line entry point: ``python -m keyedflow <job> [options]``.

Each job takes its source folder, topic names and output folders as
options. Streaming jobs also take a checkpoint folder; running a job again
with the same checkpoint resumes from its saved progress.
"""

from __future__ import annotations

import argparse

from keyedflow.session import build_session
from keyedflow.sources.topics import INT_KEY_TOPIC_SCHEMA, STRING_TOPIC_SCHEMA


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="keyedflow", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, help_text, *, stream=False, topic=None):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--source", required=True, help="folder of input records (Parquet)")
        s.add_argument("--out", required=True, help="output folder")
        if stream:
            s.add_argument("--checkpoint", required=True, help="folder for progress and state")
            s.add_argument("--glob", default=None, help="only read files matching this pattern")
            s.add_argument("--max-files-per-batch", type=int, default=None)
        if topic:
            s.add_argument("--topic", default=topic)
        return s

    job("copy", "copy a topic, exactly once", stream=True, topic="copy-in")
    job("route", "route a topic by key prefix", stream=True, topic="stateless-in")
    job("reverse", "reverse values of an integer-keyed topic", stream=True, topic="numbers-in")
    job("aggregate", "per-key count, character total and concatenation changelogs", stream=True, topic="agg-in")
    w = job("window", "windowed concatenation with late-record dropping", stream=True, topic="window-in")
    w.add_argument("--size-ms", type=int, default=10_000)
    w.add_argument("--grace-ms", type=int, default=0)
    for s in (job("outer-join", "outer join of two topics within a time bound", stream=True),
              job("stream-joins", "inner, left and outer joins of two topics into three topics", stream=True)):
        s.add_argument("--left-topic", default="join-left")
        s.add_argument("--right-topic", default="join-right")
        s.add_argument("--bound-ms", type=int, default=5 * 60_000)
        s.add_argument("--delay", default="1 hour", help="how late records may arrive")
    se = job("sessions", "inactivity sessions per key, written as they close", stream=True, topic="window-in")
    se.add_argument("--gap", default="30 minutes")
    se.add_argument("--delay", default="1 hour", help="how late records may arrive")
    c = job("consume", "render records as lines and commit offsets per batch", stream=True, topic="numbers-in")
    c.add_argument("--key-type", choices=["int", "string"], default="int")
    c.add_argument("--group-id", required=True)
    j = job("joins", "inner, left and outer joins written to three topics")
    j.add_argument("--bound-ms", type=int, default=5 * 60_000)
    o = job("outbox", "publish outbox requests with keyed partitioning")
    o.add_argument("--reject", required=True)
    o.add_argument("--partitions", type=int, default=3)
    pp = job("people-publish", "publish staged people as Avro behind the people topic, each once")
    pp.add_argument("--reject", required=True)
    pi = job("people-ingest", "decode an Avro people topic into people, JSON lines and rejects", stream=True)
    pi.add_argument("--registry", required=True, help="data folder with the table registry_schemas")
    job("people-upsert", "merge the people topic into the keyed people table at --out")
    job("counts-upsert", "merge the count changelog topic into the keyed table at --out")
    job("dedupe", "write the distinct records of the string topics")
    job("export-lines", "write key<TAB>value text lines, one folder per topic")
    il = job("ingest-lines", "turn key:value console lines into topic records")
    il.add_argument("--reject", required=True)
    dc = job("decode", "decode binary output topics into typed columns")
    dc.add_argument("--reject", required=True)
    job("encode", "encode decoded changelog records back into topic bytes")
    cc = job("consume-committed", "read each group's uncommitted records and save its new commits")
    cc.add_argument("--commits", required=True, help="folder where new commits are saved")
    p.add_argument("--master", default=None)
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"keyedflow-{args.job}", master=args.master)
    from keyedflow.streaming import jobs as S

    stream = dict(glob=getattr(args, "glob", None), max_files_per_batch=getattr(args, "max_files_per_batch", None))
    join_options = {name: getattr(args, name, None) for name in ("left_topic", "right_topic", "bound_ms", "delay")}
    if args.job == "copy":
        S.run_topic_copy(spark, args.source, args.out, args.checkpoint, args.topic, **stream)
    elif args.job == "route":
        S.run_routing(spark, args.source, args.out, args.checkpoint, args.topic, **stream)
    elif args.job == "reverse":
        S.run_reverse(spark, args.source, args.out, args.checkpoint, args.topic, **stream)
    elif args.job == "aggregate":
        S.run_key_aggregates(spark, args.source, args.out, args.checkpoint, args.topic, **stream)
    elif args.job == "window":
        S.run_windowed_concat(spark, args.source, args.out, args.checkpoint, args.topic, args.size_ms,
                              args.grace_ms, **stream)
    elif args.job == "outer-join":
        S.run_outer_join(spark, args.source, args.out, args.checkpoint, **stream, **join_options)
    elif args.job == "stream-joins":
        S.run_stream_joins(spark, args.source, args.out, args.checkpoint, **stream, **join_options)
    elif args.job == "sessions":
        S.run_sessions(spark, args.source, args.out, args.checkpoint, args.topic, args.gap, delay=args.delay, **stream)
    elif args.job == "consume":
        S.run_consume(spark, args.source, args.out, args.checkpoint, args.group_id,
                      INT_KEY_TOPIC_SCHEMA if args.key_type == "int" else STRING_TOPIC_SCHEMA, topic=args.topic, **stream)
    elif args.job == "joins":
        from keyedflow.operators.joins import all_join_types
        from keyedflow.plans.joining import join_side
        left = join_side(spark, args.source, "join-left")
        right = join_side(spark, args.source, "join-right")
        all_join_types(left, right, args.bound_ms).write.mode("append").partitionBy("join_type").parquet(args.out)
    elif args.job == "outbox":
        from keyedflow.plans import outbox
        outbox.publish_to_folders(spark, args.source, args.out, args.reject, args.partitions)
    elif args.job == "people-publish":
        from keyedflow.plans import people
        people.publish_people(spark, args.source, args.out, args.reject)
    elif args.job == "people-ingest":
        from keyedflow.plans import people
        S.run_people_ingest(spark, args.source, people.registry(spark, args.registry), args.out, args.checkpoint, **stream)
    elif args.job == "people-upsert":
        from keyedflow.plans import people
        people.upsert_people(spark, args.source, args.out)
    elif args.job == "counts-upsert":
        from keyedflow.plans import aggregations
        aggregations.upsert_latest_counts(spark, args.source, args.out)
    elif args.job == "dedupe":
        from keyedflow.plans import stateless
        stateless.dedupe_redeliveries(spark, args.source).write.mode("append").parquet(args.out)
    elif args.job == "export-lines":
        from keyedflow.plans import stateless
        stateless.write_keyed_lines(stateless.export_keyed_lines(spark, args.source), args.out)
    elif args.job == "ingest-lines":
        from keyedflow.plans import console
        console.write_ingested(console.parsed_lines(spark, args.source), args.out, args.reject)
    elif args.job == "decode":
        from keyedflow.plans import codecs
        decoded = codecs.decode_typed(codecs.raw_records(spark, args.source), codecs.topic_formats(spark, args.source))
        codecs.write_decoded(decoded, args.out, args.reject)
    elif args.job == "consume-committed":
        from keyedflow.plans import consumers
        consumed = consumers.consume_and_commit(spark, args.source, args.commits)
        consumed.write.mode("append").parquet(args.out)
    elif args.job == "encode":
        from keyedflow.plans import codecs
        codecs.encode_binary_topic(spark, args.source).write.mode("append").parquet(args.out)


if __name__ == "__main__":
    main()
