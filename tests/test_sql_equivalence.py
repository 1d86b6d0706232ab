"""Each query with equivalent SQL returns what that SQL returns when DuckDB runs it on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from keyedflow.plans import aggregations, compaction, console, consumers, joining, monitoring, stateless, windowing
from tests.helpers import bag

TABLES = ["topic_records", "numbered_records", "raw_topic_bytes", "topic_formats", "registry_schemas",
          "person_payloads", "person_rows", "outbox", "console_lines", "consumer_commits"]

CASES = [
    (aggregations.key_aggregates, aggregations.KEY_AGGREGATES_SQL),
    (aggregations.aggregate_changelog, aggregations.AGGREGATE_CHANGELOG_SQL),
    (aggregations.count_by_derived_key, aggregations.COUNT_BY_DERIVED_KEY_SQL),
    (stateless.branch_by_prefix, stateless.BRANCH_BY_PREFIX_SQL),
    (stateless.filter_value_prefix, stateless.FILTER_VALUE_PREFIX_SQL),
    (stateless.merge_streams, stateless.MERGE_STREAMS_SQL),
    (stateless.dedupe_redeliveries, stateless.DEDUPE_REDELIVERIES_SQL),
    (stateless.export_keyed_lines, stateless.EXPORT_KEYED_LINES_SQL),
    (stateless.records_consume, stateless.RECORDS_CONSUME_SQL),
    (windowing.windowed_concat, windowing.WINDOWED_CONCAT_SQL),
    (windowing.tumbling_count, windowing.TUMBLING_COUNT_SQL),
    (windowing.window_changelog, windowing.WINDOW_CHANGELOG_SQL),
    (windowing.late_records_dropped, windowing.LATE_RECORDS_DROPPED_SQL),
    (windowing.hopping_concat, windowing.HOPPING_CONCAT_SQL),
    (windowing.gapped_windows, windowing.GAPPED_WINDOWS_SQL),
    (windowing.sliding_windows, windowing.SLIDING_WINDOWS_SQL),
    (windowing.session_windows, windowing.SESSION_WINDOWS_SQL),
    (joining.stream_joins, joining.STREAM_JOINS_SQL),
    (joining.stream_table_join, joining.STREAM_TABLE_JOIN_SQL),
    (windowing.window_corrections, windowing.WINDOW_CORRECTIONS_SQL),
    (monitoring.hourly_active_keys, monitoring.HOURLY_ACTIVE_KEYS_SQL),
    (compaction.topic_compact, compaction.TOPIC_COMPACT_SQL),
    (consumers.consumer_lag, consumers.CONSUMER_LAG_SQL),
    (consumers.consume_uncommitted, consumers.CONSUME_UNCOMMITTED_SQL),
    (consumers.topic_partition_summary, consumers.TOPIC_PARTITION_SUMMARY_SQL),
    (consumers.key_partition_spread, consumers.KEY_PARTITION_SPREAD_SQL),
    (console.ingest_keyed_lines, console.INGEST_KEYED_LINES_SQL),
]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, tables_root, query, sql, scale):
    data_dir = os.path.join(tables_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    df = query(spark, data_dir)
    rel = duck(data_dir).execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    assert bag(df.collect()) == bag(rel.fetchall())
