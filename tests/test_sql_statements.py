"""Jobs whose result plain SQL can state agree with that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from eventroute.plans import cell_jobs, mapping_jobs, topic_jobs
from eventroute.streaming import jobs as stream_jobs
from tests import duck

CASES = {
    "mapping_current": (mapping_jobs.mapping_current, mapping_jobs.MAPPING_CURRENT_SQL),
    "mapping_change_history": (mapping_jobs.mapping_change_history, mapping_jobs.MAPPING_CHANGE_HISTORY_SQL),
    "partition_offset_summary": (topic_jobs.partition_offset_summary, topic_jobs.PARTITION_OFFSET_SUMMARY_SQL),
    "offset_gaps": (topic_jobs.offset_gaps, topic_jobs.OFFSET_GAPS_SQL),
    "replay_duplicate_deliveries": (topic_jobs.replay_duplicate_deliveries, topic_jobs.REPLAY_DUPLICATE_DELIVERIES_SQL),
    "exactly_once_records": (topic_jobs.exactly_once_records, topic_jobs.EXACTLY_ONCE_RECORDS_SQL),
    "timestamp_regressions": (topic_jobs.timestamp_regressions, topic_jobs.TIMESTAMP_REGRESSIONS_SQL),
    "key_partition_skew": (topic_jobs.key_partition_skew, topic_jobs.KEY_PARTITION_SKEW_SQL),
    "heavy_hitter_keys": (topic_jobs.heavy_hitter_keys, topic_jobs.HEAVY_HITTER_KEYS_SQL),
    "republished_messages": (topic_jobs.republished_messages, topic_jobs.REPUBLISHED_MESSAGES_SQL),
    "topic_pattern_select": (topic_jobs.topic_pattern_select, topic_jobs.TOPIC_PATTERN_SELECT_SQL),
    "topic_readback_count": (topic_jobs.topic_readback_count, topic_jobs.TOPIC_READBACK_COUNT_SQL),
    "consumer_lag": (topic_jobs.consumer_lag, topic_jobs.CONSUMER_LAG_SQL),
    "commit_regressions": (topic_jobs.commit_regressions, topic_jobs.COMMIT_REGRESSIONS_SQL),
    "cells_current_state": (cell_jobs.cells_current_state, cell_jobs.CELLS_CURRENT_STATE_SQL),
    "cells_get_versions": (cell_jobs.cells_get_versions, cell_jobs.CELLS_GET_VERSIONS_SQL),
    "cell_write_collisions": (cell_jobs.cell_write_collisions, cell_jobs.CELL_WRITE_COLLISIONS_SQL),
    "cells_compact_versions": (cell_jobs.cells_compact_versions, cell_jobs.CELLS_COMPACT_VERSIONS_SQL),
    "mapping_upsert": (mapping_jobs.mapping_upsert, mapping_jobs.MAPPING_UPSERT_SQL),
    "mapping_reload": (mapping_jobs.mapping_reload, mapping_jobs.MAPPING_RELOAD_SQL),
    "file_publish_topic": (topic_jobs.file_publish_topic, topic_jobs.FILE_PUBLISH_TOPIC_SQL),
    "approx_top_keys": (topic_jobs.approx_top_keys, topic_jobs.APPROX_TOP_KEYS_SQL),
    "message_count_total": (stream_jobs.message_count_total, stream_jobs.MESSAGE_COUNT_TOTAL_SQL),
    "stream_dedup_records": (stream_jobs.stream_dedup_records, stream_jobs.STREAM_DEDUP_RECORDS_SQL),
    "topic_pattern_stream": (stream_jobs.topic_pattern_stream, stream_jobs.TOPIC_PATTERN_STREAM_SQL),
}


@pytest.mark.parametrize("which", ["odd", "small"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    job, sql = CASES[name]
    df = job(spark, base)
    names, expected = duck.run(base, sql)
    assert [n.lower() for n in names] == [f.name.lower() for f in df.schema.fields]
    got = duck.normalize([tuple(r) for r in df.collect()])
    assert got == duck.normalize(expected)
