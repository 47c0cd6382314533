"""Typed tables keep every value, whatever the batches and however their types differ."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from eventroute.plans.common import routed_deliveries
from eventroute.sinks import typed

COLUMNS = "offset long, table string, record string, batch string"
# Made up for the test: types that change from batch to batch, keys that differ in case, odd names.
RECORDS = [
    (1, "web", '{"n": 1, "Date": 5, "date": "x", "topic": true, "deep": {"a": [1, 2]}, "empty": {}}', "a"),
    (2, "web", '{"n": 2.5, "date": null, "deep": {"A": 1, "a": []}}', "a"),
    (3, "web ", '{"n": 7, "c__d": 1, "e f.`g": [null, {"h": 1}]}', "a"),
    (4, "web", '{"n": "many", "deep": {"a": [{"b": 1.0}, "t"]}, "new": 12345678901234567890}', "b/1"),
    (5, "web ", '{"n": 8, "more": {"i": false}}', "b/1"),
]


def rows_of(spark, records):
    return spark.createDataFrame(records, COLUMNS).selectExpr("'t' topic", "0 partition", "*")


def stored(spark, root, name):
    found = {}
    for table, (_, kind) in typed.current_versions(spark, root).items():
        for row in typed.typed_json(spark.table(typed.view_name(name, table)), kind).collect():
            assert row.offset not in found
            found[row.offset] = (table, json.loads(row.typed))
    return found


@pytest.mark.parametrize("together", [True, False])
def test_values_survive_a_change_of_type(spark, together):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/typed"
    name = f"typed_test_{together}".lower()
    for batches in [["a", "b/1"]] if together else [["a"], ["b/1"]]:
        typed.add_batches(rows_of(spark, [r for r in RECORDS if r[3] in batches]), root, name, batches)
    assert stored(spark, root, name) == {
        1: ("web", {"n": "1", "Date": 5, "date": "x", "topic": True, "deep": {"a": ["1", "2"]}}),
        2: ("web", {"n": "2.5", "deep": {"A": 1, "a": []}}),
        3: ("web ", {"n": 7, "c__d": 1, "e f.`g": [None, {"h": 1}]}),
        4: ("web", {"n": "many", "deep": {"a": ['{"b":1}', "t"]}, "new": 12345678901234567890}),
        5: ("web ", {"n": 8, "more": {"i": False}}),
    }


def test_a_batch_that_comes_again_is_replaced(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/typed"
    typed.add_batches(rows_of(spark, RECORDS), root, "typed_again", ["a", "b/1"])
    typed.add_batches(rows_of(spark, [(9, "web ", '{"n": 9}', "b/1")]), root, "typed_again", ["b/1"])
    found = stored(spark, root, "typed_again")
    assert sorted(found) == [1, 2, 3, 9]
    assert found[1][1]["n"] == 1 and found[2][1]["n"] == 2.5


def files_read(rows):
    return {row[0] for row in rows.select(F.input_file_name()).distinct().collect()}


def test_records_of_a_destination_are_read_alone(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/typed"
    typed.add_batches(rows_of(spark, RECORDS), root, "typed_alone", ["a", "b/1"])
    records = spark.read.schema(typed.RECORDS).parquet(root + "/records")
    web, other = (files_read(records.filter(F.col("table") == table)) for table in ("web", "web "))
    assert web and other and not web & other
    assert "PartitionFilters: [isnotnull(table" in records.filter("table = 'web'")._jdf.queryExecution().executedPlan().toString()


def test_tables_begun_with_records_by_batch_go_on(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/typed"
    with monkeypatch.context() as before:
        before.setattr(typed, "record_folders", lambda *_: ["batch"])
        typed.add_batches(rows_of(spark, RECORDS[:3]), root, "typed_begun", ["a"])
    typed.add_batches(rows_of(spark, RECORDS[3:]), root, "typed_begun", ["b/1"])
    typed.add_batches(rows_of(spark, RECORDS[:2]), root, "typed_begun", ["a"])
    found = stored(spark, root, "typed_begun")
    assert sorted(found) == [1, 2, 4, 5]
    assert found[1][1]["n"] == "1" and found[4][1]["n"] == "many"


def test_a_batch_that_comes_again_empty_leaves_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/typed"
    typed.add_batches(rows_of(spark, RECORDS[:3]), root, "typed_empty", ["a"])
    typed.add_batches(rows_of(spark, RECORDS[:0]), root, "typed_empty", ["a"])
    assert stored(spark, root, "typed_empty") == {}
    typed.add_batches(rows_of(spark, RECORDS[3:]), root, "typed_empty", ["b/1"])
    assert sorted(stored(spark, root, "typed_empty")) == [4, 5]
