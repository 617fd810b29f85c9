"""Stored tables after empty results, reruns and days run out of order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.functions.text import pack_count
from pricelens.sinks import tables
from pricelens.sources.ingest import parse_responses


def values(df):
    return sorted(r[0] for r in df.select("k").collect())


def test_an_empty_result_replaces_the_old_rows(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.range(3).withColumnRenamed("id", "k")
    with pytest.raises(FileNotFoundError):
        tables.read_current(spark, path)
    tables.replace_table(rows.limit(0), path)
    assert values(tables.read_current(spark, path)) == []
    tables.replace_table(rows, path)
    assert values(tables.read_current(spark, path)) == [0, 1, 2]
    tables.replace_table(rows.limit(0), path)
    assert values(tables.read_current(spark, path)) == []


def test_a_rerun_replaces_its_own_run_only(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.range(3).withColumnRenamed("id", "k")
    first, second = dt.datetime(2026, 11, 2), dt.datetime(2026, 11, 5)
    tables.append_snapshot(rows, path, second)
    tables.append_snapshot(rows.filter("k = 1"), path, first)
    assert values(tables.read_snapshot(spark, path)) == [0, 1, 1, 2]
    tables.append_snapshot(rows.limit(0), path, first)
    assert values(tables.read_snapshot(spark, path)) == [0, 1, 2]
    assert values(tables.read_snapshot(spark, path, first)) == []
    assert {r.snapshot_day for r in tables.read_snapshot(spark, path).collect()} == {second.date()}


def test_one_day_opens_only_its_own_files(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.range(6).withColumnRenamed("id", "k")
    runs = [dt.datetime(2026, 11, 2, 8), dt.datetime(2026, 11, 2, 9, 0, 0, 5), dt.datetime(2026, 11, 5)]
    stamps = F.array(*[F.lit(r) for r in runs])
    tables.append_snapshots(rows.withColumn("snapshot_ts", F.get(stamps, F.col("k").cast("int") % 3)), path)
    tables.append_snapshot(rows.filter("k = 4"), path, runs[1])
    assert values(tables.read_snapshot(spark, path)) == [0, 2, 3, 4, 5]
    today = tables.read_snapshot(spark, path, day=runs[0].date())
    assert values(today) == [0, 3, 4] and all("day=2026-11-02" in f for f in today.inputFiles())
    assert values(tables.read_snapshot(spark, path, runs[2])) == [2, 5]


def test_parts_replaced_together(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.range(6).withColumnRenamed("id", "k")
    part = F.concat(F.lit("a/b="), F.col("k") % 3).alias(tables.PART)
    tables.replace_parts(rows.select("k", part), path)
    tables.replace_parts(rows.filter("k = 1").select("k", part), path, ["a/b=1", "a/b=2"])
    assert values(tables.read_parts(spark, path)) == [0, 1, 3]
    assert values(tables.read_parts(spark, path, ["a/b=2"])) == []


# Bodies made up for this test, several of them broken on purpose.
BODIES = {
    '{"data":{"ace_search_product_v4":{"data":{"products":[]}}}}': None,
    '{"data":{"ace_search_product_v4":{"data":{}}}} {"data":1}': "not_json",
    '{"data":{"ace_search_product_v4":{"data":{}}}} tail': "not_json",
    '{"data":{"ace_search_product_v4":{"data":{}}}}]': "not_json",
    '{"data":{"ace_search_product_v4":{"data":{}}}}],[{"a":1}': "not_json",
    '{"data":{"ace_search_product_v4":{"data":{}}}}] [{}': "not_json",
    '{"data":{"ace_search_product_v4":{"data":{}}}},{}': "not_json",
    '{"data":{"ace_search_product_v4":{"data":{"products":[{"id":NaN}]}}}}': "not_json",
    ' {"data":{"ace_search_product_v4":{"data":{}}}}\n': None,
    "1": "not_json",
    "{'data':{'ace_search_product_v4':{'data':{}}}}": "not_json",
    '{"data":"x"}': "no_data",
    "[1]": "not_json",
    "": "empty",
}


def test_a_body_is_one_json_object(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string").selectExpr("body as keep", "body")
    assert {r.keep: r.reason for r in parse_responses(rows, "search_responses").collect()} == BODIES


def test_pack_count(spark):
    names = {"isi 6x250ml": 6, "isi 12pcs": 12, "isi 24": 24, "isi 500gram": 1, "isi 2+1": 1, "isi: 12": 1, "isi12": 1,
             "isi 500 gram": 500, "(isi 6) 1": 1, "isi 3 bks": 3, "isi 3bks": 1, "isi 5sachet": 1, "teh": 1}
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert {r.name: r.n for r in rows.select("name", pack_count("name").alias("n")).collect()} == names
