"""Odd numbers, undated entries and empty deliveries in the feeds; all rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from epiroll.sources import feeds

DOCS = "doc_id long, series string, fetched_at timestamp_ntz, http_status int, body string"
DAY = dt.datetime(2021, 1, 1)


def docs(spark, *bodies, status=200):
    return spark.createDataFrame([(i, "MI", DAY + dt.timedelta(i), status, b) for i, b in enumerate(bodies)], DOCS)


def series(*entries):
    return '{"actualsTimeseries":[' + ",".join(entries) + "]}"


@pytest.mark.parametrize("text, total", [
    ("NaN", None), ('"NaN"', None), ("1e30", None), ("-Infinity", None), ("9007199254740993", 9007199254740993), ('"12"', 12),
    ("12.0", 12), ("1.5e3", 1500), ("null", None), ('""', None), ("true", None), ('{"a": 1}', None), ("-3", -3),
])
def test_no_total_stops_the_job(spark, text, total):
    found = docs(spark, series('{"date":"2021-01-01","cases":%s}' % text, '{"date":"2021-01-02","cases":7}'))
    assert [r.cases for r in feeds.read_case_feed(found).orderBy("pos").collect()] == [total, 7]
    assert [r.cases for r in feeds.read_case_docs(found).orderBy("pos").collect()] == [total, 7]


def test_one_parse_gives_entries_empty_documents_and_rejects(spark):
    found = docs(spark, series('{"date":"2021-01-01","cases":1}'), series(), "{}", '{"actualsTimeseries":5}', "{", "[]", None)
    rows = feeds.read_case_docs(found).orderBy("doc_id").collect()
    assert [(r.doc_id, r.pos, r.reason) for r in rows] == [
        (0, 0, None), (1, None, None), (2, None, None), (3, None, None), (4, None, "malformed"), (5, None, "malformed"), (6, None, "malformed")]
    assert sorted(map(str, feeds.case_feed_rejects(found).collect())) == sorted(
        str(r) for r in feeds.read_case_docs(found).where("reason IS NOT NULL").select("doc_id", "series", "http_status", "reason").collect())
    plan = feeds.read_case_docs(found)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
