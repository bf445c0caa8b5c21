"""Small hand-built inputs with known answers: keyed writes, differencing, rollups, payloads, labels."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from epiroll.functions import month_label, season_of, thousands_label
from epiroll.operators.keyed import first_by_order, insert_if_absent, upsert_by_key
from epiroll.operators.rollups import cumulative_to_daily, weekly_new_cases
from epiroll.plans import daily, reports
from epiroll.sources import feeds

D = dt.date


def test_insert_if_absent_keeps_stored_rows_and_first_of_batch(spark):
    stored = spark.createDataFrame([("a", 1), ("b", None)], "k string, v int")
    batch = spark.createDataFrame([("a", 9, 0), ("b", 9, 1), ("c", 3, 2), ("c", 4, 3)], "k string, v int, pos int")
    new = insert_if_absent(stored, batch, ["k"], ["pos"], ["v"])
    out = sorted(tuple(r) for r in stored.unionByName(new).collect())
    assert out == [("a", 1), ("b", None), ("c", 3)]


def test_first_by_order_keeps_a_null_first_value(spark):
    rows = spark.createDataFrame([("x", None, 1), ("x", 5, 2)], "k string, v int, pos int")
    assert [tuple(r) for r in first_by_order(rows, ["k"], ["pos"], ["v"]).collect()] == [("x", None)]


def test_upsert_by_key_replaces_and_adds(spark):
    stored = spark.createDataFrame([(202009, 70), (202010, 30)], "week_id int, weekly_cases int")
    updates = spark.createDataFrame([(202010, 70), (202011, 5)], "week_id int, weekly_cases int")
    out = sorted(tuple(r) for r in upsert_by_key(stored, updates, ["week_id"]).collect())
    assert out == [(202009, 70), (202010, 70), (202011, 5)]


CUMULATIVE = [
    ("2020-02-29", 5), ("2020-03-01", 10), ("2020-03-02", 15), ("2020-03-03", None), ("2020-03-04", 30),
    ("2020-03-08", 28), ("2020-03-09", 28), ("2020-03-16", 20), ("2020-12-31", 100), ("2021-01-01", 130),
    ("2021-01-04", 131), ("2023-03-01", 200), ("2023-03-02", 999),
]


def _totals(spark, rows, series="S"):
    return spark.createDataFrame([(series, d, c) for d, c in rows], "series string, date string, cases long") \
        .withColumn("date", F.to_date("date"))


def test_weekly_new_cases_follow_the_differencing_rules(spark):
    other = _totals(spark, [("2020-03-01", 1000), ("2020-03-02", 1001)], "T")
    totals = _totals(spark, CUMULATIVE).unionByName(other)
    weekly = weekly_new_cases(cumulative_to_daily(totals))
    got = sorted(tuple(r) for r in weekly.filter("series = 'S'").collect())
    assert got == [("S", 202009, 18), ("S", 202010, 0), ("S", 202011, -8), ("S", 202052, 80), ("S", 202100, 30),
                   ("S", 202101, 1), ("S", 202309, 69)]
    assert sum(r[2] for r in got) == 190
    assert [tuple(r) for r in weekly.filter("series = 'T'").collect()] == [("T", 202009, 1)]
    series = sorted((r.week_id, r.week_start) for r in reports.case_series(weekly.filter("series = 'S'")).collect())
    assert series == [(202009, D(2020, 3, 2)), (202052, D(2020, 12, 28)), (202100, D(2020, 12, 28)),
                      (202101, D(2021, 1, 4)), (202309, D(2023, 2, 27))]


def test_a_late_total_revises_its_week_and_the_next(spark):
    totals = _totals(spark, CUMULATIVE + [("2020-03-15", 25)])
    weekly = dict((r.week_id, r.weekly_cases) for r in weekly_new_cases(cumulative_to_daily(totals)).collect())
    assert weekly[202010] == -3 and weekly[202011] == -5


def test_weekly_temperature_means_in_fahrenheit(spark):
    nan = float("nan")
    rows = [
        ("2020-02-29", 1.0, -1.0, 3.0), ("2020-03-01", 0.0, -5.0, 5.0), ("2020-03-02", 10.0, 5.0, 15.0),
        ("2020-03-03", None, 0.0, 20.0), ("2020-12-31", -10.0, -15.0, -5.0), ("2021-01-01", None, None, 0.0),
        ("2021-01-03", None, -40.0, nan), ("2023-03-01", 5.0, 0.0, 10.0), ("2023-03-02", 30.0, 25.0, 35.0),
    ]
    landed = spark.createDataFrame(
        [(f"wx/f{i}.csv", i, "st-1", d, a, b, c, dt.datetime(2023, 4, 1)) for i, (d, a, b, c) in enumerate(rows)],
        "feed_file string, pos int, location string, time string, tavg double, tmin double, tmax double, "
        "landed_at timestamp_ntz",
    ).withColumn("time", F.to_date("time"))
    weekly = daily.weather_weekly(daily.weather_daily(landed))
    got = sorted((r.week_id, r.tavg_f, r.tmin_f, r.tmax_f) for r in weekly.collect())
    assert got == [(202008, 32.0, 23.0, 41.0), (202009, 50.0, 36.5, 63.5), (202052, 14.0, 5.0, 23.0),
                   (202100, None, -40.0, 32.0), (202309, 41.0, 32.0, 50.0)]


def _docs(spark, bodies):
    # Made-up case documents for the test, including a cut-off body.
    rows = [(i + 1, "S", dt.datetime(2021, 1, 1, 0, 0, i), status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "doc_id long, series string, fetched_at timestamp_ntz, http_status int, body string")


def test_case_payloads(spark):
    good = json.dumps({"actualsTimeseries": [{"date": "2020-03-01", "cases": 10, "extra": 1}, {"date": "2020-03-02"}]})
    docs = _docs(spark, [(200, good), (200, "{}"), (200, '{"actualsTimeseries": []}'), (200, '{"actualsTim'),
                         (200, None), (404, '{"error": "not found"}'), (200, "[1, 2]")])
    feed = sorted((r.doc_id, r.pos, r.date, r.cases) for r in feeds.read_case_feed(docs).collect())
    assert feed == [(1, 0, D(2020, 3, 1), 10), (1, 1, D(2020, 3, 2), None)]
    rejects = sorted((r.doc_id, r.reason) for r in feeds.case_feed_rejects(docs).collect())
    assert rejects == [(4, "malformed"), (5, "malformed"), (6, "status"), (7, "malformed")]


def test_ili_payloads_and_scope(spark):
    entry = "struct<region:string,epiweek:int,num_ili:bigint>"
    env = spark.createDataFrame(
        [
            (1, dt.datetime(2021, 1, 1), 1, "success",
             [("mi", 202010, 100), ("xx", 202010, 1), ("mi", 202311, 1), ("MI", 202010, 3)]),
            (2, dt.datetime(2021, 1, 2), -2, "no results", None),
            (3, dt.datetime(2021, 1, 3), 2, "partial", [("mi", 202011, 5)]),
        ],
        f"envelope_id long, requested_at timestamp_ntz, result int, message string, epidata array<{entry}>",
    )
    feed = feeds.read_ili_feed(env)
    assert feed.count() == 4
    assert [r.region for r in feeds.ili_scope(feed).collect()] == ["mi"]
    assert sorted((r.envelope_id, r.result) for r in feeds.ili_feed_rejects(env).collect()) == [(2, -2), (3, 2)]
    codes = spark.createDataFrame([("mi", 1, "Lakes", "MI"), ("nat", 2, "All", "US")],
                                  "region string, region_key int, label string, case_series string")
    keyed = sorted((r.pos, r.region_key) for r in feeds.encode_region(feed, codes).collect())
    assert keyed == [(0, 1), (1, None), (2, 1), (3, None)]
    stored = [tuple(r) for r in daily.ili_weekly(env, codes).collect()]
    assert stored == [(1, D(2020, 3, 1), 202009, 100)]


@pytest.mark.parametrize(
    "day,season",
    [("2020-05-25", None), ("2020-06-01", "Summer Months"), ("2020-08-31", "Summer Months"), ("2020-11-30", None),
     ("2020-12-28", "Winter Months"), ("2022-02-28", "Winter Months"), ("2023-03-06", None)],
)
def test_seasons(spark, day, season):
    assert spark.range(1).select(season_of(F.to_date(F.lit(day))).alias("s")).first().s == season


def test_labels(spark):
    row = spark.createDataFrame([(1234567.9, -1234.9)], "a double, b double").select(
        thousands_label("a").alias("a"), thousands_label("b").alias("b")
    ).first()
    assert (row.a, row.b) == ("1,234,567", "-1,234")
    months = spark.sql("select explode(sequence(date'2020-03-01', date'2023-03-01', interval 1 month)) as m")
    labels = [r.l for r in months.select(month_label("m").alias("l")).collect()]
    assert len(labels) == 37 and sum(1 for x in labels if x) == 13
    assert labels[0] == "Mar 2020" and labels[-1] == "Mar 2023"
    assert spark.range(1).select(month_label(F.lit(D(2020, 2, 10))).alias("l")).first().l is None


def test_month_spine(spark):
    from epiroll.functions import month_spine

    rows = month_spine(spark).collect()
    assert len(rows) == 37 and sum(1 for r in rows if r.month_label) == 13
    assert month_spine(spark, D(2020, 3, 15), D(2020, 3, 20)).count() == 0


def test_a_missing_temperature_column_reads_as_null(spark):
    landed = spark.createDataFrame(
        [("wx/a.csv", 0, "st-1", D(2020, 3, 2), 1.0, dt.datetime(2020, 4, 1))],
        "feed_file string, pos int, location string, time date, tavg double, landed_at timestamp_ntz",
    )
    row = feeds.read_weather(landed).first()
    assert (row.tavg, row.tmin, row.tmax) == (1.0, None, None)


def test_order_by_week(spark):
    from epiroll.operators.rollups import order_by_week

    df = spark.createDataFrame([("b", 202010), ("a", 202012), ("a", 202001)], "series string, week_id int")
    assert [tuple(r) for r in order_by_week(df, ["series"]).collect()] == [("a", 202001), ("a", 202012), ("b", 202010)]


def test_every_case_document_is_loadable_or_a_reject(spark):
    # Bodies made up for this test: numbers in odd forms, stray text, fields of the wrong type.
    bodies = {
        1: ('{"actualsTimeseries":[{"date":"2021-01-01","cases":10.0},{"date":"2021-01-02","cases":"11"}]}', [10, 11]),
        2: ('\n{"actualsTimeseries":[{"date":"2021-01-01","cases":5}]}\n', [5]),
        3: ('{"actualsTimeseries":{"date":"2021-01-01"}}', []), 4: ("{}", []),
        5: ("{} stray", None), 6: ("{}, {}", None), 7: ("[]", None), 8: ('{"actualsTimeseries":[{"da', None), 9: (None, None),
    }
    docs = spark.createDataFrame([(k, "S", dt.datetime(2022, 1, 1), 200, b) for k, (b, _) in bodies.items()],
                                 "doc_id long, series string, fetched_at timestamp, http_status int, body string")
    assert {r.doc_id for r in feeds.case_feed_rejects(docs).collect()} == {k for k, (_, totals) in bodies.items() if totals is None}
    got = feeds.read_case_feed(docs).orderBy("doc_id", "pos").collect()
    assert [(r.doc_id, r.cases) for r in got] == [(k, c) for k, (_, totals) in bodies.items() for c in totals or []]
