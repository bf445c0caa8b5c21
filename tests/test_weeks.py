"""Calendar sweeps against Python's own week numbering, plus fixed examples."""

import datetime as dt

from pyspark.sql import functions as F

from epiroll.functions import (
    epiweek,
    epiweek_start,
    monday_week_id,
    sunday_week_id,
    week_id_to_monday,
)


def _mmwr(d: dt.date) -> int:
    wed = d + dt.timedelta(days=3 - (d.isoweekday() % 7))
    return wed.year * 100 + (wed.timetuple().tm_yday - 1) // 7 + 1


def test_calendars_match_python_over_decades(spark):
    days = spark.sql("select explode(sequence(date'1995-01-01', date'2030-12-31')) as d")
    rows = days.select(
        "d", monday_week_id("d").alias("m"), sunday_week_id("d").alias("s"), epiweek("d").alias("e")
    ).collect()
    assert len(rows) > 13000
    for r in rows:
        assert r.m == int(r.d.strftime("%Y%W")), r
        assert r.s == int(r.d.strftime("%Y%U")), r
        assert r.e == _mmwr(r.d), r


def test_epiweek_start_inverts_epiweek(spark):
    days = spark.sql("select explode(sequence(date'1995-01-01', date'2030-12-31')) as d")
    bad = (
        days.select("d", epiweek("d").alias("e"))
        .select("d", epiweek_start("e").alias("s"))
        .filter(F.col("s") != F.date_sub("d", F.dayofweek("d") - 1))
        .count()
    )
    assert bad == 0


def test_week_id_to_monday_matches_strptime(spark):
    ids = [y * 100 + w for y in range(1996, 2026) for w in range(0, 60)]
    df = spark.createDataFrame([(i,) for i in ids], "id int").select("id", week_id_to_monday("id").alias("m"))
    for r in df.collect():
        y, w = divmod(r.id, 100)
        try:
            want = dt.datetime.strptime(f"{y}{w:02d}1", "%Y%W%w").date() if w <= 53 else None
        except ValueError:
            want = None
        assert r.m == want, r


def test_fixed_calendar_rows(spark):
    rows = [
        ("2020-03-01", 202008, 202009, 202010, "2020-03-01", "2020-02-24"),
        ("2020-03-02", 202009, 202009, 202010, "2020-03-01", "2020-03-02"),
        ("2020-12-31", 202052, 202052, 202053, "2020-12-27", "2020-12-28"),
        ("2021-01-01", 202100, 202100, 202053, "2020-12-27", "2020-12-28"),
        ("2021-01-03", 202100, 202101, 202101, "2021-01-03", "2020-12-28"),
        ("2022-01-01", 202200, 202200, 202152, "2021-12-26", "2021-12-27"),
        ("2023-01-01", 202300, 202301, 202301, "2023-01-01", "2022-12-26"),
        ("2024-01-01", 202401, 202400, 202401, "2023-12-31", "2024-01-01"),
        ("2024-01-07", 202401, 202401, 202402, "2024-01-07", "2024-01-01"),
    ]
    df = spark.createDataFrame(rows, "d string, m int, s int, e int, es string, mon string").withColumn(
        "d", F.to_date("d")
    )
    out = df.select(
        (monday_week_id("d") == F.col("m")).alias("a"),
        (sunday_week_id("d") == F.col("s")).alias("b"),
        (epiweek("d") == F.col("e")).alias("c"),
        (epiweek_start(epiweek("d")) == F.to_date("es")).alias("x"),
        (week_id_to_monday(monday_week_id("d")) == F.to_date("mon")).alias("y"),
    ).collect()
    assert all(all(r) for r in out)


def test_decoder_edge_cases(spark):
    df = spark.createDataFrame(
        [("202153",), ("202400",), ("20205",), ("202154",), ("abcd01",), (None,), ("2020",)], "c string"
    )
    got = [r.m for r in df.select(week_id_to_monday("c").alias("m")).collect()]
    assert got == [dt.date(2022, 1, 3), dt.date(2024, 1, 1), dt.date(2020, 2, 3), None, None, None, None]
    codes = spark.createDataFrame([(202010,), (202053,), (202153,), (202000,), (None,)], "c int")
    starts = [r.s for r in codes.select(epiweek_start("c").alias("s")).collect()]
    assert starts == [dt.date(2020, 3, 1), dt.date(2020, 12, 27), None, None, None]
