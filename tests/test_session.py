import os

from epiroll import session
from epiroll.session import SLICE, input_table, passing_tables, written


def test_passing_tables_go_when_their_block_ends(spark):
    with passing_tables(spark) as passing:
        numbers = passing(spark.range(10), "numbers")
        files = [f.removeprefix("file://") for f in numbers.inputFiles()]
        assert files and all(map(os.path.exists, files))
        kept = written(numbers.where("id > 6"), "large-numbers", "zstd")
    assert not any(map(os.path.exists, files))
    assert sorted(r.id for r in kept.collect()) == [7, 8, 9]


def test_tables_are_read_in_slices_that_fit_a_task(spark, small_dir):
    before = spark.conf.get(SLICE, None)
    try:
        spark.conf.unset(SLICE)
        input_table(spark, small_dir, "weather_rows")
        assert spark.conf.get(SLICE) == "16m"
        spark.conf.set(SLICE, "1m")
        input_table(spark, small_dir, "weather_rows")
        assert spark.conf.get(SLICE) == "1m"
    finally:
        spark.conf.unset(SLICE) if before is None else spark.conf.set(SLICE, before)


def test_shuffles_of_a_large_feed_start_with_more_partitions(spark, small_dir, monkeypatch):
    before = spark.conf.get(session.FIRST_PARTITIONS, None)
    try:
        spark.conf.unset(session.FIRST_PARTITIONS)
        session.feed_table(spark, small_dir, "weather_rows")
        assert spark.conf.get(session.FIRST_PARTITIONS, None) is None
        monkeypatch.setattr(session, "FEED_BYTES_PER_PARTITION", 100)
        rows = session.feed_table(spark, small_dir, "weather_rows")
        many = int(spark.conf.get(session.FIRST_PARTITIONS))
        assert many > int(spark.conf.get(session.SHUFFLE_PARTITIONS))
        session.feed_table(spark, small_dir, "region_codes")
        assert int(spark.conf.get(session.FIRST_PARTITIONS)) == many
        spread = rows.groupBy("location").count()
        assert spread.agg({"count": "sum"}).first()[0] == rows.count()
    finally:
        spark.conf.unset(session.FIRST_PARTITIONS) if before is None else spark.conf.set(session.FIRST_PARTITIONS, before)
