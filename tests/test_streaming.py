"""Streaming feed jobs: answers equal the batch reference, and a restart from
the checkpoint neither loses nor double-counts rows."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq

from reelhouse.sources import specs
from reelhouse.streaming import feed_stream, series_scores
from tests.support import assert_matches_sql, rows_of_spark, snapshot


def _land_in_parts(folder: str, parts: int) -> list[str]:
    """Split the odd snapshot's feed, in arrival order, into files to land one by one."""
    table = pq.read_table(os.path.join(snapshot("odd"), "ratings_feed.parquet")).sort_by("landed_at")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"feed-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path)
    return paths


def _move_in(paths, landing):
    for p in paths:
        os.rename(p, os.path.join(landing, os.path.basename(p)))


def test_latest_ratings_survive_restart(spark, scratch):
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    paths = _land_in_parts(staged, 4)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _move_in(paths[:2], landing)
    feed_stream.run_latest_ratings(spark, landing, sink, ckpt, files_per_batch=1)
    first = feed_stream.latest_ratings(spark, sink).count()
    _move_in(paths[2:], landing)
    feed_stream.run_latest_ratings(spark, landing, sink, ckpt, files_per_batch=1)
    # a third run with nothing new changes nothing
    feed_stream.run_latest_ratings(spark, landing, sink, ckpt, files_per_batch=1)
    got = feed_stream.latest_ratings(spark, sink)
    assert got.count() >= first
    assert_matches_sql(got, snapshot("odd"), feed_stream.RATINGS_FEED_STREAM_SQL)


def test_arrivals_survive_restart(spark, scratch):
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    paths = _land_in_parts(staged, 5)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    _move_in(paths[:3], landing)
    feed_stream.run_arrivals(spark, landing, sink, ckpt, files_per_batch=2)
    _move_in(paths[3:], landing)
    feed_stream.run_arrivals(spark, landing, sink, ckpt, files_per_batch=2)
    got = feed_stream.arrivals_per_day(spark, sink)
    assert_matches_sql(got, snapshot("odd"), feed_stream.FEED_ARRIVALS_PER_DAY_SQL)


def test_files_landing_late_are_counted(spark, scratch):
    """Rows made up for the test: the second file is ten days older."""
    landing, sink, ckpt = (os.path.join(scratch, name) for name in ("landing", "sink", "ckpt"))
    for day in (20, 10, 21):
        at = dt.datetime(2026, 1, day, 3, tzinfo=dt.timezone.utc)
        spark.createDataFrame([(at.date(), at, f"tt{i}", "5.0", "1") for i in range(5)], specs.FEED_RAW_DDL).write.mode("append").parquet(landing)
        feed_stream.run_arrivals(spark, landing, sink, ckpt)
    assert sorted(r["rows"] for r in feed_stream.arrivals_per_day(spark, sink).collect()) == [5, 5, 5]


def test_stream_jobs_match_reference_on_snapshot(spark):
    raw_dir = snapshot("sf0.01")
    assert_matches_sql(feed_stream.ratings_feed_stream(spark, raw_dir), raw_dir,
                       feed_stream.RATINGS_FEED_STREAM_SQL)
    got = feed_stream.feed_arrivals_per_day(spark, raw_dir)
    assert_matches_sql(got, raw_dir, feed_stream.FEED_ARRIVALS_PER_DAY_SQL)
    assert all(r[0] is not None for r in rows_of_spark(got))


def _feed_in_a_folder(spark, scratch) -> str:
    """A snapshot folder whose feed is a folder of three files."""
    feed = spark.read.parquet(os.path.join(snapshot("odd"), "ratings_feed.parquet"))
    feed.repartition(3).write.parquet(os.path.join(scratch, "ratings_feed.parquet"))
    return scratch


def test_arrivals_of_a_feed_in_a_folder(spark, scratch):
    got = feed_stream.feed_arrivals_per_day(spark, _feed_in_a_folder(spark, scratch))
    assert_matches_sql(got, snapshot("odd"), feed_stream.FEED_ARRIVALS_PER_DAY_SQL)


def test_latest_ratings_of_a_feed_in_a_folder(spark, scratch):
    got = feed_stream.ratings_feed_stream(spark, _feed_in_a_folder(spark, scratch))
    assert_matches_sql(got, snapshot("odd"), feed_stream.RATINGS_FEED_STREAM_SQL)


def test_series_scores_of_a_feed_in_a_folder(spark, scratch):
    folder = _feed_in_a_folder(spark, scratch)
    for name in ("title_episode_raw", "title_ratings_raw"):
        shutil.copy(os.path.join(snapshot("odd"), f"{name}.parquet"), folder)
    assert_matches_sql(series_scores.series_scores_stream(spark, folder), snapshot("odd"), series_scores.SERIES_SCORES_SQL)


def test_periodic_trigger_keeps_running_until_stopped(spark, scratch):
    staged, landing = os.path.join(scratch, "staged"), os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    _move_in(_land_in_parts(staged, 2), landing)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    query = feed_stream.run_latest_ratings(spark, landing, sink, ckpt, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(feed_stream.latest_ratings(spark, sink), snapshot("odd"), feed_stream.RATINGS_FEED_STREAM_SQL)
