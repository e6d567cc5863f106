"""The ratings feed: typed ingest, upsert laws, deltas, trends and lateness."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import feed, ingest
from reelhouse.sources import dumps, specs
from tests.support import assert_matches_sql, rows_of_spark, snapshot

CASES = [
    (feed.ingest_ratings_feed, feed.INGEST_RATINGS_FEED_SQL),
    (feed.ratings_upsert, feed.RATINGS_UPSERT_SQL),
    (feed.vote_deltas_job, feed.VOTE_DELTAS_SQL),
    (feed.trending_titles_job, feed.TRENDING_TITLES_SQL),
    (feed.late_rows_by_day_job, feed.LATE_ROWS_BY_DAY_SQL),
    (feed.ratings_as_of_job, feed.RATINGS_AS_OF_SQL),
    (feed.rating_change_alerts_job, feed.RATING_CHANGE_ALERTS_SQL),
    (feed.feed_coverage_gaps_job, feed.FEED_COVERAGE_GAPS_SQL),
    (feed.title_rating_trajectory_job, feed.TITLE_RATING_TRAJECTORY_SQL),
]


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_reference_sql(spark, snap, job, sql):
    raw_dir = snapshot(snap)
    assert_matches_sql(job(spark, raw_dir), raw_dir, sql)


def _raw_feed(spark):
    return dumps.read_raw(spark, snapshot("odd"), specs.FEED_RAW_NAME)


def test_feed_append_is_idempotent(spark, scratch):
    path = f"{scratch}/feed"
    raw = _raw_feed(spark)
    first = feed.append_feed(spark, raw, path)
    assert first == feed.typed_feed(raw).count()
    assert feed.append_feed(spark, raw, path) == 0
    assert spark.read.parquet(path).count() == first


def test_feed_appended_in_day_batches_equals_whole(spark, scratch):
    raw = _raw_feed(spark)
    days = sorted(r.dump_day for r in raw.select("dump_day").distinct().collect())
    cut = days[len(days) // 2]
    split_path, whole_path = f"{scratch}/split", f"{scratch}/whole"
    feed.append_feed(spark, raw.where(F.col("dump_day") >= F.lit(cut)), split_path)
    feed.append_feed(spark, raw.where(F.col("dump_day") < F.lit(cut)), split_path)
    feed.append_feed(spark, raw, whole_path)
    a = sorted(rows_of_spark(feed.feed_table(spark, split_path)), key=repr)
    b = sorted(rows_of_spark(feed.feed_table(spark, whole_path)), key=repr)
    assert a == b


def test_late_rule_and_deltas_on_hand_made_rows(spark):
    utc = dt.timezone.utc
    # feed rows made up for the test: a repeat, a late row, its correction and a NULL marker
    rows = [
        (dt.date(2026, 1, 1), dt.datetime(2026, 1, 2, 3, 0, tzinfo=utc), "tt1", "7.0", "100"),
        (dt.date(2026, 1, 1), dt.datetime(2026, 1, 2, 3, 0, tzinfo=utc), "tt1", "7.0", "100"),   # repeat
        (dt.date(2026, 1, 2), dt.datetime(2026, 1, 4, 0, 0, tzinfo=utc), "tt1", "8.1", "90"),    # late
        (dt.date(2026, 1, 2), dt.datetime(2026, 1, 5, 0, 0, tzinfo=utc), "tt1", "8.0", "95"),    # correction
        (dt.date(2026, 1, 3), dt.datetime(2026, 1, 3, 23, 59, tzinfo=utc), "tt1", "\\N", "99"),
    ]
    raw = spark.createDataFrame(rows, specs.FEED_RAW_DDL)
    late = {r.dump_day: (r.rows, r.late_rows, round(r.max_delay_hours, 4)) for r in feed.late_rows_by_day(raw).collect()}
    assert late[dt.date(2026, 1, 1)] == (1, 0, 3.0)
    assert late[dt.date(2026, 1, 2)] == (2, 2, 48.0)
    assert late[dt.date(2026, 1, 3)] == (1, 0, -0.0167)
    deltas = {r.dump_day: (r.votes_delta, r.rating_delta) for r in feed.vote_deltas(feed.typed_feed(raw)).collect()}
    assert deltas[dt.date(2026, 1, 1)] == (None, None)
    assert deltas[dt.date(2026, 1, 2)][0] == -5 and round(deltas[dt.date(2026, 1, 2)][1], 6) == 1.0
    assert deltas[dt.date(2026, 1, 3)] == (4, None)
    alerts = feed.rating_change_alerts(feed.typed_feed(raw)).collect()
    assert [(a.dump_day, a.rating_delta) for a in alerts] == [(dt.date(2026, 1, 2), 1.0)]


def test_feed_answers_do_not_depend_on_session_time_zone(spark):
    """Lateness, day windows and deltas are computed from epoch offsets, so a
    session in another time zone gives the same instants and counts."""
    raw_dir = snapshot("odd")

    def answers():
        late = feed.late_rows_by_day_job(spark, raw_dir)
        trend = feed.trending_titles_job(spark, raw_dir)
        from reelhouse.streaming import feed_stream
        arrivals = feed_stream.feed_arrivals_per_day(spark, raw_dir).select(
            F.unix_micros("window_start").alias("start"), "rows", "titles", "late_rows")
        return [sorted((tuple(r) for r in df.collect()), key=repr) for df in (late, trend, arrivals)]

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = answers()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        elsewhere = answers()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == elsewhere
