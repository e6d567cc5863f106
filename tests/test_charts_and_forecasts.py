"""Daily charts, change sets, live series scores and estimates about titles. Rows
stated here are made up for the tests."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.plans import charts, estimates, feed, ingest
from reelhouse.sources import dumps, specs
from reelhouse.streaming import series_scores
from tests.support import assert_matches_sql, duck, rows_of_spark, snapshot

UTC = dt.timezone.utc


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_charts_equal_a_full_ranking_of_every_day(spark, snap):
    assert_matches_sql(charts.chart_history_job(spark, snapshot(snap)), snapshot(snap), charts.CHART_HISTORY_SQL)


def test_blocks_cover_each_day_once(spark):
    spans = [(a, b) for a in range(14) for b in range(a, 14)]
    rows = spark.createDataFrame(spans, "a int, b int").select("a", "b", charts.aligned_blocks("a", "b", 13).alias("blocks"))
    for r in rows.collect():
        days = [day for block in r.blocks for day in range(block.place << block.level, (block.place + 1) << block.level)]
        assert sorted(days) == list(range(r.a, r.b))


def test_no_feed_gives_no_chart(spark):
    titles, ratings = (spark.createDataFrame([], s.clean_ddl) for s in (specs.TITLE_BASICS, specs.TITLE_RATINGS))
    empty = feed.typed_feed(spark.createDataFrame([], specs.FEED_RAW_DDL))
    assert charts.chart_history(titles, ratings, empty).count() == 0


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_streamed_series_scores_equal_all_at_once(spark, snap):
    assert_matches_sql(series_scores.series_scores_stream(spark, snapshot(snap)), snapshot(snap), series_scores.SERIES_SCORES_SQL)


def test_series_scores_carry_on_after_a_stop(spark, scratch):
    arrivals = pq.read_table(os.path.join(snapshot("odd"), "ratings_feed.parquet")).sort_by("landed_at")
    published = ingest.published_tables(spark, snapshot("odd"), ["title_episode", "title_ratings"])
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    os.makedirs(landing)
    size = -(-arrivals.num_rows // 4)
    run = lambda: series_scores.run_series_scores(spark, landing, published["title_episode"], published["title_ratings"], table,
                                                  os.path.join(scratch, "checkpoint"), files_per_batch=1)
    for part in (0, 2, 1, 3):  # one part comes late
        pq.write_table(arrivals.slice(part * size, size), os.path.join(landing, f"{part}.parquet"))
        if part != 2:
            run()
    pq.write_table(arrivals.slice(0, size), os.path.join(landing, "again.parquet"))
    # the last batch is repeated, as after a stop between its output and its record in the checkpoint
    commits = os.path.join(scratch, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.rename(os.path.join(commits, name), os.path.join(scratch, f"uncommitted-{name}"))
    run()
    assert_matches_sql(series_scores.series_scores(spark, table), snapshot("odd"), series_scores.SERIES_SCORES_SQL)


def test_expected_ratings_explain_ratings_but_not_by_themselves(spark):
    specs_, raw_dir = (specs.TITLE_BASICS, specs.TITLE_RATINGS), snapshot("sf0.01")
    titles, ratings = (ingest.clean(ingest.next_dump(spark, raw_dir, s), s) for s in specs_)
    rows = {r.tconst: r for r in estimates.unexpected_ratings(titles, ratings).collect()}
    assert len(rows) == ratings.where("average_rating is not null").count()
    given = [r.average_rating for r in rows.values()]
    mean = sum(given) / len(given)
    assert sum(r.surprise ** 2 for r in rows.values()) <= 0.85 ** 2 * sum((x - mean) ** 2 for x in given)
    assert all(1 <= r.expected_rating <= 10 and abs(r.average_rating - r.expected_rating - r.surprise) < 1e-9 for r in rows.values())
    one = min(rows)
    other = ratings.withColumn("average_rating", F.when(F.col("tconst") == one, 1.0).otherwise(F.col("average_rating")))
    again = estimates.unexpected_ratings(titles, other).where(F.col("tconst") == one).first()
    assert again.average_rating == 1.0 and again.expected_rating == pytest.approx(rows[one].expected_rating, abs=0.01)


def test_expected_ratings_of_few_and_unknown_titles(spark):
    none = spark.createDataFrame([], specs.TITLE_BASICS.clean_ddl)
    ratings = lambda *rows: spark.createDataFrame(rows, specs.TITLE_RATINGS.clean_ddl)
    assert estimates.unexpected_ratings(none, ratings()).count() == 0
    assert estimates.unexpected_ratings(none, ratings(("tt1", 8.0, 1), ("tt2", None, 1))).first().expected_rating == 5.5
    rows = estimates.unexpected_ratings(none, ratings(*[(f"tt{i}", 8.0, 1) for i in range(20)])).collect()
    assert len(rows) == 20 and all(r.expected_rating == pytest.approx(8) for r in rows)


def test_vote_forecasts_beat_the_latest_votes(spark):
    raw_dir = snapshot("sf0.01")
    forecasts = {r.tconst: r for r in estimates.vote_forecast_job(spark, raw_dir).collect()}
    actual = duck(raw_dir).execute(ingest.with_clean_tables(["title_ratings"], f"""WITH {feed.FEED_SQL},
        newest AS (SELECT * FROM feed WHERE dump_day <= DATE '2026-03-31'
                   QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_day DESC, landed_at DESC) = 1)
        SELECT coalesce(n.tconst, r.tconst), CASE WHEN n.tconst IS NULL THEN r.num_votes ELSE n.num_votes END
        FROM newest n FULL JOIN title_ratings r ON n.tconst = r.tconst""")).fetchall()
    pairs = [(forecasts[t], votes) for t, votes in actual if t in forecasts and votes is not None]
    assert len(pairs) > 1000
    error = lambda column: sum((r[column] - votes) ** 2 for r, votes in pairs) ** 0.5
    assert error("forecast_votes") <= 0.9 * error("latest_votes")


def test_later_arrivals_change_no_forecast(spark):
    raw = dumps.read_raw(spark, snapshot("odd"), specs.FEED_RAW_NAME)
    ratings = ingest.published_tables(spark, snapshot("odd"), ["title_ratings"])["title_ratings"]
    now, target = dt.date(2026, 3, 18), dt.date(2026, 3, 31)
    known = raw.where(F.col("landed_at") < F.lit(dt.datetime(2026, 3, 18, tzinfo=UTC)))
    whole, cut = (estimates.vote_forecast(ratings, feed.typed_feed(rows), now, target) for rows in (raw, known))
    assert Counter(rows_of_spark(whole)) == Counter(rows_of_spark(cut))
    empty = feed.typed_feed(raw.limit(0))
    assert all(r.forecast_votes == pytest.approx(r.latest_votes) for r in estimates.vote_forecast(ratings, empty, now, target).collect())
