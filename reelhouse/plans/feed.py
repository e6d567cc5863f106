"""The daily feed of rating changes.

A feed row says that on ``dump_day`` title ``tconst`` had a new mean rating
and vote count; ``landed_at`` is when the row arrived. Rows can land days
late, exact repeats occur, and a (tconst, dump_day) version can come twice,
the later arrival correcting the earlier.

The feed is hashed on the title once; removing repeats, marking superseded
versions and the per-title ordering of days all reuse that partitioning, so
each feed job shuffles the feed a single time. A title holds at most one
current version per day, so no per-title group grows beyond the number of
feed days. Times are compared as epoch offsets, so answers do not depend on
the session time zone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelhouse.functions import cleaning
from reelhouse.plans import ingest
from reelhouse.session import fresh_dir
from reelhouse.sources import dumps, specs, versions
from reelhouse.sources.parquet import write_parquet

FEED_KEY = ["tconst", "dump_day", "landed_at"]
DAY_MICROS = 86_400_000_000


def typed_feed(raw: DataFrame) -> DataFrame:
    """Feed rows without exact repeats, rating and votes typed leniently."""
    rows = raw.select("dump_day", "landed_at", "tconst", "averageRating", "numVotes")
    rows = rows.repartition("tconst").dropDuplicates()
    return rows.select(
        "dump_day", "landed_at", "tconst",
        cleaning.typed(specs.DECIMAL, F.col("averageRating")).alias("average_rating"),
        cleaning.typed(specs.INT, F.col("numVotes")).alias("num_votes"))


def mark_superseded(feed: DataFrame) -> DataFrame:
    """Flag versions a later arrival for the same title and day corrects."""
    latest = F.max("landed_at").over(Window.partitionBy("tconst", "dump_day"))
    return feed.withColumn("superseded", F.col("landed_at") < latest)


def current_versions(feed: DataFrame) -> DataFrame:
    """One row per (tconst, dump_day): its latest arrival."""
    return mark_superseded(feed).where(~F.col("superseded")).drop("superseded")


def latest_version(feed: DataFrame) -> DataFrame:
    """Per title, the version of its latest day, latest arrival first.

    The maximum of (day, arrival, values) is an ordinary aggregate, combined
    inside every task before the shuffle and safe for any title however
    often it appears."""
    best = feed.groupBy("tconst").agg(
        F.max(F.struct("dump_day", "landed_at", "average_rating", "num_votes")).alias("v"))
    return best.select("tconst", "v.dump_day", "v.landed_at", "v.average_rating", "v.num_votes")


def late_flag(day: Column, landed: Column) -> Column:
    """Landed at or after the midnight (UTC) that starts the second day after ``day``."""
    return F.unix_micros(landed) >= (F.unix_date(day) + 2).cast("bigint") * DAY_MICROS


# ---------------------------------------------------------------------------
# Feed table


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_feed(spark: SparkSession, raw: DataFrame, feed_path: str) -> int:
    """Append the typed rows of ``raw`` the feed table at ``feed_path`` does
    not hold yet; a rerun adds nothing twice. The table is partitioned by
    day, so readers of a day range skip the other days' files."""
    rows = typed_feed(raw)
    existing = read_table(spark, feed_path)
    if existing is not None:
        rows = rows.join(existing.select(*FEED_KEY), FEED_KEY, "left_anti")
    # one writer per day, so each day partition gets one file rather than one per task
    rows = rows.select("tconst", "landed_at", "average_rating", "num_votes", "dump_day").repartition("dump_day")
    seen = Observation(f"feed_append_{uuid.uuid4().hex[:8]}")
    write_parquet(rows.observe(seen, F.count(F.lit(1)).alias("n")), feed_path, mode="append",
                  partition_by=["dump_day"])
    return int(seen.get["n"])


def feed_table(spark: SparkSession, feed_path: str) -> DataFrame:
    """The feed table with each row marked superseded or current."""
    rows = spark.read.parquet(feed_path).select(F.col("dump_day").cast("date").alias("dump_day"), "landed_at",
                                                "tconst", "average_rating", "num_votes")
    return mark_superseded(rows.repartition("tconst"))


def ingest_ratings_feed(spark: SparkSession, raw_dir: str, feed_path: str | None = None) -> DataFrame:
    feed_path = feed_path or f"{fresh_dir(spark, 'feed')}/ratings_feed"
    append_feed(spark, dumps.read_raw(spark, raw_dir, specs.FEED_RAW_NAME), feed_path)
    return feed_table(spark, feed_path)


# ---------------------------------------------------------------------------
# Merging into the published ratings


def upsert_ratings(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Published ratings with each feed title's latest version applied: both
    values replaced, NULLs included, or the title added.

    ``ratings`` may carry the ``as_of_day`` of versions applied earlier; a
    feed version replaces a row only when its day is not older, so feeds
    applied in any order of days give the same table. Titles absent from
    the feed keep their values and their day."""
    if "as_of_day" not in ratings.columns:
        ratings = ratings.withColumn("as_of_day", F.lit(None).cast("date"))
    latest = latest_version(feed).select(
        "tconst", F.col("average_rating").alias("f_rating"), F.col("num_votes").alias("f_votes"),
        F.col("dump_day").alias("f_day"))
    merged = (ratings.select("tconst", "average_rating", "num_votes", "as_of_day")
              .join(latest, "tconst", "full_outer"))
    take = F.col("f_day").isNotNull() & (F.col("as_of_day").isNull() | (F.col("f_day") >= F.col("as_of_day")))
    return merged.select(
        "tconst",
        F.when(take, F.col("f_rating")).otherwise(F.col("average_rating")).alias("average_rating"),
        F.when(take, F.col("f_votes")).otherwise(F.col("num_votes")).alias("num_votes"),
        F.when(take, F.col("f_day")).otherwise(F.col("as_of_day")).alias("as_of_day"))


def apply_feed(spark: SparkSession, table: str, feed: DataFrame) -> DataFrame:
    """Update the versioned ratings table ``table`` from ``feed``.

    The merged ratings are written as a new version beside the current one,
    which stays whole until the new one is complete. Applying a feed is
    idempotent, so running it again after a stop gives the same table."""
    merged = upsert_ratings(versions.current_version(spark, table), feed)
    versions.commit_version(spark, table, versions.stage_version(merged, table))
    return versions.current_version(spark, table)


def ratings_upsert(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the snapshot's ratings, take the feed's current versions and
    merge them into the published table in place."""
    table = f"{fresh_dir(spark, 'upsert')}/title_ratings"
    raw = dumps.read_raw(spark, raw_dir, specs.TITLE_RATINGS.raw_name)
    published = ingest.clean_for_publish(raw, specs.TITLE_RATINGS)
    versions.commit_version(spark, table, versions.stage_version(published, table), first=True)
    return apply_feed(spark, table, typed_feed(dumps.read_raw(spark, raw_dir, specs.FEED_RAW_NAME)))


# ---------------------------------------------------------------------------
# Changes over time


def vote_deltas(feed: DataFrame) -> DataFrame:
    """Per title and feed day: the change in votes and rating since the
    title's previous feed day (NULL on its first day or when a value is NULL)."""
    current = current_versions(feed)
    w = Window.partitionBy("tconst").orderBy("dump_day")
    return current.select(
        "tconst", "dump_day", "num_votes", "average_rating",
        (F.col("num_votes") - F.lag("num_votes").over(w)).alias("votes_delta"),
        (F.col("average_rating") - F.lag("average_rating").over(w)).alias("rating_delta"))


def trending_titles(feed: DataFrame, days: int = 7, k: int = 10, feed_days: DataFrame | None = None) -> DataFrame:
    """For each feed day D, the k titles with the largest vote gain over the
    days D-6 .. D; ties go to the smaller title id.

    Each delta is credited to the seven windows it falls in, then summed per
    (day, title): the expansion is a fixed factor of seven, never a join of
    every title with every day. Windows are kept only for days the feed
    has; that day list is one row per calendar day, which adaptive execution
    broadcasts.
    The top k per day keep only k rows per task before the final ranking."""
    deltas = vote_deltas(feed).where(F.col("votes_delta").isNotNull())
    if feed_days is None:
        feed_days = feed.select("dump_day")
    day_list = feed_days.select(F.col("dump_day").alias("window_day")).distinct()
    credited = deltas.select(
        "tconst", "votes_delta",
        F.explode(F.sequence(F.col("dump_day"), F.date_add("dump_day", days - 1))).alias("window_day"))
    gains = (credited.join(day_list, "window_day", "left_semi")
             .groupBy("window_day", "tconst").agg(F.sum("votes_delta").cast("bigint").alias("vote_gain"))
             .where(F.col("vote_gain") > 0))
    w = Window.partitionBy("window_day").orderBy(F.col("vote_gain").desc(), F.col("tconst").asc())
    ranked = gains.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select(F.col("window_day").alias("dump_day"), F.col("position").cast("int").alias("position"),
                         "tconst", "vote_gain")


def rating_change_alerts(feed: DataFrame, threshold_tenths: int = 10) -> DataFrame:
    """Versions whose rating moved by a full point or more since the title's
    previous feed day, compared in tenths so 0.1 steps are exact."""
    current = current_versions(feed)
    w = Window.partitionBy("tconst").orderBy("dump_day")
    prev = F.lag("average_rating").over(w)
    with_prev = current.select("tconst", "dump_day", prev.alias("previous_rating"), "average_rating")
    tenths = (F.round(F.col("average_rating") * 10) - F.round(F.col("previous_rating") * 10)).cast("bigint")
    return (with_prev.where(F.abs(tenths) >= threshold_tenths)
            .select("tconst", "dump_day", "previous_rating", "average_rating",
                    (tenths / F.lit(10.0)).alias("rating_delta")))


def late_rows_by_day(raw_feed: DataFrame) -> DataFrame:
    """Per feed day: rows received (repeats once), rows that landed late and
    the worst delay past the end of the day, in hours."""
    rows = raw_feed.select("dump_day", "landed_at", "tconst", "averageRating", "numVotes").dropDuplicates()
    day_end = (F.unix_date("dump_day") + 1).cast("bigint") * DAY_MICROS
    return rows.groupBy("dump_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late_flag(F.col("dump_day"), F.col("landed_at"))).alias("late_rows"),
        (F.max(F.unix_micros("landed_at") - day_end) / F.lit(3_600_000_000.0)).alias("max_delay_hours"))


def ratings_as_of(ratings: DataFrame, feed: DataFrame, as_of: str) -> DataFrame:
    """Each title's rating and votes as they stood on ``as_of``: the latest
    current feed version not after that day, else the published row."""
    upto = feed.where(F.col("dump_day") <= F.lit(as_of).cast("date"))
    latest = latest_version(upto).select("tconst", F.col("average_rating").alias("f_rating"),
                                         F.col("num_votes").alias("f_votes"), F.lit("feed").alias("f_source"))
    merged = ratings.select("tconst", "average_rating", "num_votes").join(latest, "tconst", "full_outer")
    from_feed = F.col("f_source").isNotNull()
    return merged.select(
        "tconst",
        F.when(from_feed, F.col("f_rating")).otherwise(F.col("average_rating")).alias("average_rating"),
        F.when(from_feed, F.col("f_votes")).otherwise(F.col("num_votes")).alias("num_votes"),
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("base")).alias("source"))


def feed_coverage_gaps(feed: DataFrame) -> DataFrame:
    """Titles whose feed versions skip days between their first and last
    feed day: first and last day, days with a version, and days missing in
    between. A plain per-title aggregate, combined in every task first."""
    days = current_versions(feed).groupBy("tconst").agg(
        F.min("dump_day").alias("first_day"), F.max("dump_day").alias("last_day"),
        F.countDistinct("dump_day").alias("feed_days"))
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("feed_days")).cast("bigint")
    return days.select("tconst", "first_day", "last_day", "feed_days", missing.alias("missing_days")) \
        .where(F.col("missing_days") > 0)


def title_rating_trajectory(feed: DataFrame) -> DataFrame:
    """Per title in the feed: first and last feed day with their ratings and
    votes, the number of days with a version and the number of corrected
    (superseded) arrivals."""
    marked = mark_superseded(feed)
    current = marked.where(~F.col("superseded"))
    per_title = current.groupBy("tconst").agg(
        F.min("dump_day").alias("first_day"), F.max("dump_day").alias("last_day"),
        F.min_by(F.struct("average_rating", "num_votes"), "dump_day").alias("first"),
        F.max_by(F.struct("average_rating", "num_votes"), "dump_day").alias("last"),
        F.count(F.lit(1)).alias("versions"))
    corrections = marked.groupBy("tconst").agg(F.count_if(F.col("superseded")).alias("corrections"))
    return per_title.join(corrections, "tconst").select(
        "tconst", "first_day", "last_day",
        F.col("first.average_rating").alias("first_rating"), F.col("last.average_rating").alias("last_rating"),
        F.col("first.num_votes").alias("first_votes"), F.col("last.num_votes").alias("last_votes"),
        "versions", "corrections")


# ---------------------------------------------------------------------------
# Jobs over a snapshot folder

AS_OF_DAY = "2026-02-15"


def _feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return typed_feed(dumps.read_raw(spark, raw_dir, specs.FEED_RAW_NAME))


def vote_deltas_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return vote_deltas(_feed(spark, raw_dir))


def trending_titles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = dumps.read_raw(spark, raw_dir, specs.FEED_RAW_NAME)
    return trending_titles(typed_feed(raw), feed_days=raw.select("dump_day"))


def rating_change_alerts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rating_change_alerts(_feed(spark, raw_dir))


def feed_coverage_gaps_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return feed_coverage_gaps(_feed(spark, raw_dir))


def title_rating_trajectory_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return title_rating_trajectory(_feed(spark, raw_dir))


def late_rows_by_day_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return late_rows_by_day(dumps.read_raw(spark, raw_dir, specs.FEED_RAW_NAME))


def ratings_as_of_job(spark: SparkSession, raw_dir: str, as_of: str = AS_OF_DAY) -> DataFrame:
    ratings = ingest.published_tables(spark, raw_dir, ["title_ratings"])["title_ratings"]
    return ratings_as_of(ratings, _feed(spark, raw_dir), as_of)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw views

FEED_SQL = """
feed AS (
  SELECT dump_day, landed_at, tconst,
         CASE WHEN regexp_full_match(v_rating, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(v_rating AS DOUBLE) END
           AS average_rating,
         CASE WHEN regexp_full_match(v_votes, '-?[0-9]+') THEN TRY_CAST(v_votes AS INTEGER) END AS num_votes
  FROM (SELECT DISTINCT dump_day, landed_at, tconst,
               CASE WHEN averageRating IN ('\\N', '') THEN NULL ELSE averageRating END AS v_rating,
               CASE WHEN numVotes IN ('\\N', '') THEN NULL ELSE numVotes END AS v_votes,
               averageRating, numVotes
        FROM ratings_feed)),
cur AS (SELECT * FROM feed QUALIFY landed_at = max(landed_at) OVER (PARTITION BY tconst, dump_day))"""

INGEST_RATINGS_FEED_SQL = f"""WITH {FEED_SQL}
SELECT dump_day, landed_at AT TIME ZONE 'UTC' AS landed_at, tconst, average_rating, num_votes,
       landed_at < max(landed_at) OVER (PARTITION BY tconst, dump_day) AS superseded
FROM feed
"""

VOTE_DELTAS_SQL = f"""WITH {FEED_SQL}
SELECT tconst, dump_day, num_votes, average_rating,
       num_votes - lag(num_votes) OVER (PARTITION BY tconst ORDER BY dump_day) AS votes_delta,
       average_rating - lag(average_rating) OVER (PARTITION BY tconst ORDER BY dump_day) AS rating_delta
FROM cur
"""

TRENDING_TITLES_SQL = f"""WITH {FEED_SQL},
d AS (SELECT tconst, dump_day,
             num_votes - lag(num_votes) OVER (PARTITION BY tconst ORDER BY dump_day) AS votes_delta FROM cur),
days AS (SELECT DISTINCT dump_day AS day FROM cur),
g AS (SELECT days.day, d.tconst, CAST(sum(d.votes_delta) AS BIGINT) AS vote_gain
      FROM days JOIN d ON d.dump_day BETWEEN days.day - 6 AND days.day
      WHERE d.votes_delta IS NOT NULL
      GROUP BY ALL HAVING sum(d.votes_delta) > 0)
SELECT day AS dump_day, CAST(position AS INTEGER) AS position, tconst, vote_gain
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY vote_gain DESC, tconst) AS position FROM g)
WHERE position <= 10
"""

RATING_CHANGE_ALERTS_SQL = f"""WITH {FEED_SQL},
p AS (SELECT tconst, dump_day, lag(average_rating) OVER (PARTITION BY tconst ORDER BY dump_day) AS previous_rating,
             average_rating FROM cur)
SELECT tconst, dump_day, previous_rating, average_rating,
       (round(average_rating * 10) - round(previous_rating * 10)) / 10.0 AS rating_delta
FROM p WHERE abs(round(average_rating * 10) - round(previous_rating * 10)) >= 10
"""

LATE_ROWS_BY_DAY_SQL = """
SELECT dump_day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(landed_at) >= (dump_day - DATE '1970-01-01' + 2) * 86400000000) AS late_rows,
       max(epoch_us(landed_at) - (dump_day - DATE '1970-01-01' + 1) * 86400000000) / 3600000000.0 AS max_delay_hours
FROM (SELECT DISTINCT * FROM ratings_feed)
GROUP BY dump_day
"""

RATINGS_AS_OF_SQL = ingest.with_clean_tables(["title_ratings"], f"""WITH {FEED_SQL},
lv AS (SELECT tconst, average_rating AS f_rating, num_votes AS f_votes
       FROM cur WHERE dump_day <= DATE '{AS_OF_DAY}'
       QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_day DESC, landed_at DESC) = 1)
SELECT coalesce(lv.tconst, r.tconst) AS tconst,
       CASE WHEN lv.tconst IS NOT NULL THEN lv.f_rating ELSE r.average_rating END AS average_rating,
       CASE WHEN lv.tconst IS NOT NULL THEN lv.f_votes ELSE r.num_votes END AS num_votes,
       CASE WHEN lv.tconst IS NOT NULL THEN 'feed' ELSE 'base' END AS source
FROM title_ratings r FULL OUTER JOIN lv ON lv.tconst = r.tconst
""")

RATINGS_UPSERT_SQL = ingest.with_clean_tables(["title_ratings"], f"""WITH {FEED_SQL},
lv AS (SELECT tconst, average_rating AS f_rating, num_votes AS f_votes, dump_day AS as_of_day
       FROM cur QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_day DESC, landed_at DESC) = 1)
SELECT coalesce(lv.tconst, r.tconst) AS tconst,
       CASE WHEN lv.tconst IS NOT NULL THEN lv.f_rating ELSE r.average_rating END AS average_rating,
       CASE WHEN lv.tconst IS NOT NULL THEN lv.f_votes ELSE r.num_votes END AS num_votes,
       lv.as_of_day
FROM title_ratings r FULL OUTER JOIN lv ON lv.tconst = r.tconst
""")

FEED_COVERAGE_GAPS_SQL = f"""WITH {FEED_SQL},
d AS (SELECT tconst, min(dump_day) AS first_day, max(dump_day) AS last_day,
             count(DISTINCT dump_day) AS feed_days FROM cur GROUP BY tconst)
SELECT tconst, first_day, last_day, feed_days,
       CAST(date_diff('day', first_day, last_day) + 1 - feed_days AS BIGINT) AS missing_days
FROM d WHERE date_diff('day', first_day, last_day) + 1 - feed_days > 0
"""

TITLE_RATING_TRAJECTORY_SQL = f"""WITH {FEED_SQL},
firsts AS (SELECT tconst, dump_day AS first_day, average_rating AS first_rating, num_votes AS first_votes
           FROM cur QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_day) = 1),
lasts AS (SELECT tconst, dump_day AS last_day, average_rating AS last_rating, num_votes AS last_votes
          FROM cur QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_day DESC) = 1),
counts AS (SELECT tconst, count(*) AS versions FROM cur GROUP BY tconst),
fixes AS (SELECT tconst, count(*) FILTER (WHERE landed_at < max_landed) AS corrections
          FROM (SELECT tconst, landed_at, max(landed_at) OVER (PARTITION BY tconst, dump_day) AS max_landed FROM feed)
          GROUP BY tconst)
SELECT f.tconst, f.first_day, l.last_day, f.first_rating, l.last_rating, f.first_votes, l.last_votes,
       c.versions, x.corrections
FROM firsts f JOIN lasts l USING (tconst) JOIN counts c USING (tconst) JOIN fixes x USING (tconst)
"""
