"""Scores of series, kept current while rating changes of their episodes stream in.

A second table beside the scores remembers the newest feed row of each title, and so
tells what a batch changed: the title's old and new values. Each batch adds these
differences to the totals of the series concerned and writes their new totals into a folder of
its own, so neither a series with very many episodes nor the whole table is
gathered again. A batch repeated after a stop starts from the totals before it
and overwrites its own folder. Sums are decimal, so they do not depend on how
arrivals are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import cleaning
from reelhouse.plans import ingest
from reelhouse.session import fresh_dir
from reelhouse.sources import specs
from reelhouse.sources.parquet import write_parquet
from reelhouse.streaming.feed_stream import feed_stream, snapshot_feed

VERSION = ["day", "landed", "average_rating", "num_votes"]
VERSIONS_DDL = "tconst string, newest struct<day:bigint,landed:bigint,average_rating:double,num_votes:bigint>"
TOTALS = {"rated_episodes": "bigint", "ratings": "bigint", "rating_sum": "decimal(38,6)", "votes": "bigint", "vote_sum": "decimal(38,0)"}


def _newest_rows(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Each title whose row of the latest day and, within it, the latest arrival is
    in ``batch``: that row as ``newest``, and as ``old`` the one before it, NULL
    without one. ``earlier`` holds what earlier batches found."""
    age = lambda row: F.struct(f"{row}.day", f"{row}.landed")
    newest = batch.groupBy("tconst").agg(F.max(F.struct(*VERSION)).alias("newest"))
    known = earlier.groupBy("tconst").agg(F.max("newest").alias("old"))
    return newest.join(known, "tconst", "left").where(F.col("old").isNull() | (age("newest") > age("old")))


def _totals(counted: Column, rating: Column, votes: Column) -> dict[str, Column]:
    """What one episode adds to its series."""
    one = lambda condition: F.when(condition, 1).otherwise(0)
    return {"rated_episodes": one(counted), "ratings": one(rating.isNotNull()), "votes": one(votes.isNotNull()),
            "rating_sum": F.coalesce(rating.cast("decimal(28,6)"), F.lit(0)), "vote_sum": F.coalesce(votes.cast("decimal(20,0)"), F.lit(0))}


def start_totals(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Totals of every series from the published ratings alone."""
    adds = _totals(F.lit(True), F.col("average_rating"), F.col("num_votes"))
    return (episodes.join(ratings, "tconst").groupBy("parent_tconst")
            .agg(*[F.sum(adds[name]).cast(kind).alias(name) for name, kind in TOTALS.items()], F.lit(None).cast("date").alias("last_day")))


def _newest_totals(table: DataFrame) -> DataFrame:
    newest = table.groupBy("parent_tconst").agg(F.max_by(F.struct(*TOTALS, "last_day"), "batch_id").alias("t"))
    return newest.select("parent_tconst", "t.*")


def run_series_scores(spark: SparkSession, source_dir: str, episodes: DataFrame, ratings: DataFrame, table: str, checkpoint: str,
                      pattern: str = "*.parquet", files_per_batch: int | None = None) -> None:
    """Process every feed file not yet seen and update the totals in ``table``;
    the newest row of each title is kept in ``<table>-titles``.

    ``episodes`` and ``ratings`` are the published tables and stay the same as
    long as the table lives. The first batch also writes the series that no feed
    row concerns. Late rows count like others; exact repeats change nothing."""
    episodes = episodes.where(F.col("parent_tconst").isNotNull()).select("tconst", "parent_tconst")
    ratings = ratings.select("tconst", "average_rating", "num_votes")
    rows = feed_stream(spark, source_dir, pattern, files_per_batch).select(
        "tconst", F.unix_date("dump_day").cast("bigint").alias("day"), F.unix_micros("landed_at").alias("landed"),
        cleaning.typed(specs.DECIMAL, F.col("averageRating")).alias("average_rating"),
        cleaning.typed(specs.INT, F.col("numVotes")).cast("bigint").alias("num_votes"))
    rows = rows.where("tconst is not null and day is not null and landed is not null")
    titles = f"{table.rstrip('/')}-titles"

    def update(batch: DataFrame, batch_id: int) -> None:
        published = ratings.select("tconst", F.lit(True).alias("published"), F.col("average_rating").alias("first_rating"),
                                   F.col("num_votes").alias("first_votes"))
        session = batch.sparkSession
        known = session.read.parquet(titles).where(F.col("batch_id") < batch_id) if batch_id else session.createDataFrame([], VERSIONS_DDL)
        write_parquet(_newest_rows(batch, known.select("tconst", "newest")), f"{titles}/batch_id={batch_id}")
        found = session.read.parquet(f"{titles}/batch_id={batch_id}").select(
            "tconst", F.col("old").isNotNull().alias("seen"), F.col("old.average_rating").alias("old_rating"),
            F.col("old.num_votes").alias("old_votes"), "newest.average_rating", "newest.num_votes", "newest.day")
        changed = found.join(episodes, "tconst").join(published, "tconst", "left")
        before = _totals(F.col("seen") | F.col("published").isNotNull(), F.when(F.col("seen"), F.col("old_rating")).otherwise(F.col("first_rating")),
                         F.when(F.col("seen"), F.col("old_votes")).otherwise(F.col("first_votes")))
        after = _totals(F.lit(True), F.col("average_rating"), F.col("num_votes"))
        added = changed.groupBy("parent_tconst").agg(
            *[F.sum(after[name] - before[name]).alias(f"more_{name}") for name in TOTALS],
            F.max(F.date_from_unix_date(F.col("day").cast("int"))).alias("newest_day"))
        if batch_id == 0:
            totals = start_totals(episodes, ratings).join(added, "parent_tconst", "full_outer")
        else:
            earlier = session.read.parquet(table).where(F.col("batch_id") < batch_id)
            totals = added.join(_newest_totals(earlier), "parent_tconst", "left")
        zero = F.lit(0)
        write_parquet(totals.select("parent_tconst", *[(F.coalesce(name, zero) + F.coalesce(f"more_{name}", zero)).cast(kind).alias(name)
                                                       for name, kind in TOTALS.items()],
                                    F.greatest("last_day", "newest_day").alias("last_day")), f"{table}/batch_id={batch_id}")

    (rows.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def series_scores(spark: SparkSession, table: str) -> DataFrame:
    """Rated episodes, mean rating, total votes and newest feed day of each series."""
    mean = F.col("rating_sum").cast("double") / F.nullif(F.col("ratings"), F.lit(0))
    return _newest_totals(spark.read.parquet(table)).select(
        "parent_tconst", "rated_episodes", mean.alias("avg_rating"),
        F.when(F.col("votes") > 0, F.col("vote_sum").cast("bigint")).alias("total_votes"), "last_day")


def series_scores_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream a snapshot's feed into a fresh table of series scores."""
    published = ingest.published_tables(spark, raw_dir, ["title_episode", "title_ratings"])
    work = fresh_dir(spark, "series_scores")
    run_series_scores(spark, snapshot_feed(raw_dir), published["title_episode"], published["title_ratings"], f"{work}/table", f"{work}/checkpoint",
                      pattern="*")
    return series_scores(spark, f"{work}/table")


# Reference SQL (DuckDB): all scores at once from the whole feed.
SERIES_SCORES_SQL = ingest.with_clean_tables(["title_episode", "title_ratings"], """
WITH newest AS (SELECT tconst, dump_day,
                       CASE WHEN regexp_full_match(averageRating, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(averageRating AS DOUBLE) END AS r,
                       CASE WHEN regexp_full_match(numVotes, '-?[0-9]+') THEN TRY_CAST(numVotes AS INTEGER) END AS v
                FROM (SELECT DISTINCT * FROM ratings_feed)
                QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY dump_day DESC, landed_at DESC) = 1),
stood AS (SELECT tconst, dump_day, r, v FROM newest
          UNION ALL
          SELECT tconst, NULL, average_rating, num_votes FROM title_ratings ANTI JOIN newest USING (tconst))
SELECT parent_tconst, count(*) AS rated_episodes, avg(r) AS avg_rating, CAST(sum(v) AS BIGINT) AS total_votes, max(dump_day) AS last_day
FROM title_episode JOIN stood USING (tconst)
WHERE parent_tconst IS NOT NULL
GROUP BY parent_tconst
""")
