"""Daily charts of the best-rated titles, rebuilt from the ratings feed.

A title's rating holds from the day of its feed row until the day before its
next one. Writing it out once a day would multiply the titles by the days, so
each stretch of days is cut into a few aligned blocks of 1, 2, 4, ... days. A
title outside the first k of a block is outside the first k of every day in it,
so only k titles of each type and block are written out by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.relational import top_per_group
from reelhouse.plans import ingest
from reelhouse.plans.feed import FEED_SQL, current_versions, typed_feed
from reelhouse.sources import dumps, specs


def aligned_blocks(start: str, end: str, days: int) -> Column:
    """The days from ``start`` up to, not including, ``end`` (numbers from 0 to
    ``days``) as an array of (level, place): block ``place`` of 2^level days.
    At most two blocks of each level are needed."""
    blocks = []
    for level in range(max(days, 1).bit_length()):
        first = F.shiftright(F.col(start) + ((1 << level) - 1), level)
        after = F.shiftright(F.col(end), level)
        for edge, place in ((first, first), (after, after - 1)):
            blocks.append(F.when((first < after) & (edge % 2 == 1), F.struct(F.lit(level).alias("level"), place.alias("place"))))
    return F.array_compact(F.array(*blocks))


def chart_history(titles: DataFrame, ratings: DataFrame, feed: DataFrame, min_votes: int = 1000, k: int = 10) -> DataFrame:
    """For each day of the feed, the ``k`` best-rated titles of each type among
    those with at least ``min_votes`` votes, as ratings and votes stood that day.

    Rating, then votes, then id order a chart. Titles take part with their
    published rating until their first feed row. previous_position is the
    title's place on the chart of the feed day before; days_on_chart counts the
    charts so far that hold it. A feed without rows gives no chart."""
    first, last = feed.agg(F.min(F.unix_date("dump_day")), F.max(F.unix_date("dump_day"))).first()
    days = 0 if first is None else last - first + 1
    values = ["tconst", "average_rating", "num_votes"]
    published = ratings.select(*values, F.lit(-1).alias("day"))
    updates = current_versions(feed).select(*values, (F.unix_date("dump_day") - F.lit(first)).cast("int").alias("day"))
    until = F.lead("day", 1, days).over(Window.partitionBy("tconst").orderBy("day"))
    held = (published.unionByName(updates).withColumn("until", until).withColumn("since", F.greatest("day", F.lit(0)))
            .where((F.col("since") < F.col("until")) & F.col("average_rating").isNotNull() & (F.col("num_votes") >= min_votes)))
    typed = held.join(titles.where(F.col("title_type").isNotNull()).select("tconst", "title_type"), "tconst")
    blocks = typed.select("title_type", *values, F.explode(aligned_blocks("since", "until", days)).alias("block"))

    order = [F.desc("average_rating"), F.desc("num_votes"), F.asc("tconst")]
    best = top_per_group(blocks, ["title_type", "block"], order, k, ties=False)
    start, length = (F.call_function("shiftleft", x, F.col("block.level")) for x in (F.col("block.place"), F.lit(1)))
    by_day = best.select("title_type", *values, F.explode(F.sequence(start, start + length - 1)).alias("day"))
    # one row per calendar day
    calendar = feed.select((F.unix_date("dump_day") - F.lit(first)).cast("int").alias("day"), "dump_day").distinct()
    calendar = calendar.withColumn("day_before", F.lag("dump_day").over(Window.orderBy("day")))
    chart = top_per_group(by_day.join(calendar, "day"), ["title_type", "dump_day"], order, k, ties=False)
    own = Window.partitionBy("title_type", "tconst").orderBy("dump_day")
    return chart.select(
        "dump_day", "title_type", F.col("_rank").cast("int").alias("position"), *values,
        F.when(F.lag("dump_day").over(own) == F.col("day_before"), F.lag("_rank").over(own)).cast("int").alias("previous_position"),
        F.row_number().over(own).alias("days_on_chart"))


def chart_history_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every chart of a snapshot's feed."""
    tables = ingest.published_tables(spark, raw_dir, ["title_basics", "title_ratings"])
    return chart_history(tables["title_basics"], tables["title_ratings"],
                         typed_feed(dumps.read_raw(spark, raw_dir, specs.FEED_RAW_NAME)))


# Reference SQL (DuckDB): every title on every day, ranked in full.
CHART_HISTORY_SQL = ingest.with_clean_tables(["title_basics", "title_ratings"], f"""WITH {FEED_SQL},
days AS (SELECT dump_day AS day, lag(dump_day) OVER (ORDER BY dump_day) AS day_before FROM (SELECT DISTINCT dump_day FROM ratings_feed)),
updates AS (SELECT day, tconst, arg_max(struct_pack(r := average_rating, v := num_votes), dump_day) AS u
            FROM days JOIN cur ON dump_day <= day GROUP BY ALL),
stood AS (SELECT day, tconst, u.r AS average_rating, u.v AS num_votes FROM updates
          UNION ALL
          SELECT day, tconst, average_rating, num_votes FROM days CROSS JOIN title_ratings
          WHERE NOT EXISTS (FROM updates WHERE updates.day = days.day AND updates.tconst = title_ratings.tconst)),
chart AS (SELECT day, title_type, tconst, average_rating, num_votes,
                 row_number() OVER (PARTITION BY day, title_type ORDER BY average_rating DESC, num_votes DESC, tconst) AS position
          FROM stood JOIN title_basics USING (tconst)
          WHERE title_type IS NOT NULL AND average_rating IS NOT NULL AND num_votes >= 1000
          QUALIFY position <= 10)
SELECT c.day AS dump_day, c.title_type, CAST(c.position AS INTEGER) AS position, c.tconst, c.average_rating, c.num_votes,
       CAST(p.position AS INTEGER) AS previous_position,
       (SELECT CAST(count(*) AS INTEGER) FROM chart e WHERE e.tconst = c.tconst AND e.day <= c.day) AS days_on_chart
FROM chart c JOIN days USING (day) LEFT JOIN chart p ON p.day = days.day_before AND p.tconst = c.tconst
""")
