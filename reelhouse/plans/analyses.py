"""The three catalogue analyses, over published Parquet or straight from raw dumps.

* performer ratings: mean rating and total votes over each performer's
  known-for titles;
* top episodes: each series' most-voted rated episodes, rating breaking ties;
* crew counts: per title, listed directors and writers and credits per
  category.

Each analysis is a function of clean DataFrames, so the same plan runs on
tables read back from Parquet and on tables cleaned on the fly from the
dumps; ``format_parity`` checks that both give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import cleaning
from reelhouse.operators.relational import (distinct_values, multiset_difference, pivot_count,
                                            round_floats, top_per_group)
from reelhouse.plans import ingest
from reelhouse.sources import dumps, specs
from reelhouse.sources.parquet import shuffle_width, stored

PERFORMER_PROFESSIONS = ("actor", "actress")


def performer_ratings(names: DataFrame, ratings: DataFrame) -> DataFrame:
    """Unweighted mean rating and total votes over the known-for titles of each
    person listing actor or actress among their professions. A title listed
    twice counts twice; a performer with no rated title is absent."""
    performers = names.where(
        F.col("known_for_titles").isNotNull()
        & F.arrays_overlap("primary_profession", F.array(*[F.lit(p) for p in PERFORMER_PROFESSIONS])))
    known_for = performers.select("nconst", "primary_name", "primary_profession",
                                  F.explode("known_for_titles").alias("tconst"))
    # One title can be known-for by a large share of all people. Adaptive execution deals its rows to
    # several tasks if ``ratings`` is read from files and not from buckets or an aggregation.
    rated = known_for.join(ratings.select("tconst", "average_rating", "num_votes"), "tconst")
    return (rated.groupBy("nconst", "primary_name", "primary_profession")
            .agg(F.avg("average_rating").alias("avg_rating_best_known_for"),
                 F.sum("num_votes").cast("bigint").alias("num_votes")))


def top_episodes(episodes: DataFrame, ratings: DataFrame, titles: DataFrame,
                 order: tuple[str, ...] = ("num_votes", "average_rating")) -> DataFrame:
    """Per series (all NULL parents form one group), the rated episodes no other
    episode beats on votes then rating, both descending with NULLs last; ties
    all stay. Series and episode original titles are looked up afterwards:
    lookups never change the sort keys, so ranking first joins the titles to
    one row per series instead of to every rated episode."""
    rated = episodes.join(ratings.select("tconst", "average_rating", "num_votes"), "tconst")
    best = top_per_group(rated, ["parent_tconst"], [F.col(c).desc_nulls_last() for c in order]).drop("_rank")
    series = titles.select(F.col("tconst").alias("parent_tconst"), F.col("original_title").alias("series_title"))
    own = titles.select("tconst", F.col("original_title").alias("episode_title"))
    return (best.join(series, "parent_tconst", "left").join(own, "tconst", "left")
            .select("tconst", "parent_tconst", "season_number", "episode_number",
                    "average_rating", "num_votes", "series_title", "episode_title"))


def crew_counts(crew: DataFrame, principals: DataFrame, categories: list | None = None,
                null_size: int | None = None) -> DataFrame:
    """Per crew row: number of listed directors and writers (NULL for a NULL
    list unless ``null_size`` is given), then one column per credit category
    in ascending order counting credit rows, NULL when there are none."""
    counts = pivot_count(principals, "tconst", "category", categories)
    lists = crew.select("tconst",
                        cleaning.array_length("directors", null_size).alias("directors"),
                        cleaning.array_length("writers", null_size).alias("writers"))
    return lists.join(counts, "tconst", "left")


# ---------------------------------------------------------------------------
# Jobs: published Parquet


def performer_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    names = ingest.published_tables(spark, raw_dir, ["name_basics"])["name_basics"]
    return performer_ratings(names, ingest.published_files(spark, raw_dir, "title_ratings"))


def top_episodes_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = ingest.published_tables(spark, raw_dir, ["title_episode", "title_ratings", "title_basics"])
    return top_episodes(t["title_episode"], t["title_ratings"], t["title_basics"])


def crew_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = ingest.published_tables(spark, raw_dir, ["title_crew", "title_principals"])
    return crew_counts(t["title_crew"], t["title_principals"])


def preview_rows(result: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest key, all columns, full values. A
    top-n sort keeps n rows per task and merges them; nothing else moves."""
    return result.orderBy(F.col(key).asc_nulls_last()).limit(n)


def preview_rows_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return preview_rows(performer_ratings_job(spark, raw_dir), "nconst", 10)


# ---------------------------------------------------------------------------
# Jobs: straight from the raw dumps, nothing published


def performer_ratings_tsv(spark: SparkSession, raw_dir: str, fmt: str = "auto") -> DataFrame:
    t = ingest.raw_clean_tables(spark, raw_dir, ["name_basics", "title_ratings"], fmt, columns={
        "name_basics": ["primary_name", "primary_profession", "known_for_titles"]})
    return performer_ratings(t["name_basics"], stored(t["title_ratings"], "ratings"))


def top_episodes_tsv(spark: SparkSession, raw_dir: str, fmt: str = "auto") -> DataFrame:
    t = ingest.raw_clean_tables(spark, raw_dir, ["title_episode", "title_ratings", "title_basics"], fmt,
                                columns={"title_basics": ["original_title"]})
    return top_episodes(t["title_episode"], t["title_ratings"], t["title_basics"])


def crew_counts_tsv(spark: SparkSession, raw_dir: str, characters_only: bool = False,
                    fmt: str = "auto") -> DataFrame:
    """Crew counts from the dumps. With ``characters_only`` only credits that
    name characters count, merged as in the alternative credits load, so
    categories without such credits have no column."""
    # removing copies, counting and joining hold a partition several times in one task
    width = shuffle_width(spark)
    crew = ingest.clean(dumps.read_raw(spark, raw_dir, specs.TITLE_CREW.raw_name, fmt), specs.TITLE_CREW, partitions=width)
    raw_credits = dumps.read_raw(spark, raw_dir, specs.TITLE_PRINCIPALS.raw_name, fmt)
    if characters_only:
        credits = ingest.principals_with_characters(raw_credits)
        categories = None
    else:
        credits = ingest.clean(raw_credits, specs.TITLE_PRINCIPALS, columns=["category"], partitions=width)
        # removing copies never changes which categories occur, so they are
        # read from the raw column without waiting for the deduplication
        categories = distinct_values(
            ingest.clean(raw_credits, specs.TITLE_PRINCIPALS, dedupe=False, columns=["category"]), "category")
    return crew_counts(crew, credits, categories)


def crew_counts_characters_only_tsv(spark: SparkSession, raw_dir: str) -> DataFrame:
    return crew_counts_tsv(spark, raw_dir, characters_only=True)


# ---------------------------------------------------------------------------
# Parity of the two formats


def format_parity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each analysis on published Parquet and on the raw dumps, with the rows
    that only one side has. Doubles are compared after rounding to six
    places; repeats count as often as they occur."""
    pairs = [
        ("performer_ratings", performer_ratings_job(spark, raw_dir), performer_ratings_tsv(spark, raw_dir)),
        ("top_episodes", top_episodes_job(spark, raw_dir), top_episodes_tsv(spark, raw_dir)),
        ("crew_counts", crew_counts_job(spark, raw_dir), crew_counts_tsv(spark, raw_dir)),
    ]
    parts = []
    for task, parquet, tsv in pairs:
        parts.append(multiset_difference(round_floats(parquet), round_floats(tsv.select(*parquet.columns)))
                     .select(F.lit(task).alias("task"),
                             F.col("left_rows").alias("parquet_rows"), F.col("right_rows").alias("tsv_rows"),
                             F.col("only_left").alias("only_parquet"), F.col("only_right").alias("only_tsv")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw views

PERFORMER_RATINGS_SQL = ingest.with_clean_tables(["name_basics", "title_ratings"], """
SELECT n.nconst, n.primary_name, n.primary_profession,
       avg(r.average_rating) AS avg_rating_best_known_for,
       CAST(sum(r.num_votes) AS BIGINT) AS num_votes
FROM (SELECT nconst, primary_name, primary_profession, unnest(known_for_titles) AS tconst
      FROM name_basics
      WHERE known_for_titles IS NOT NULL
        AND (list_contains(primary_profession, 'actor') OR list_contains(primary_profession, 'actress'))) n
JOIN title_ratings r ON r.tconst = n.tconst
GROUP BY n.nconst, n.primary_name, n.primary_profession
""")

PREVIEW_ROWS_SQL = ingest.with_clean_tables(["name_basics", "title_ratings"], """
SELECT * FROM (
SELECT n.nconst, n.primary_name, n.primary_profession,
       avg(r.average_rating) AS avg_rating_best_known_for,
       CAST(sum(r.num_votes) AS BIGINT) AS num_votes
FROM (SELECT nconst, primary_name, primary_profession, unnest(known_for_titles) AS tconst
      FROM name_basics
      WHERE known_for_titles IS NOT NULL
        AND (list_contains(primary_profession, 'actor') OR list_contains(primary_profession, 'actress'))) n
JOIN title_ratings r ON r.tconst = n.tconst
GROUP BY n.nconst, n.primary_name, n.primary_profession)
ORDER BY nconst LIMIT 10
""")

TOP_EPISODES_SQL = ingest.with_clean_tables(["title_episode", "title_ratings", "title_basics"], """
SELECT b.tconst, b.parent_tconst, b.season_number, b.episode_number, b.average_rating, b.num_votes,
       s.original_title AS series_title, t.original_title AS episode_title
FROM (SELECT e.tconst, e.parent_tconst, e.season_number, e.episode_number, r.average_rating, r.num_votes,
             rank() OVER (PARTITION BY e.parent_tconst
                          ORDER BY r.num_votes DESC NULLS LAST, r.average_rating DESC NULLS LAST) AS rk
      FROM title_episode e JOIN title_ratings r ON r.tconst = e.tconst) b
LEFT JOIN title_basics s ON s.tconst = b.parent_tconst
LEFT JOIN title_basics t ON t.tconst = b.tconst
WHERE b.rk = 1
""")

# The category columns are those the credit tables hold; a NULL category
# gets a column named null only when such credits exist.
CREW_COUNT_CATEGORIES = ("actor", "actress", "archive_footage", "archive_sound", "casting_director",
                         "cinematographer", "composer", "director", "editor", "producer",
                         "production_designer", "self", "writer")


def _crew_counts_sql(credit_source: str, categories, with_null: bool) -> str:
    cols = ",\n       ".join(
        f"nullif(count(*) FILTER (WHERE category = '{c}'), 0) AS \"{c}\"" for c in categories)
    if with_null:
        cols += ",\n       nullif(count(*) FILTER (WHERE category IS NULL), 0) AS \"null\""
    names = ", ".join(f'p."{c}"' for c in list(categories) + (["null"] if with_null else []))
    return f"""
SELECT c.tconst, CAST(len(c.directors) AS INTEGER) AS directors, CAST(len(c.writers) AS INTEGER) AS writers,
       {names}
FROM title_crew c
LEFT JOIN (SELECT tconst,
       {cols}
FROM {credit_source} GROUP BY tconst) p ON p.tconst = c.tconst
"""


CREW_COUNTS_SQL = ingest.with_clean_tables(
    ["title_crew", "title_principals"], _crew_counts_sql("title_principals", CREW_COUNT_CATEGORIES, True))

FORMAT_PARITY_SQL = (
    f"SELECT 'performer_ratings' AS task, count(*) AS parquet_rows, count(*) AS tsv_rows, "
    f"CAST(0 AS BIGINT) AS only_parquet, CAST(0 AS BIGINT) AS only_tsv FROM ({PERFORMER_RATINGS_SQL})\n"
    f"UNION ALL SELECT 'top_episodes', count(*), count(*), 0, 0 FROM ({TOP_EPISODES_SQL})\n"
    f"UNION ALL SELECT 'crew_counts', count(*), count(*), 0, 0 FROM ({CREW_COUNTS_SQL})")
