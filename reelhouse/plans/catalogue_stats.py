"""Summaries of the published catalogue: series, seasons, genres, types,
people, crews, credits and alternative titles.

Every summary is a function of clean DataFrames. Aggregations are plain
``groupBy`` with map-side partial aggregation, so a hot key (one series with
a large share of all episodes, one person with a large share of all credits)
is combined inside each task before anything is shuffled. Joins are left to
the planner, and adaptive execution splits a skewed join partition at run
time. Nothing is broadcast by hand, because every table here grows with the
catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.relational import top_per_group
from reelhouse.plans import ingest
from reelhouse.session import fresh_dir, shared_dir
from reelhouse.sources.parquet import write_parquet

#: People of one title that are paired in one go.
CAST_BLOCK = 500
ON_SCREEN = ("actor", "actress", "self")


def _tables(spark, raw_dir, *names):
    return ingest.published_tables(spark, raw_dir, list(names))


def distinct_items(c) -> F.Column:
    """Distinct non-empty items of a list column."""
    return F.array_distinct(F.array_remove(F.col(c) if isinstance(c, str) else c, ""))


def decade_of(year) -> F.Column:
    return (F.floor(F.col(year) / 10) * 10).cast("int")


# ---------------------------------------------------------------------------
# Series and seasons


def series_episode_summary(episodes: DataFrame, ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Per series (every parent id in episodes, orphans included): episode
    rows, distinct seasons, rated episodes, mean rating and total votes."""
    rated = episodes.join(ratings.select("tconst", "average_rating", "num_votes",
                                         F.lit(1).alias("_rated")), "tconst", "left")
    per_series = rated.groupBy("parent_tconst").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.countDistinct("season_number").alias("seasons"),
        F.count("_rated").alias("rated_episodes"),
        F.avg("average_rating").alias("avg_rating"),
        F.sum("num_votes").cast("bigint").alias("total_votes"))
    names = titles.select(F.col("tconst").alias("parent_tconst"), F.col("original_title").alias("series_title"))
    return (per_series.join(names, "parent_tconst", "left")
            .select("parent_tconst", "series_title", "episodes", "seasons", "rated_episodes",
                    "avg_rating", "total_votes"))


def season_ratings(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per series season (a NULL season is its own group): episodes, rated
    episodes, mean rating and total votes."""
    rated = episodes.join(ratings.select("tconst", "average_rating", "num_votes",
                                         F.lit(1).alias("_rated")), "tconst", "left")
    return rated.groupBy("parent_tconst", "season_number").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count("_rated").alias("rated_episodes"),
        F.avg("average_rating").alias("avg_rating"),
        F.sum("num_votes").cast("bigint").alias("total_votes"))


def top_episodes_per_season(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per series season, the rated episodes no other beats on votes then
    rating, both descending with NULLs last; ties all stay."""
    rated = episodes.join(ratings.select("tconst", "average_rating", "num_votes"), "tconst")
    best = top_per_group(rated, ["parent_tconst", "season_number"],
                         [F.col("num_votes").desc_nulls_last(), F.col("average_rating").desc_nulls_last()])
    return best.select("tconst", "parent_tconst", "season_number", "episode_number",
                       "average_rating", "num_votes")


def episode_numbering_gaps(episodes: DataFrame) -> DataFrame:
    """Per series season with numbered episodes: how many numbers from 1 to
    the largest are unused, and how many episodes repeat a number."""
    numbered = episodes.where(F.col("season_number").isNotNull() & F.col("episode_number").isNotNull())
    per_number = numbered.groupBy("parent_tconst", "season_number", "episode_number").agg(
        F.count(F.lit(1)).alias("n"))
    per_season = per_number.groupBy("parent_tconst", "season_number").agg(
        F.sum("n").cast("bigint").alias("episodes"),
        F.max("episode_number").alias("max_episode"),
        F.count(F.lit(1)).alias("numbers"),
        F.count_if(F.col("episode_number") >= 1).alias("numbers_in_range"))
    return per_season.select(
        "parent_tconst", "season_number", "episodes", "max_episode",
        F.when(F.col("max_episode") >= 1, F.col("max_episode") - F.col("numbers_in_range"))
         .otherwise(0).cast("bigint").alias("missing"),
        (F.col("episodes") - F.col("numbers")).cast("bigint").alias("repeated"))


def episode_year_outside_series(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Episodes whose start year falls before their series' start or after
    its end; both titles must exist with a start year."""
    own = titles.where(F.col("start_year").isNotNull()).select("tconst", F.col("start_year").alias("episode_year"))
    series = titles.where(F.col("start_year").isNotNull()).select(
        F.col("tconst").alias("parent_tconst"), F.col("start_year").alias("series_start"),
        F.col("end_year").alias("series_end"))
    joined = episodes.select("tconst", "parent_tconst").join(own, "tconst").join(series, "parent_tconst")
    outside = (F.col("episode_year") < F.col("series_start")) | (
        F.col("series_end").isNotNull() & (F.col("episode_year") > F.col("series_end")))
    return joined.where(outside).select("tconst", "parent_tconst", "episode_year", "series_start", "series_end")


def series_regulars(episodes: DataFrame, credits: DataFrame, min_episodes: int = 4,
                    min_share: float = 0.5) -> DataFrame:
    """People credited on at least half of the credited episodes of a series
    with at least four such episodes."""
    episode_credits = (credits.select("tconst", "nconst")
                       .join(episodes.select("tconst", "parent_tconst"), "tconst"))
    person = (episode_credits.groupBy("parent_tconst", "nconst")
              .agg(F.countDistinct("tconst").alias("episodes")))
    series = (episode_credits.groupBy("parent_tconst")
              .agg(F.countDistinct("tconst").alias("series_episodes"))
              .where(F.col("series_episodes") >= min_episodes))
    return (person.join(series, "parent_tconst")
            .where(F.col("episodes") >= F.col("series_episodes") * min_share)
            .select("parent_tconst", "nconst", "episodes", "series_episodes",
                    (F.col("episodes") / F.col("series_episodes")).alias("share")))


def episode_rating_trend(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per series, the least-squares slope of episode rating over the order of
    its rated episodes, in rating points per step: negative when later episodes
    rate lower, NULL when all episodes share one number. Episodes with the same
    season and episode number share a step."""
    rated = (episodes.join(ratings.select("tconst", "average_rating"), "tconst")
             .dropna(subset=["parent_tconst", "season_number", "episode_number", "average_rating"]))
    order = Window.partitionBy("parent_tconst").orderBy("season_number", "episode_number")
    numbered = rated.withColumn("step", F.dense_rank().over(order))
    slope = F.regr_slope("average_rating", "step")
    return numbered.groupBy("parent_tconst").agg(
        F.count(F.lit(1)).alias("rated_episodes"), F.when(F.abs(slope) < 1e-9, F.lit(0.0)).otherwise(slope).alias("slope"))


def episode_rating_trend_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = ingest.published_tables(spark, raw_dir, ["title_episode", "title_ratings"])
    return episode_rating_trend(t["title_episode"], t["title_ratings"])


# ---------------------------------------------------------------------------
# Titles, genres and ratings


def genre_year_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genre and start year: titles, rated titles, plain and vote-weighted
    mean rating, and total votes."""
    per_genre = titles.where(F.col("genres").isNotNull()).select(
        "tconst", "start_year", F.explode(distinct_items("genres")).alias("genre"))
    rated = per_genre.join(ratings.select("tconst", "average_rating", "num_votes"), "tconst", "left")
    weight_ok = F.col("average_rating").isNotNull() & (F.col("num_votes") > 0)
    return rated.groupBy("genre", "start_year").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("average_rating").alias("rated_titles"),
        F.avg("average_rating").alias("avg_rating"),
        (F.sum(F.when(weight_ok, F.col("average_rating") * F.col("num_votes")))
         / F.sum(F.when(weight_ok, F.col("num_votes")))).alias("weighted_rating"),
        F.sum("num_votes").cast("bigint").alias("total_votes"))


def title_type_summary(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per title type: titles, adult titles, mean runtime, start year range,
    rated titles and their mean rating."""
    rated = titles.join(ratings.select("tconst", "average_rating"), "tconst", "left")
    return rated.groupBy("title_type").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("is_adult")).alias("adult_titles"),
        F.avg("runtime_minutes").alias("avg_runtime"),
        F.min("start_year").alias("min_start_year"),
        F.max("start_year").alias("max_start_year"),
        F.count("average_rating").alias("rated_titles"),
        F.avg("average_rating").alias("avg_rating"))


def rating_histogram(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rated titles per title type and whole-point rating bucket."""
    rated = (titles.select("tconst", "title_type")
             .join(ratings.where(F.col("average_rating").isNotNull()), "tconst"))
    return rated.groupBy("title_type", F.floor("average_rating").cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum("num_votes").cast("bigint").alias("votes"))


def top_rated_titles(titles: DataFrame, ratings: DataFrame, min_votes: int = 1000, k: int = 10) -> DataFrame:
    """The k best-rated titles of each type among titles with at least
    ``min_votes`` votes; rating, then votes, then id break ties."""
    candidates = (titles.where(F.col("title_type").isNotNull())
                  .select("tconst", "title_type", "primary_title")
                  .join(ratings.where(F.col("average_rating").isNotNull() & (F.col("num_votes") >= min_votes)),
                        "tconst"))
    ranked = top_per_group(candidates, ["title_type"],
                           [F.col("average_rating").desc(), F.col("num_votes").desc(), F.col("tconst").asc()],
                           k=k, ties=False)
    return ranked.select("title_type", F.col("_rank").cast("int").alias("position"), "tconst",
                         "primary_title", "average_rating", "num_votes")


def genre_pair_counts(titles: DataFrame) -> DataFrame:
    """Titles per unordered pair of different genres listed together. Pairs
    are formed inside each title's own short list, never across titles."""
    g = titles.select(F.array_sort(distinct_items("genres")).alias("g")).where(F.array_size("g") >= 2)
    pairs = g.select(F.explode(F.flatten(F.transform(
        "g", lambda x, i: F.transform(F.slice("g", i + 2, F.array_size("g")),
                                      lambda y: F.struct(x.alias("genre_a"), y.alias("genre_b")))))).alias("p"))
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("titles"))


def title_facts(titles: DataFrame, ratings: DataFrame, episodes: DataFrame, crew: DataFrame,
                credits: DataFrame, akas: DataFrame) -> DataFrame:
    """One wide row per title: rating, episode position, crew lists, credit
    and aka counts. Every join is on the title id, so each input is
    shuffled once on it and the joins chain without reshuffling."""
    credit_counts = credits.groupBy("tconst").agg(F.count(F.lit(1)).alias("credits"))
    aka_counts = akas.groupBy(F.col("title_id").alias("tconst")).agg(F.count(F.lit(1)).alias("akas"))
    out = (titles.select("tconst", "title_type", "primary_title", "start_year", "genres")
           .join(ratings.select("tconst", "average_rating", "num_votes"), "tconst", "left")
           .join(episodes.select("tconst", "parent_tconst", "season_number", "episode_number"), "tconst", "left")
           .join(crew.select("tconst", "directors", "writers"), "tconst", "left")
           .join(credit_counts, "tconst", "left")
           .join(aka_counts, "tconst", "left"))
    return out.select("tconst", "title_type", "primary_title", "start_year", "genres", "average_rating",
                      "num_votes", "parent_tconst", "season_number", "episode_number", "directors", "writers",
                      F.coalesce("credits", F.lit(0)).cast("bigint").alias("credits"),
                      F.coalesce("akas", F.lit(0)).cast("bigint").alias("akas"))


# ---------------------------------------------------------------------------
# People and credits


def person_filmography(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Per credited person: credits, distinct titles, sorted distinct
    categories and the span of start years of their existing titles."""
    with_year = credits.select("nconst", "tconst", "category").join(
        titles.select("tconst", "start_year"), "tconst", "left")
    return with_year.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("credits"),
        F.countDistinct("tconst").alias("titles"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"))


def crew_member_ratings(crew: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per director and per writer in the crew lists: distinct titles, rated
    titles, mean rating and total votes."""
    roles = (crew.select("tconst", F.explode(distinct_items("directors")).alias("nconst"),
                         F.lit("director").alias("role"))
             .unionByName(crew.select("tconst", F.explode(distinct_items("writers")).alias("nconst"),
                                      F.lit("writer").alias("role"))))
    rated = roles.join(ratings.select("tconst", "average_rating", "num_votes"), "tconst", "left")
    return rated.groupBy("nconst", "role").agg(
        F.countDistinct("tconst").alias("titles"),
        F.countDistinct(F.when(F.col("average_rating").isNotNull(), F.col("tconst"))).alias("rated_titles"),
        F.avg("average_rating").alias("avg_rating"),
        F.sum("num_votes").cast("bigint").alias("total_votes"))


def profession_counts(names: DataFrame) -> DataFrame:
    """People per listed profession, compared exactly."""
    per = names.select("nconst", "known_for_titles",
                       F.explode(distinct_items("primary_profession")).alias("profession"))
    return per.groupBy("profession").agg(
        F.count(F.lit(1)).alias("people"),
        F.count("known_for_titles").alias("with_known_for"))


def category_job_counts(credits: DataFrame) -> DataFrame:
    """Credits, distinct people and distinct titles per category and job."""
    return credits.groupBy("category", "job").agg(
        F.count(F.lit(1)).alias("credits"),
        F.countDistinct("nconst").alias("people"),
        F.countDistinct("tconst").alias("titles"))


def top_character_names(credits: DataFrame, k: int = 100) -> DataFrame:
    """The k character names credited most often; each name counts once per
    credit that lists it. Every task keeps only its own best k before the
    final merge, so no group of names is gathered in one place."""
    items = credits.where(F.col("characters").isNotNull()).select(
        "tconst", F.explode(F.array_distinct(F.filter(
            "characters", lambda x: (x != "") & (x != "[]")))).alias("character_name"))
    counted = items.groupBy("character_name").agg(
        F.count(F.lit(1)).alias("credits"), F.countDistinct("tconst").alias("titles"))
    best = counted.orderBy(F.col("credits").desc(), F.col("character_name").asc()).limit(k)
    w = Window.orderBy(F.col("credits").desc(), F.col("character_name").asc())
    return best.select(F.row_number().over(w).alias("position"), "character_name", "credits", "titles")


def performer_age_by_category(credits: DataFrame, names: DataFrame, titles: DataFrame) -> DataFrame:
    """Age at a title's start year per credit category and decade."""
    born = names.where(F.col("birth_year").isNotNull()).select("nconst", "birth_year")
    dated = titles.where(F.col("start_year").isNotNull()).select("tconst", "start_year")
    aged = (credits.select("tconst", "nconst", "category").join(dated, "tconst").join(born, "nconst")
            .select("category", decade_of("start_year").alias("decade"),
                    (F.col("start_year") - F.col("birth_year")).alias("age")))
    return aged.groupBy("category", "decade").agg(
        F.count(F.lit(1)).alias("credits"), F.avg("age").alias("avg_age"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"))


def credits_by_decade(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Credits, distinct people and distinct titles per decade and category."""
    dated = credits.select("tconst", "nconst", "category").join(
        titles.select("tconst", "start_year"), "tconst", "left")
    return dated.groupBy(decade_of("start_year").alias("decade"), "category").agg(
        F.count(F.lit(1)).alias("credits"),
        F.countDistinct("nconst").alias("people"),
        F.countDistinct("tconst").alias("titles"))


def posthumous_credits(credits: DataFrame, names: DataFrame, titles: DataFrame) -> DataFrame:
    """Credits on titles that started after the credited person's death year."""
    dead = names.where(F.col("death_year").isNotNull()).select("nconst", "death_year")
    dated = titles.where(F.col("start_year").isNotNull()).select("tconst", "start_year")
    with_death = credits.select("tconst", "ordering", "nconst", "category").join(dead, "nconst")
    return (with_death.join(dated, "tconst")
            .where(F.col("start_year") > F.col("death_year"))
            .select("tconst", "ordering", "nconst", "category", "death_year", "start_year"))


def known_for_without_credit(names: DataFrame, credits: DataFrame) -> DataFrame:
    """Known-for titles on which the person holds no credit, and whether the
    title has any credits at all."""
    known = names.select("nconst", F.explode(distinct_items("known_for_titles")).alias("tconst"))
    pairs = credits.select("tconst", "nconst").distinct()
    missing = known.join(pairs, ["tconst", "nconst"], "left_anti")
    credited_titles = credits.select("tconst").distinct().withColumn("title_has_credits", F.lit(True))
    return (missing.join(credited_titles, "tconst", "left")
            .select("nconst", "tconst", F.coalesce("title_has_credits", F.lit(False)).alias("title_has_credits")))


def co_star_pairs(credits: DataFrame, min_shared: int = 2) -> DataFrame:
    """Unordered pairs of on-screen people sharing at least ``min_shared``
    titles.

    The distinct (title, person) rows are checkpointed once and read by both
    steps. People on fewer than ``min_shared`` titles can never reach the
    threshold and are dropped before the self-join on the title, which then
    forms pairs only among the remaining on-screen people of each title;
    titles with very large casts have that work split over several tasks."""
    on_screen = (credits.where(F.col("category").isin(*ON_SCREEN))
                 .select("tconst", "nconst").where(F.col("tconst").isNotNull() & F.col("nconst").isNotNull())
                 .distinct())
    shared_dir(credits.sparkSession)
    on_screen = on_screen.checkpoint(eager=True)
    active = (on_screen.groupBy("nconst").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= min_shared).select("nconst"))
    kept = on_screen.join(active, "nconst", "left_semi")
    # every cast is cut into blocks of people, and each pair of blocks is joined
    # on its own, so the pairs of a very large cast are formed by many tasks
    cast = Window.partitionBy("tconst")
    place = F.floor((F.row_number().over(cast.orderBy("nconst")) - 1) / CAST_BLOCK)
    blocks = kept.withColumn("block", place).withColumn("last", F.max("block").over(cast))
    a = blocks.select("tconst", "nconst", F.col("block").alias("i"), F.explode(F.sequence("block", "last")).alias("j")).alias("a")
    b = blocks.select("tconst", "nconst", F.explode(F.sequence(F.lit(0).cast("bigint"), "block")).alias("i"),
                      F.col("block").alias("j")).alias("b")
    pairs = a.join(b, (F.col("a.tconst") == F.col("b.tconst")) & (F.col("a.i") == F.col("b.i")) & (F.col("a.j") == F.col("b.j"))
                   & (F.col("a.nconst") < F.col("b.nconst")))
    return (pairs.groupBy(F.col("a.nconst").alias("person_a"), F.col("b.nconst").alias("person_b"))
            .agg(F.count(F.lit(1)).alias("shared_titles"))
            .where(F.col("shared_titles") >= min_shared))


# ---------------------------------------------------------------------------
# Alternative titles


def aka_coverage_by_region(akas: DataFrame) -> DataFrame:
    """Per region (NULL is its own group): aka rows, distinct titles,
    distinct languages and original-title rows."""
    return akas.groupBy("region").agg(
        F.count(F.lit(1)).alias("akas"),
        F.countDistinct("title_id").alias("titles"),
        F.countDistinct("language").alias("languages"),
        F.count_if(F.col("is_original_title")).alias("original_rows"))


def original_title_mismatch(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """Titles whose aka rows do not flag exactly one original title equal,
    byte for byte, to the title's original_title."""
    flags = akas.groupBy(F.col("title_id").alias("tconst")).agg(
        F.count_if(F.col("is_original_title")).alias("flagged"),
        F.max(F.when(F.col("is_original_title"), F.col("title"))).alias("_flagged_title"))
    joined = titles.select("tconst", "original_title").join(flags, "tconst")
    single = F.col("flagged") == 1
    same = F.coalesce(F.col("_flagged_title") == F.col("original_title"), F.lit(False))
    return (joined.where(~single | ~same)
            .select("tconst", "original_title", "flagged",
                    F.when(single, F.col("_flagged_title")).alias("flagged_title")))


# ---------------------------------------------------------------------------
# Jobs over a snapshot folder


def series_episode_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_episode", "title_ratings", "title_basics")
    return series_episode_summary(t["title_episode"], t["title_ratings"], t["title_basics"])


def season_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_episode", "title_ratings")
    return season_ratings(t["title_episode"], t["title_ratings"])


def top_episodes_per_season_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_episode", "title_ratings")
    return top_episodes_per_season(t["title_episode"], t["title_ratings"])


def episode_numbering_gaps_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return episode_numbering_gaps(_tables(spark, raw_dir, "title_episode")["title_episode"])


def episode_year_outside_series_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_episode", "title_basics")
    return episode_year_outside_series(t["title_episode"], t["title_basics"])


def series_regulars_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_episode", "title_principals")
    return series_regulars(t["title_episode"], t["title_principals"])


def genre_year_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_basics", "title_ratings")
    return genre_year_ratings(t["title_basics"], t["title_ratings"])


def title_type_summary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_basics", "title_ratings")
    return title_type_summary(t["title_basics"], t["title_ratings"])


def rating_histogram_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_basics", "title_ratings")
    return rating_histogram(t["title_basics"], t["title_ratings"])


def top_rated_titles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_basics", "title_ratings")
    return top_rated_titles(t["title_basics"], t["title_ratings"])


def genre_pair_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return genre_pair_counts(_tables(spark, raw_dir, "title_basics")["title_basics"])


def title_facts_job(spark: SparkSession, raw_dir: str, dest: str | None = None) -> DataFrame:
    """Publish the wide title table as Parquet and return it."""
    t = _tables(spark, raw_dir, "title_basics", "title_ratings", "title_episode", "title_crew",
                "title_principals", "title_akas")
    facts = title_facts(t["title_basics"], t["title_ratings"], t["title_episode"], t["title_crew"],
                        t["title_principals"], t["title_akas"])
    dest = dest or f"{fresh_dir(spark, 'title_facts')}/title_facts"
    write_parquet(facts, dest)
    return spark.read.parquet(dest)


def person_filmography_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_principals", "title_basics")
    return person_filmography(t["title_principals"], t["title_basics"])


def crew_member_ratings_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_crew", "title_ratings")
    return crew_member_ratings(t["title_crew"], t["title_ratings"])


def profession_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profession_counts(_tables(spark, raw_dir, "name_basics")["name_basics"])


def category_job_counts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return category_job_counts(_tables(spark, raw_dir, "title_principals")["title_principals"])


def top_character_names_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return top_character_names(_tables(spark, raw_dir, "title_principals")["title_principals"])


def performer_age_by_category_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_principals", "name_basics", "title_basics")
    return performer_age_by_category(t["title_principals"], t["name_basics"], t["title_basics"])


def credits_by_decade_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_principals", "title_basics")
    return credits_by_decade(t["title_principals"], t["title_basics"])


def posthumous_credits_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_principals", "name_basics", "title_basics")
    return posthumous_credits(t["title_principals"], t["name_basics"], t["title_basics"])


def known_for_without_credit_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "name_basics", "title_principals")
    return known_for_without_credit(t["name_basics"], t["title_principals"])


def co_star_pairs_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return co_star_pairs(_tables(spark, raw_dir, "title_principals")["title_principals"])


def aka_coverage_by_region_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return aka_coverage_by_region(_tables(spark, raw_dir, "title_akas")["title_akas"])


def original_title_mismatch_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = _tables(spark, raw_dir, "title_basics", "title_akas")
    return original_title_mismatch(t["title_basics"], t["title_akas"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw views

_w = ingest.with_clean_tables

SERIES_EPISODE_SUMMARY_SQL = _w(["title_episode", "title_ratings", "title_basics"], """
SELECT s.parent_tconst, b.original_title AS series_title, s.episodes, s.seasons, s.rated_episodes,
       s.avg_rating, s.total_votes
FROM (SELECT e.parent_tconst, count(*) AS episodes, count(DISTINCT e.season_number) AS seasons,
             count(r.tconst) AS rated_episodes, avg(r.average_rating) AS avg_rating,
             CAST(sum(r.num_votes) AS BIGINT) AS total_votes
      FROM title_episode e LEFT JOIN title_ratings r ON r.tconst = e.tconst
      GROUP BY e.parent_tconst) s
LEFT JOIN title_basics b ON b.tconst = s.parent_tconst
""")

SEASON_RATINGS_SQL = _w(["title_episode", "title_ratings"], """
SELECT e.parent_tconst, e.season_number, count(*) AS episodes, count(r.tconst) AS rated_episodes,
       avg(r.average_rating) AS avg_rating, CAST(sum(r.num_votes) AS BIGINT) AS total_votes
FROM title_episode e LEFT JOIN title_ratings r ON r.tconst = e.tconst
GROUP BY e.parent_tconst, e.season_number
""")

TOP_EPISODES_PER_SEASON_SQL = _w(["title_episode", "title_ratings"], """
SELECT tconst, parent_tconst, season_number, episode_number, average_rating, num_votes
FROM (SELECT e.tconst, e.parent_tconst, e.season_number, e.episode_number, r.average_rating, r.num_votes,
             rank() OVER (PARTITION BY e.parent_tconst, e.season_number
                          ORDER BY r.num_votes DESC NULLS LAST, r.average_rating DESC NULLS LAST) AS rk
      FROM title_episode e JOIN title_ratings r ON r.tconst = e.tconst)
WHERE rk = 1
""")

EPISODE_NUMBERING_GAPS_SQL = _w(["title_episode"], """
SELECT parent_tconst, season_number, count(*) AS episodes, max(episode_number) AS max_episode,
       CAST(CASE WHEN max(episode_number) >= 1
            THEN max(episode_number) - count(DISTINCT CASE WHEN episode_number >= 1 THEN episode_number END)
            ELSE 0 END AS BIGINT) AS missing,
       CAST(count(*) - count(DISTINCT episode_number) AS BIGINT) AS repeated
FROM title_episode
WHERE season_number IS NOT NULL AND episode_number IS NOT NULL
GROUP BY parent_tconst, season_number
""")

EPISODE_YEAR_OUTSIDE_SERIES_SQL = _w(["title_episode", "title_basics"], """
SELECT e.tconst, e.parent_tconst, o.start_year AS episode_year, s.start_year AS series_start,
       s.end_year AS series_end
FROM title_episode e
JOIN title_basics o ON o.tconst = e.tconst
JOIN title_basics s ON s.tconst = e.parent_tconst
WHERE o.start_year IS NOT NULL AND s.start_year IS NOT NULL
  AND (o.start_year < s.start_year OR (s.end_year IS NOT NULL AND o.start_year > s.end_year))
""")

SERIES_REGULARS_SQL = _w(["title_episode", "title_principals"], """
WITH ec AS (SELECT p.tconst, p.nconst, e.parent_tconst
            FROM title_principals p JOIN title_episode e ON e.tconst = p.tconst),
person AS (SELECT parent_tconst, nconst, count(DISTINCT tconst) AS episodes FROM ec GROUP BY ALL),
series AS (SELECT parent_tconst, count(DISTINCT tconst) AS series_episodes FROM ec GROUP BY ALL)
SELECT p.parent_tconst, p.nconst, p.episodes, s.series_episodes,
       p.episodes / s.series_episodes AS share
FROM person p JOIN series s ON s.parent_tconst = p.parent_tconst
WHERE s.series_episodes >= 4 AND p.episodes >= s.series_episodes * 0.5
""")

GENRE_YEAR_RATINGS_SQL = _w(["title_basics", "title_ratings"], """
SELECT g.genre, g.start_year, count(*) AS titles, count(r.average_rating) AS rated_titles,
       avg(r.average_rating) AS avg_rating,
       sum(CASE WHEN r.average_rating IS NOT NULL AND r.num_votes > 0 THEN r.average_rating * r.num_votes END)
         / sum(CASE WHEN r.average_rating IS NOT NULL AND r.num_votes > 0 THEN r.num_votes END) AS weighted_rating,
       CAST(sum(r.num_votes) AS BIGINT) AS total_votes
FROM (SELECT DISTINCT tconst, start_year, genre
      FROM (SELECT tconst, start_year, unnest(genres) AS genre FROM title_basics WHERE genres IS NOT NULL)
      WHERE genre <> '') g
LEFT JOIN title_ratings r ON r.tconst = g.tconst
GROUP BY g.genre, g.start_year
""")

TITLE_TYPE_SUMMARY_SQL = _w(["title_basics", "title_ratings"], """
SELECT b.title_type, count(*) AS titles, count(*) FILTER (WHERE b.is_adult) AS adult_titles,
       avg(b.runtime_minutes) AS avg_runtime, min(b.start_year) AS min_start_year,
       max(b.start_year) AS max_start_year, count(r.average_rating) AS rated_titles,
       avg(r.average_rating) AS avg_rating
FROM title_basics b LEFT JOIN title_ratings r ON r.tconst = b.tconst
GROUP BY b.title_type
""")

RATING_HISTOGRAM_SQL = _w(["title_basics", "title_ratings"], """
SELECT b.title_type, CAST(floor(r.average_rating) AS INTEGER) AS bucket, count(*) AS titles,
       CAST(sum(r.num_votes) AS BIGINT) AS votes
FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
WHERE r.average_rating IS NOT NULL
GROUP BY ALL
""")

TOP_RATED_TITLES_SQL = _w(["title_basics", "title_ratings"], """
SELECT title_type, CAST(position AS INTEGER) AS position, tconst, primary_title, average_rating, num_votes
FROM (SELECT b.title_type, b.tconst, b.primary_title, r.average_rating, r.num_votes,
             row_number() OVER (PARTITION BY b.title_type
                                ORDER BY r.average_rating DESC, r.num_votes DESC, b.tconst) AS position
      FROM title_basics b JOIN title_ratings r ON r.tconst = b.tconst
      WHERE b.title_type IS NOT NULL AND r.average_rating IS NOT NULL AND r.num_votes >= 1000)
WHERE position <= 10
""")

GENRE_PAIR_COUNTS_SQL = _w(["title_basics"], """
WITH g AS (SELECT DISTINCT tconst, genre
           FROM (SELECT tconst, unnest(genres) AS genre FROM title_basics WHERE genres IS NOT NULL)
           WHERE genre <> '')
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS titles
FROM g a JOIN g b ON a.tconst = b.tconst AND a.genre < b.genre
GROUP BY ALL
""")

TITLE_FACTS_SQL = _w(["title_basics", "title_ratings", "title_episode", "title_crew", "title_principals",
                      "title_akas"], """
SELECT b.tconst, b.title_type, b.primary_title, b.start_year, b.genres, r.average_rating, r.num_votes,
       e.parent_tconst, e.season_number, e.episode_number, c.directors, c.writers,
       CAST(coalesce(p.n, 0) AS BIGINT) AS credits, CAST(coalesce(a.n, 0) AS BIGINT) AS akas
FROM title_basics b
LEFT JOIN title_ratings r ON r.tconst = b.tconst
LEFT JOIN title_episode e ON e.tconst = b.tconst
LEFT JOIN title_crew c ON c.tconst = b.tconst
LEFT JOIN (SELECT tconst, count(*) AS n FROM title_principals GROUP BY tconst) p ON p.tconst = b.tconst
LEFT JOIN (SELECT title_id, count(*) AS n FROM title_akas GROUP BY title_id) a ON a.title_id = b.tconst
""")

PERSON_FILMOGRAPHY_SQL = _w(["title_principals", "title_basics"], """
SELECT p.nconst, count(*) AS credits, count(DISTINCT p.tconst) AS titles,
       coalesce(list_sort(list(DISTINCT p.category) FILTER (WHERE p.category IS NOT NULL)), []) AS categories,
       min(b.start_year) AS first_year, max(b.start_year) AS last_year
FROM title_principals p LEFT JOIN title_basics b ON b.tconst = p.tconst
GROUP BY p.nconst
""")

CREW_MEMBER_RATINGS_SQL = _w(["title_crew", "title_ratings"], """
WITH roles AS (
  SELECT DISTINCT tconst, nconst, role FROM (
    SELECT tconst, unnest(directors) AS nconst, 'director' AS role FROM title_crew
    UNION ALL
    SELECT tconst, unnest(writers) AS nconst, 'writer' AS role FROM title_crew)
  WHERE nconst <> '')
SELECT x.nconst, x.role, count(DISTINCT x.tconst) AS titles,
       count(DISTINCT CASE WHEN r.average_rating IS NOT NULL THEN x.tconst END) AS rated_titles,
       avg(r.average_rating) AS avg_rating, CAST(sum(r.num_votes) AS BIGINT) AS total_votes
FROM roles x LEFT JOIN title_ratings r ON r.tconst = x.tconst
GROUP BY x.nconst, x.role
""")

PROFESSION_COUNTS_SQL = _w(["name_basics"], """
SELECT profession, count(*) AS people, count(known_for_titles) AS with_known_for
FROM (SELECT DISTINCT nconst, known_for_titles, profession
      FROM (SELECT nconst, known_for_titles, unnest(primary_profession) AS profession FROM name_basics)
      WHERE profession <> '')
GROUP BY profession
""")

CATEGORY_JOB_COUNTS_SQL = _w(["title_principals"], """
SELECT category, job, count(*) AS credits, count(DISTINCT nconst) AS people, count(DISTINCT tconst) AS titles
FROM title_principals GROUP BY category, job
""")

TOP_CHARACTER_NAMES_SQL = _w(["title_principals"], """
WITH items AS (
  SELECT DISTINCT tconst, "ordering", nconst, character_name FROM (
    SELECT tconst, "ordering", nconst, unnest(characters) AS character_name
    FROM title_principals WHERE characters IS NOT NULL)
  WHERE character_name NOT IN ('', '[]'))
SELECT CAST(row_number() OVER (ORDER BY credits DESC, character_name) AS INTEGER) AS position,
       character_name, credits, titles
FROM (SELECT character_name, count(*) AS credits, count(DISTINCT tconst) AS titles FROM items GROUP BY ALL)
ORDER BY credits DESC, character_name LIMIT 100
""")

PERFORMER_AGE_BY_CATEGORY_SQL = _w(["title_principals", "name_basics", "title_basics"], """
SELECT p.category, CAST(floor(b.start_year / 10) * 10 AS INTEGER) AS decade, count(*) AS credits,
       avg(b.start_year - n.birth_year) AS avg_age, min(b.start_year - n.birth_year) AS min_age,
       max(b.start_year - n.birth_year) AS max_age
FROM title_principals p
JOIN title_basics b ON b.tconst = p.tconst
JOIN name_basics n ON n.nconst = p.nconst
WHERE b.start_year IS NOT NULL AND n.birth_year IS NOT NULL
GROUP BY ALL
""")

CREDITS_BY_DECADE_SQL = _w(["title_principals", "title_basics"], """
SELECT CAST(floor(b.start_year / 10) * 10 AS INTEGER) AS decade, p.category, count(*) AS credits,
       count(DISTINCT p.nconst) AS people, count(DISTINCT p.tconst) AS titles
FROM title_principals p LEFT JOIN title_basics b ON b.tconst = p.tconst
GROUP BY ALL
""")

POSTHUMOUS_CREDITS_SQL = _w(["title_principals", "name_basics", "title_basics"], """
SELECT p.tconst, p."ordering", p.nconst, p.category, n.death_year, b.start_year
FROM title_principals p
JOIN name_basics n ON n.nconst = p.nconst
JOIN title_basics b ON b.tconst = p.tconst
WHERE n.death_year IS NOT NULL AND b.start_year IS NOT NULL AND b.start_year > n.death_year
""")

KNOWN_FOR_WITHOUT_CREDIT_SQL = _w(["name_basics", "title_principals"], """
SELECT k.nconst, k.tconst, EXISTS (SELECT 1 FROM title_principals t WHERE t.tconst = k.tconst) AS title_has_credits
FROM (SELECT DISTINCT nconst, tconst
      FROM (SELECT nconst, unnest(known_for_titles) AS tconst FROM name_basics) WHERE tconst <> '') k
WHERE NOT EXISTS (SELECT 1 FROM title_principals p WHERE p.tconst = k.tconst AND p.nconst = k.nconst)
""")

CO_STAR_PAIRS_SQL = _w(["title_principals"], """
WITH s AS (SELECT DISTINCT tconst, nconst FROM title_principals WHERE category IN ('actor', 'actress', 'self'))
SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS shared_titles
FROM s a JOIN s b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY ALL HAVING count(*) >= 2
""")

AKA_COVERAGE_BY_REGION_SQL = _w(["title_akas"], """
SELECT region, count(*) AS akas, count(DISTINCT title_id) AS titles, count(DISTINCT language) AS languages,
       count(*) FILTER (WHERE is_original_title) AS original_rows
FROM title_akas GROUP BY region
""")

ORIGINAL_TITLE_MISMATCH_SQL = _w(["title_basics", "title_akas"], """
SELECT b.tconst, b.original_title, f.flagged, CASE WHEN f.flagged = 1 THEN f.ft END AS flagged_title
FROM title_basics b
JOIN (SELECT title_id, count(*) FILTER (WHERE is_original_title) AS flagged,
             max(CASE WHEN is_original_title THEN title END) AS ft
      FROM title_akas GROUP BY title_id) f ON f.title_id = b.tconst
WHERE f.flagged <> 1 OR NOT coalesce(f.ft = b.original_title, false)
""")

EPISODE_RATING_TREND_SQL = ingest.with_clean_tables(["title_episode", "title_ratings"], """
SELECT parent_tconst, count(*) AS rated_episodes,
       CASE WHEN min(step) = max(step) THEN NULL
            WHEN abs(regr_slope(average_rating, step)) < 1e-9 THEN 0 ELSE regr_slope(average_rating, step) END AS slope
FROM (SELECT parent_tconst, average_rating,
             dense_rank() OVER (PARTITION BY parent_tconst ORDER BY season_number, episode_number) AS step
      FROM title_episode JOIN title_ratings USING (tconst)
      WHERE parent_tconst IS NOT NULL AND season_number IS NOT NULL AND episode_number IS NOT NULL
        AND average_rating IS NOT NULL)
GROUP BY parent_tconst
""")
