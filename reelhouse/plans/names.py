"""Matching people and titles by normalized text.

Keys come from ``functions.text.text_key``: case, white space and Unicode
composition do not matter, while letters that differ (accents included) do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import text_key
from reelhouse.plans import ingest
from reelhouse.session import fresh_dir
from reelhouse.sources.parquet import write_parquet


def duplicate_people_names(names: DataFrame) -> DataFrame:
    """Groups of distinct people whose names match after normalization and
    quote removal and who share a birth year, with their sorted ids."""
    keyed = (names.where(F.col("primary_name").isNotNull() & F.col("birth_year").isNotNull())
             .select(text_key("primary_name", drop_quotes=True).alias("name_key"), "birth_year", "nconst")
             .distinct())
    groups = keyed.groupBy("name_key", "birth_year").agg(
        F.count(F.lit(1)).alias("people"), F.array_sort(F.collect_list("nconst")).alias("nconsts"))
    return groups.where(F.col("people") >= 2)


def aka_matches_primary(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """Per title with aka rows: aka rows, rows whose title matches the
    primary title once normalized, and distinct regions among the matches.
    Each primary title is keyed once, before it meets its aka rows."""
    primary = titles.select("tconst", text_key("primary_title").alias("pkey"))
    rows = akas.select(F.col("title_id").alias("tconst"), "region", text_key("title").alias("akey"))
    joined = rows.join(primary, "tconst")
    match = F.coalesce(F.col("akey") == F.col("pkey"), F.lit(False))
    return joined.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("aka_rows"),
        F.count_if(match).alias("matching_rows"),
        F.countDistinct(F.when(match, F.col("region"))).alias("regions"))


def title_search_keys(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """Lookup from normalized title text (leading double quote removed) to
    every title known by it through its primary, original or aka titles."""
    named = (titles.select("tconst", F.col("primary_title").alias("name"))
             .unionByName(titles.select("tconst", F.col("original_title").alias("name")))
             .unionByName(akas.select(F.col("title_id").alias("tconst"), F.col("title").alias("name")))
             .where(F.col("name").isNotNull() & F.col("tconst").isNotNull()))
    keyed = (named.select("tconst", F.regexp_replace(text_key("name"), '^"', "").alias("title_key"))
             .where(F.col("title_key").isNotNull() & (F.col("title_key") != ""))
             .distinct())
    return keyed.groupBy("title_key").agg(
        F.array_sort(F.collect_list("tconst")).alias("tconsts"), F.count(F.lit(1)).alias("titles"))


# ---------------------------------------------------------------------------
# Jobs over a snapshot folder


def duplicate_people_names_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return duplicate_people_names(ingest.published_tables(spark, raw_dir, ["name_basics"])["name_basics"])


def aka_matches_primary_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = ingest.published_tables(spark, raw_dir, ["title_basics", "title_akas"])
    return aka_matches_primary(t["title_basics"], t["title_akas"])


def title_search_keys_job(spark: SparkSession, raw_dir: str, dest: str | None = None) -> DataFrame:
    """Write the lookup as a Parquet table and return it."""
    t = ingest.published_tables(spark, raw_dir, ["title_basics", "title_akas"])
    dest = dest or f"{fresh_dir(spark, 'search_keys')}/title_search_keys"
    write_parquet(title_search_keys(t["title_basics"], t["title_akas"]), dest)
    return spark.read.parquet(dest)
