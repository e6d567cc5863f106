"""Collaboration network: people linked by credits on the same title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.graph import bfs_distances, connected_components, influence_scores
from reelhouse.plans import ingest

DEFAULT_SOURCE = "nm0000003"


def collaboration_distance(credits: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Degrees of separation from ``source``: fewest shared-title steps to
    every reachable person (the source itself at 0)."""
    return bfs_distances(credits.select("tconst", "nconst"), source).select("nconst", "distance")


def collaboration_components(credits: DataFrame) -> DataFrame:
    """Every credited person with the smallest id of their connected group
    and the group's size; a person with no links is a group alone."""
    return connected_components(credits.select("tconst", "nconst"))


def person_influence(credits: DataFrame) -> DataFrame:
    """Every credited person with their number of titles and how central they
    are among people linked by shared titles; all scores sum to 1."""
    return influence_scores(credits.select("tconst", "nconst")).withColumnRenamed("groups", "titles")


def collaboration_distance_job(spark: SparkSession, raw_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    credits = ingest.published_tables(spark, raw_dir, ["title_principals"])["title_principals"]
    return collaboration_distance(credits, source)


def collaboration_components_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    credits = ingest.published_tables(spark, raw_dir, ["title_principals"])["title_principals"]
    return collaboration_components(credits)


def person_influence_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return person_influence(ingest.published_tables(spark, raw_dir, ["title_principals"])["title_principals"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): keyed recursion keeps one row per person, and each
# round extends only from the rows the previous round added or lowered.

COLLABORATION_DISTANCE_SQL = ingest.with_clean_tables(["title_principals"], f"""
WITH RECURSIVE e AS (SELECT DISTINCT tconst, nconst FROM title_principals
                     WHERE tconst IS NOT NULL AND nconst IS NOT NULL),
bfs(nconst, distance) USING KEY (nconst) AS (
    SELECT '{DEFAULT_SOURCE}' AS nconst, 0 AS distance
    UNION
    SELECT e2.nconst, min(b.distance) + 1
    FROM bfs b JOIN e e1 ON e1.nconst = b.nconst JOIN e e2 ON e2.tconst = e1.tconst
    WHERE e2.nconst NOT IN (SELECT nconst FROM recurring.bfs)
    GROUP BY e2.nconst)
SELECT nconst, CAST(distance AS INTEGER) AS distance FROM bfs
""")

COLLABORATION_COMPONENTS_SQL = ingest.with_clean_tables(["title_principals"], """
WITH RECURSIVE e AS (SELECT DISTINCT tconst, nconst FROM title_principals
                     WHERE tconst IS NOT NULL AND nconst IS NOT NULL),
lab(nconst, label) USING KEY (nconst) AS (
    SELECT DISTINCT nconst, nconst AS label FROM e
    UNION
    SELECT c.nconst, c.label
    FROM (SELECT e2.nconst, min(l.label) AS label
          FROM lab l JOIN e e1 ON e1.nconst = l.nconst JOIN e e2 ON e2.tconst = e1.tconst
          GROUP BY e2.nconst) c
    JOIN recurring.lab r ON r.nconst = c.nconst
    WHERE c.label < r.label)
SELECT nconst, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM lab
""")
