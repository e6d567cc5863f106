"""Comparing catalogue snapshots and merging duplicate person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.text import text_key
from reelhouse.operators.graph import connected_components
from reelhouse.plans import ingest
from reelhouse.sources import dumps, specs
from reelhouse.sources.parquet import stored


def table_diff(old: DataFrame, new: DataFrame, key: str, kind: str) -> DataFrame:
    """Rows added, removed or changed between two versions of one clean table,
    matched on ``key``; a change lists the columns whose values differ
    (NULL equals NULL). One full outer join on the key, nothing collected."""
    columns = [c for c in new.columns if c != key]
    o = old.select(key, *[F.col(c).alias(f"o_{c}") for c in columns], F.lit(True).alias("_old"))
    n = new.select(key, *[F.col(c).alias(f"n_{c}") for c in columns], F.lit(True).alias("_new"))
    both = o.join(n, key, "full_outer")
    differing = F.filter(F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c))
                                   for c in columns]), lambda x: x.isNotNull())
    change = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
              .when(F.array_size(differing) > 0, "changed"))
    out = both.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), change.alias("change"),
                      F.when(change == "changed", differing).alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def catalogue_snapshot_diff(old_titles_raw: DataFrame, new_titles_raw: DataFrame,
                            old_people_raw: DataFrame, new_people_raw: DataFrame) -> DataFrame:
    """Titles and people added, removed or changed between two raw snapshots,
    each cleaned by the ingest rules first."""
    tb, nb = specs.TITLE_BASICS, specs.NAME_BASICS
    titles = table_diff(ingest.clean(old_titles_raw, tb), ingest.clean(new_titles_raw, tb), "tconst", "title")
    people = table_diff(ingest.clean(old_people_raw, nb), ingest.clean(new_people_raw, nb), "nconst", "person")
    return titles.unionByName(people)


def catalogue_snapshot_diff_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare the older and the newer dumps of titles and people in one folder."""
    titles, people = specs.TITLE_BASICS, specs.NAME_BASICS
    old = [dumps.read_raw(spark, raw_dir, spec.raw_name) for spec in (titles, people)]
    new = [ingest.next_dump(spark, raw_dir, spec) for spec in (titles, people)]
    return catalogue_snapshot_diff(old[0], new[0], old[1], new[1])


# ---------------------------------------------------------------------------
# Person records of one real person


def person_entity_resolution(names: DataFrame, credits: DataFrame) -> DataFrame:
    """Every named person record with the smallest id of the records judged to
    denote the same real person, and how many records that person has.

    Records of one normalized name and birth year are one person. Records of one
    name without a birth year are one person when they share a title that they are
    credited on or known for. Such a group belongs to the dated person of its name
    with whom it shares a title, if there is just one; so two dated people never
    become one."""
    keyed = names.where(F.col("primary_name").isNotNull()).select(
        "nconst", "birth_year", "known_for_titles", text_key("primary_name", drop_quotes=True).alias("name_key"))
    keyed = stored(keyed.where(F.col("name_key") != ""), "named-people")
    known = keyed.select("nconst", "birth_year", "name_key", F.explode("known_for_titles").alias("tconst")).where(F.col("tconst") != "")
    credited = credits.select("nconst", "tconst").distinct().join(keyed.drop("known_for_titles"), "nconst")
    titled = stored(known.unionByName(credited).distinct(), "titles-of-people")

    undated = titled.where(F.col("birth_year").isNull() & F.col("tconst").isNotNull())
    blocks = undated.select(F.concat_ws("|", F.lit("title"), "name_key", "tconst").alias("block"), "nconst").unionByName(
        keyed.where(F.col("birth_year").isNull()).select(F.concat_ws("|", F.lit("self"), "nconst").alias("block"), "nconst"))
    groups = connected_components(blocks, node="nconst", group="block").select("nconst", F.col("component_id").alias("group"))
    dated = titled.where(F.col("birth_year").isNotNull()).select("name_key", "tconst", F.col("birth_year").alias("year")).distinct()
    fitting = (undated.join(groups, "nconst").select("group", "name_key", "tconst").distinct().join(dated, ["name_key", "tconst"])
               .groupBy("group").agg(F.min("year").alias("year"), F.max("year").alias("latest")).where("year = latest"))

    people = keyed.select("nconst", "name_key", "birth_year").join(groups.join(fitting, "group", "left"), "nconst", "left")
    year = F.coalesce("birth_year", "year")
    person = F.when(year.isNotNull(), F.struct("name_key", year.cast("string").alias("of"))).otherwise(
        F.struct("name_key", F.col("group").alias("of")))
    people = people.select("nconst", person.alias("person"))
    merged = people.groupBy("person").agg(F.min("nconst").alias("entity_id"), F.count(F.lit(1)).alias("records"))
    return people.join(merged, "person").select("nconst", "entity_id", "records")


def person_entity_resolution_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = ingest.published_tables(spark, raw_dir, ["name_basics", "title_principals"])
    return person_entity_resolution(t["name_basics"], t["title_principals"])
