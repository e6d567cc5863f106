"""Related titles: the ones that share the most telling people.

A person counts for 1/n on each pair of their n titles. Forming every pair of
the titles of a person with a hundred thousand credits is out of the question,
and needless: each such pair gains next to nothing. So people are split by n.

* People on few titles form their pairs. This also finds every pair that shares
  such a person besides busier ones.
* What is left are pairs that share busy people only. All titles with the same
  set of busy people are alike there, and such a pair shares some part of that
  set. So for each part it is enough to know a few titles that hold it: any
  other title with the part scores no higher. Only sets meet, not titles.

The result is the exact ranking; nothing is estimated or left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.relational import top_per_group
from reelhouse.plans import ingest
from reelhouse.sources.parquet import stored

RELATED = 10
#: Titles from which a person is busy; bounds the pairs that one person forms.
BUSY_TITLES = 200
#: Busy people on one title up to which all parts of their set are listed (2^n of them).
LISTED_PEOPLE = 8


def _weight(people: Column) -> Column:
    """Total weight of people given as (nconst, titles); 0 for NULL."""
    return F.coalesce(F.aggregate(people, F.lit(0.0), lambda total, p: total + 1 / p["titles"]), F.lit(0.0))


def _parts(people: Column) -> Column:
    """Every part of a set but the empty one, each in the set's order."""
    last = F.pow(F.lit(2), F.size(people)).cast("int") - 1
    return F.transform(F.sequence(F.lit(1), last), lambda bits: F.filter(people, lambda p, i: F.getbit(bits, i) == 1))


def _pairs_of_rare_people(members: DataFrame, busy: DataFrame, k: int) -> DataFrame:
    """The ``k`` best titles for each title among those that share a person who
    is not busy; shared busy people count too."""
    shelf = (members.join(busy, "tconst", "left").groupBy("nconst")
             .agg((1 / F.first("titles")).alias("weight"), F.collect_list(F.struct("tconst", "busy")).alias("on"))
             .where(F.size("on") > 1))
    pairs = (shelf.select("weight", "on", F.explode("on").alias("a")).select("weight", "a", F.explode("on").alias("b"))
             .where(F.col("a.tconst") != F.col("b.tconst"))
             .select(F.col("a.tconst").alias("tconst"), F.col("b.tconst").alias("related_tconst"), "weight",
                     _weight(F.array_intersect("a.busy", "b.busy")).alias("busy_weight")))
    # hashed on the title alone, the sums and the ranking below need no other shuffle
    scored = (pairs.repartition("tconst").groupBy("tconst", "related_tconst")
              .agg((F.sum("weight") + F.max("busy_weight")).alias("score")))
    return top_per_group(scored, ["tconst"], [F.desc("score"), F.col("related_tconst")], k, ties=False).drop("_rank")


def _pairs_of_busy_people(busy: DataFrame, k: int) -> DataFrame:
    """For each title, at least its ``k`` best titles among those that share busy
    people, scored by these alone."""
    few = k + 1  # one of them may be the title itself
    samples = stored(top_per_group(busy, ["busy"], [F.col("tconst")], few, ties=False).drop("_rank"), "busy-samples")
    listed, crowded = samples.where(F.size("busy") <= LISTED_PEOPLE), samples.where(F.size("busy") > LISTED_PEOPLE)
    holders = listed.select(F.explode(_parts(F.col("busy"))).alias("part"), "tconst", F.col("busy").alias("theirs"))
    holders = stored(top_per_group(holders, ["part"], [F.col("tconst")], few, ties=False).drop("_rank"), "busy-parts")
    found = (listed.select("busy").distinct().select("busy", F.explode(_parts(F.col("busy"))).alias("part"))
             .join(holders, "part").select("busy", "tconst", "theirs"))
    # the few titles with very many busy people meet every set that shares one, in both directions
    by_person = lambda rows: rows.select(F.explode("busy").alias("person"), "busy", "tconst")
    met = by_person(crowded).join(by_person(samples).toDF("person", "theirs", "other"), "person")
    found = (found.unionByName(met.select("busy", F.col("other").alias("tconst"), "theirs"))
             .unionByName(met.select(F.col("theirs").alias("busy"), "tconst", F.col("busy").alias("theirs"))).distinct())
    scored = found.select("busy", F.col("tconst").alias("related_tconst"),
                          _weight(F.array_intersect("busy", "theirs")).alias("score"))
    best = top_per_group(scored, ["busy"], [F.desc("score"), F.col("related_tconst")], few, ties=False).drop("_rank")
    return (busy.join(stored(best, "busy-best"), "busy").where(F.col("tconst") != F.col("related_tconst"))
            .select("tconst", "related_tconst", "score"))


def related_titles(credits: DataFrame, k: int = RELATED, busy_titles: int = BUSY_TITLES) -> DataFrame:
    """For each title the ``k`` titles that share the most weight of people with
    it, or all related ones if fewer: tconst, position (from 1), related_tconst
    and score. Equal scores are ordered by id among the titles compared.
    Credits without a title or a person are left out; several credits of one
    person on a title count once."""
    members = stored(credits.select("tconst", "nconst").dropna().distinct(), "memberships")
    titles = stored(members.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles")), "titles-per-person")
    rare = members.join(titles.where(F.col("titles") <= busy_titles), "nconst")
    busy = members.join(titles.where(F.col("titles") > busy_titles), "nconst").groupBy("tconst").agg(
        F.array_sort(F.collect_list(F.struct("nconst", "titles"))).alias("busy"))
    busy = stored(busy, "busy-people")
    either = _pairs_of_rare_people(rare, busy, k).unionByName(_pairs_of_busy_people(busy, k))
    # a pair found both ways has its full score from the rare people
    pairs = either.repartition("tconst").groupBy("tconst", "related_tconst").agg(F.max("score").alias("score"))
    best = top_per_group(pairs, ["tconst"], [F.desc("score"), F.col("related_tconst")], k, ties=False)
    return best.select("tconst", F.col("_rank").alias("position"), "related_tconst", "score")


def related_titles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return related_titles(ingest.published_tables(spark, raw_dir, ["title_principals"])["title_principals"])
