"""Catalogue summaries against their reference SQL on a regular and an odd snapshot."""

import pytest

from reelhouse.plans import catalogue_stats as cs
from tests.support import assert_matches_sql, snapshot

CASES = [
    (cs.series_episode_summary_job, cs.SERIES_EPISODE_SUMMARY_SQL),
    (cs.season_ratings_job, cs.SEASON_RATINGS_SQL),
    (cs.top_episodes_per_season_job, cs.TOP_EPISODES_PER_SEASON_SQL),
    (cs.episode_numbering_gaps_job, cs.EPISODE_NUMBERING_GAPS_SQL),
    (cs.episode_year_outside_series_job, cs.EPISODE_YEAR_OUTSIDE_SERIES_SQL),
    (cs.series_regulars_job, cs.SERIES_REGULARS_SQL),
    (cs.episode_rating_trend_job, cs.EPISODE_RATING_TREND_SQL),
    (cs.genre_year_ratings_job, cs.GENRE_YEAR_RATINGS_SQL),
    (cs.title_type_summary_job, cs.TITLE_TYPE_SUMMARY_SQL),
    (cs.rating_histogram_job, cs.RATING_HISTOGRAM_SQL),
    (cs.top_rated_titles_job, cs.TOP_RATED_TITLES_SQL),
    (cs.genre_pair_counts_job, cs.GENRE_PAIR_COUNTS_SQL),
    (cs.title_facts_job, cs.TITLE_FACTS_SQL),
    (cs.person_filmography_job, cs.PERSON_FILMOGRAPHY_SQL),
    (cs.crew_member_ratings_job, cs.CREW_MEMBER_RATINGS_SQL),
    (cs.profession_counts_job, cs.PROFESSION_COUNTS_SQL),
    (cs.category_job_counts_job, cs.CATEGORY_JOB_COUNTS_SQL),
    (cs.top_character_names_job, cs.TOP_CHARACTER_NAMES_SQL),
    (cs.performer_age_by_category_job, cs.PERFORMER_AGE_BY_CATEGORY_SQL),
    (cs.credits_by_decade_job, cs.CREDITS_BY_DECADE_SQL),
    (cs.posthumous_credits_job, cs.POSTHUMOUS_CREDITS_SQL),
    (cs.known_for_without_credit_job, cs.KNOWN_FOR_WITHOUT_CREDIT_SQL),
    (cs.co_star_pairs_job, cs.CO_STAR_PAIRS_SQL),
    (cs.aka_coverage_by_region_job, cs.AKA_COVERAGE_BY_REGION_SQL),
    (cs.original_title_mismatch_job, cs.ORIGINAL_TITLE_MISMATCH_SQL),
]


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_summary_matches_reference_sql(spark, snap, job, sql):
    raw_dir = snapshot(snap)
    assert_matches_sql(job(spark, raw_dir), raw_dir, sql)


def test_genre_pairs_on_hand_made_lists(spark):
    titles = spark.createDataFrame(
        [("t1", ["Drama", "Comedy", "Drama"]), ("t2", ["Comedy", "", "Drama", "Action"]),
         ("t3", None), ("t4", ["Solo"])], "tconst string, genres array<string>")
    got = {(r.genre_a, r.genre_b): r.titles for r in cs.genre_pair_counts(titles).collect()}
    assert got == {("Comedy", "Drama"): 2, ("Action", "Comedy"): 1, ("Action", "Drama"): 1}


def test_co_star_pairs_count_a_hot_person_fully(spark):
    # one person on every title, plus pairs that share one or two titles
    rows = [(f"t{i}", "nmHOT", "self") for i in range(6)]
    rows += [("t0", "nm1", "actor"), ("t1", "nm1", "actress"), ("t2", "nm2", "actor"),
             ("t0", "nm1", "actor"), ("t3", "nm3", "director"), ("t4", "nm3", "director")]
    credits = spark.createDataFrame(rows, "tconst string, nconst string, category string")
    got = {(r.person_a, r.person_b): r.shared_titles for r in cs.co_star_pairs(credits).collect()}
    assert got == {("nm1", "nmHOT"): 2}


def test_top_character_names_count_each_credit_once(spark):
    credits = spark.createDataFrame(
        [("t1", 1, ["Self", "Self", "Host"]), ("t2", 1, ["Self", "[]", ""]), ("t2", 2, None)],
        "tconst string, ordering int, characters array<string>")
    got = [tuple(r) for r in cs.top_character_names(credits).collect()]
    assert got == [(1, "Self", 2, 2), (2, "Host", 1, 1)]


def test_aggregates_stay_partial_for_hot_keys(spark):
    """Grouping on a hot series combines rows in every task before the shuffle."""
    raw_dir = snapshot("sf0.01")
    plan = cs.season_ratings_job(spark, raw_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<tconst:string,parent_tconst:string,season_number:int>" in plan


def test_episode_rating_trend_on_hand_made_rows(spark):
    episodes = spark.createDataFrame(
        [("a1", "a", 1, 1), ("a2", "a", 1, 2), ("a3", "a", 2, 1), ("b1", "b", 1, 1), ("b2", "b", 1, 1), ("c1", "c", None, 1)],
        "tconst string, parent_tconst string, season_number int, episode_number int")
    ratings = spark.createDataFrame([("a1", 8.0), ("a2", 7.0), ("a3", 6.0), ("b1", 5.0), ("b2", 9.0), ("c1", 5.0)],
                                    "tconst string, average_rating double")
    got = {r[0]: (r[1], r[2]) for r in cs.episode_rating_trend(episodes, ratings).collect()}
    assert got == {"a": (3, -1.0), "b": (2, None)}


def test_pairs_of_a_large_cast_come_from_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(cs, "CAST_BLOCK", 4)
    credits = spark.createDataFrame([(t, f"nm{i:02}", "actor") for t in ("t1", "t2") for i in range(11)],
                                    "tconst string, nconst string, category string")
    got = [(r.person_a, r.person_b, r.shared_titles) for r in cs.co_star_pairs(credits).collect()]
    assert sorted(got) == [(f"nm{i:02}", f"nm{j:02}", 2) for i in range(11) for j in range(i + 1, 11)]
