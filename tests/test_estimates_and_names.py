"""Sketch error bounds, rating-model accuracy on held-out titles, and the
normalized-text jobs against plain Python versions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.text import text_key, text_key_value
from reelhouse.plans import estimates, ingest, names
from tests.support import snapshot


@pytest.fixture(scope="module")
def tables(spark):
    return ingest.published_tables(spark, snapshot("sf0.01"),
                                   ["name_basics", "title_basics", "title_akas", "title_principals",
                                    "title_ratings"])


def test_distinct_people_within_five_percent(spark, tables):
    credits = tables["title_principals"]
    exact = {r.category: r.n for r in credits.where("category IS NOT NULL").groupBy("category")
             .agg(F.countDistinct("nconst").alias("n")).collect()}
    rows = {r.category: (r.people, r.credits) for r in estimates.approx_distinct_people_per_category(credits).collect()}
    assert set(rows) == set(exact)
    for cat, (people, _credits) in rows.items():
        assert abs(people - exact[cat]) <= 0.05 * exact[cat], cat
    assert rows["actor"][1] == credits.where("category = 'actor'").count()


def test_runtime_quantiles_within_rank_error(spark, tables):
    titles = tables["title_basics"]
    values = defaultdict(list)
    for r in titles.where("runtime_minutes IS NOT NULL").select("title_type", "runtime_minutes").collect():
        values[r.title_type].append(r.runtime_minutes)
    for r in estimates.approx_runtime_quantiles(titles).collect():
        vs = sorted(values[r.title_type])
        n = len(vs)
        assert r.titles == n
        for q, got in zip(estimates.QUANTILES, (r.p50, r.p90, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (r.title_type, q, got)
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n), (r.title_type, q)


def test_rating_model_learns_a_planted_signal_on_held_out_titles(spark):
    # made-up titles whose rating depends on type, genre and runtime, plus noise
    import random
    rnd = random.Random(3)
    types = ["movie", "short", "tvEpisode", "video"]
    genres = ["Drama", "Comedy", "Horror", "Documentary"]
    titles, ratings = [], []
    for i in range(3000):
        t, g = rnd.choice(types), rnd.sample(genres, rnd.randint(1, 2))
        runtime = rnd.choice([None, rnd.randint(5, 200)])
        y = 5.0 + types.index(t) * 0.6 + (1.2 if "Documentary" in g else 0.0) - (1.0 if "Horror" in g else 0.0)
        y += (0.5 if runtime and runtime > 90 else 0.0) + rnd.gauss(0, 0.4)
        titles.append((f"tt{i}", t, False, rnd.randint(1950, 2020), runtime, g))
        ratings.append((f"tt{i}", round(min(10.0, max(1.0, y)), 1), 10))
    tdf = spark.createDataFrame(titles, "tconst string, title_type string, is_adult boolean, start_year int, "
                                        "runtime_minutes int, genres array<string>")
    rdf = spark.createDataFrame(ratings, "tconst string, average_rating double, num_votes int")
    train, test = rdf.randomSplit([0.8, 0.2], seed=7)
    predicted = estimates.predict_ratings(estimates.fit_rating_model(tdf, train), tdf)
    mean = train.agg(F.avg("average_rating")).first()[0]
    baseline = predicted.select("tconst", F.lit(mean).alias("predicted_rating"))
    assert estimates.rmse(predicted, test) < 0.6 * estimates.rmse(baseline, test)


def test_rating_model_beats_the_mean_over_rated_titles(spark, tables):
    titles, ratings = tables["title_basics"], tables["title_ratings"]
    predicted = estimates.rating_prediction(titles, ratings)
    rated = ratings.where("average_rating IS NOT NULL")
    mean = rated.agg(F.avg("average_rating")).first()[0]
    baseline = predicted.select("tconst", F.lit(mean).alias("predicted_rating"))
    assert estimates.rmse(predicted, rated) < estimates.rmse(baseline, rated)


def test_every_title_gets_a_bounded_prediction(spark, tables):
    out = estimates.rating_prediction(tables["title_basics"], tables["title_ratings"])
    stats = out.agg(F.count("*").alias("n"), F.count("predicted_rating").alias("k"),
                    F.min("predicted_rating").alias("lo"), F.max("predicted_rating").alias("hi")).first()
    assert stats.n == stats.k == tables["title_basics"].count()
    assert 1.0 <= stats.lo and stats.hi <= 10.0


def test_text_key_rules(spark):
    # invented spellings of one name
    cases = ["Ｒｅｅｌ  Ｈｏｕｓｅ", " reel house ", "REEL　HOUSE", "Straße", "Café", "Café", "Cafe",
             '"Reel" House', None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(text_key("s")).collect()]
    assert got == [text_key_value(c) for c in cases]
    assert got[0] == got[1] == got[2] == "reel house"
    assert got[3] == "strasse"
    assert got[4] == got[5] != got[6]
    assert text_key_value('"Reel" House', drop_quotes=True) == "reel house"


def _people_groups(name_rows):
    groups = defaultdict(set)
    for n in name_rows:
        if n.primary_name is not None and n.birth_year is not None:
            groups[(text_key_value(n.primary_name, drop_quotes=True), n.birth_year)].add(n.nconst)
    return {k: sorted(v) for k, v in groups.items() if len(v) >= 2}


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_duplicate_people_names_match_python(spark, snap):
    people = ingest.published_tables(spark, snapshot(snap), ["name_basics"])["name_basics"]
    got = {(r.name_key, r.birth_year): (r.people, list(r.nconsts))
           for r in names.duplicate_people_names(people).collect()}
    expect = _people_groups(people.collect())
    assert got == {k: (len(v), v) for k, v in expect.items()}


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_aka_matches_and_search_keys_match_python(spark, snap):
    t = ingest.published_tables(spark, snapshot(snap), ["title_basics", "title_akas"])
    titles, akas = t["title_basics"].collect(), t["title_akas"].collect()
    primary = {}
    for r in titles:
        primary[r.tconst] = text_key_value(r.primary_title)
    stats = defaultdict(lambda: [0, 0, set()])
    for a in akas:
        if a.title_id not in primary:
            continue
        s = stats[a.title_id]
        s[0] += 1
        k = text_key_value(a.title)
        if k is not None and primary[a.title_id] is not None and k == primary[a.title_id]:
            s[1] += 1
            if a.region is not None:
                s[2].add(a.region)
    got = {r.tconst: (r.aka_rows, r.matching_rows, r.regions)
           for r in names.aka_matches_primary(t["title_basics"], t["title_akas"]).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in stats.items()}

    keys = defaultdict(set)
    named = [(r.tconst, r.primary_title) for r in titles] + [(r.tconst, r.original_title) for r in titles]
    named += [(a.title_id, a.title) for a in akas]
    for tconst, name in named:
        if tconst is None or name is None:
            continue
        k = text_key_value(name)
        if k.startswith('"'):
            k = k[1:]
        if k:
            keys[k].add(tconst)
    got = {r.title_key: (list(r.tconsts), r.titles)
           for r in names.title_search_keys(t["title_basics"], t["title_akas"]).collect()}
    assert got == {k: (sorted(v), len(v)) for k, v in keys.items()}
