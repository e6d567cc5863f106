"""Related titles, influence and title documents against plain computations.
Titles and people stated here are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest

from reelhouse.operators import graph
from reelhouse.plans import ingest, network, related
from tests.support import snapshot


def _pairs(credits):
    return {(r.tconst, r.nconst) for r in credits.select("tconst", "nconst").collect() if r.tconst and r.nconst}


def _check_related(credits, k, busy_titles):
    """Every position has the score of a full ranking, and the right score of its pair."""
    on, people, got = defaultdict(set), defaultdict(set), defaultdict(list)
    for title, person in _pairs(credits):
        on[person].add(title)
        people[title].add(person)
    for r in related.related_titles(credits, k, busy_titles).orderBy("tconst", "position").collect():
        got[r.tconst].append(r)
    for title in people:
        scores = defaultdict(float)
        for person in people[title]:
            for other in on[person] - {title}:
                scores[other] += 1 / len(on[person])
        best = sorted(scores.values(), reverse=True)[:k]
        rows = got.pop(title, [])
        assert [r.position for r in rows] == list(range(1, len(best) + 1))
        assert len({r.related_tconst for r in rows}) == len(rows)
        assert [r.score for r in rows] == pytest.approx(best)
        assert [scores[r.related_tconst] for r in rows] == pytest.approx(best)
    assert not got


@pytest.mark.parametrize("busy_titles", [5, 200])
def test_related_titles_equal_a_full_ranking(spark, busy_titles):
    """One person holds a tenth of all credits here."""
    _check_related(ingest.published_tables(spark, snapshot("sf0.01"), ["title_principals"])["title_principals"], 10, busy_titles)


@pytest.mark.parametrize("busy_titles", [1, 4])
def test_related_titles_with_crowded_casts(spark, busy_titles):
    """Some titles hold more busy people than have all parts of their set listed."""
    draw = random.Random(7)
    rows = [(f"t{t}", f"n{min(int(draw.paretovariate(0.6)), 60)}") for t in range(120) for _ in range(40 if t < 8 else 4)]
    rows += [("alone", "nobody else"), ("t1", None), (None, "n1"), ("t1", "n1")]
    _check_related(spark.createDataFrame(rows, "tconst string, nconst string"), 4, busy_titles)


def test_related_titles_of_an_empty_table(spark):
    assert related.related_titles(spark.createDataFrame([], "tconst string, nconst string")).count() == 0


def _exact_influence(pairs):
    people, titles = sorted({n for _, n in pairs}), sorted({t for t, _ in pairs})
    share = np.zeros((len(people), len(titles)))
    for title, person in pairs:
        share[people.index(person), titles.index(title)] = 1
    back = share / share.sum(axis=0)
    forth = (share / share.sum(axis=1)[:, None]).T
    system = np.eye(len(people)) - 0.85 * back @ forth
    return dict(zip(people, np.linalg.solve(system, np.full(len(people), 0.15 / len(people))), strict=True))


def test_influence_is_near_the_exact_solution(spark):
    draw = random.Random(3)
    rows = [(f"t{t}", f"n{min(int(draw.paretovariate(0.5)), 300)}") for t in range(200) for _ in range(3)]
    rows += [("alone", "hermit"), ("twins", "a"), ("twins", "b"), ("t1", "a"), ("t1", "b"), ("t1", "a"), (None, "a"), ("t1", None)]
    got = {r.nconst: r for r in network.person_influence(spark.createDataFrame(rows, "tconst string, nconst string")).collect()}
    exact = _exact_influence({(t, n) for t, n in rows if t and n})
    assert got.keys() == exact.keys()
    assert max(abs(got[n].score / exact[n] - 1) for n in exact) < 0.01
    assert sum(r.score for r in got.values()) == pytest.approx(1)
    assert got["a"].score == pytest.approx(got["b"].score) and got["a"].titles == 2
    assert got["hermit"].score == pytest.approx(1 / len(exact))


def test_influence_of_an_empty_table(spark):
    assert network.person_influence(spark.createDataFrame([], "tconst string, nconst string")).collect() == []


def test_memberships_stay_in_place_while_scores_pass(spark, monkeypatch):
    """A round shuffles what people and titles pass on, not the memberships."""
    plans, write = [], graph.stored_by

    def seen(df, key, purpose):
        if purpose == "influence":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, key, purpose)

    monkeypatch.setattr(graph, "stored_by", seen)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = [(f"t{t}", f"p{(t * k) % 7}") for t in range(9) for k in (1, 2, 3)]
        network.person_influence(spark.createDataFrame(rows, "tconst string, nconst string")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(plans) > 1 and {p.count("Exchange") for p in plans[1:]} == {2}
