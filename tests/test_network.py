"""Collaboration graph jobs against a plain in-memory breadth-first search and
union-find over the same credits."""

from collections import defaultdict, deque

import pytest

from reelhouse.operators import graph
from reelhouse.plans import ingest, network
from tests.support import assert_matches_sql, snapshot


def _memberships(credits):
    return [(r.tconst, r.nconst) for r in credits.select("tconst", "nconst").collect()
            if r.tconst is not None and r.nconst is not None]


def _brute_distances(pairs, source):
    by_title, by_person = defaultdict(set), defaultdict(set)
    for t, n in pairs:
        by_title[t].add(n)
        by_person[n].add(t)
    dist, queue = {source: 0}, deque([source])
    while queue:
        p = queue.popleft()
        for t in by_person[p]:
            for q in by_title[t]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    return dist


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_title = {}
    for t, n in pairs:
        parent.setdefault(n, n)
        if t in first_of_title:
            a, b = find(n), find(first_of_title[t])
            if a != b:
                lo, hi = min(a, b), max(a, b)
                parent[hi] = lo
        else:
            first_of_title[t] = n
    roots = {n: find(n) for n in parent}
    groups = defaultdict(list)
    for n, r in roots.items():
        groups[r].append(n)
    return {n: (min(groups[r]), len(groups[r])) for n, r in roots.items()}


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_distances_match_plain_bfs(spark, snap):
    raw_dir = snapshot(snap)
    credits = ingest.published_tables(spark, raw_dir, ["title_principals"])["title_principals"]
    got = {r.nconst: r.distance for r in network.collaboration_distance_job(spark, raw_dir).collect()}
    assert got == _brute_distances(_memberships(credits), network.DEFAULT_SOURCE)


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_components_match_union_find(spark, snap):
    raw_dir = snapshot(snap)
    credits = ingest.published_tables(spark, raw_dir, ["title_principals"])["title_principals"]
    got = {r.nconst: (r.component_id, r.component_size)
           for r in network.collaboration_components_job(spark, raw_dir).collect()}
    assert got == _brute_components(_memberships(credits))


def test_components_on_hand_made_chain(spark):
    # a long chain converges and isolated people stay alone
    rows = [(f"t{i}", f"nm{i:02d}") for i in range(12)] + [(f"t{i}", f"nm{i + 1:02d}") for i in range(11)]
    rows += [("t99", "nm99")]
    credits = spark.createDataFrame(rows, "tconst string, nconst string")
    got = {r.nconst: (r.component_id, r.component_size) for r in network.collaboration_components(credits).collect()}
    assert got["nm11"] == ("nm00", 12) and got["nm99"] == ("nm99", 1)
    dist = {r.nconst: r.distance for r in network.collaboration_distance(credits, "nm00").collect()}
    assert dist["nm11"] == 11 and "nm99" not in dist


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_graph_jobs_match_reference_sql(spark, snap):
    raw_dir = snapshot(snap)
    assert_matches_sql(network.collaboration_distance_job(spark, raw_dir), raw_dir,
                       network.COLLABORATION_DISTANCE_SQL)
    assert_matches_sql(network.collaboration_components_job(spark, raw_dir), raw_dir,
                       network.COLLABORATION_COMPONENTS_SQL)


def test_long_chains_take_few_rounds(spark):
    from reelhouse.operators.graph import link_components

    rounds = []
    links = spark.createDataFrame([(f"nm{i * 7919 % 1000:04}", f"nm{(i + 1) * 7919 % 1000:04}") for i in range(999)], "a string, b string")
    labels = link_components(links, rounds.append)
    assert {r.label for r in labels.collect()} == {"nm0000"} and labels.count() == 1000
    assert len(rounds) <= 12


def test_small_states_are_broadcast_whatever_they_came_from(spark):
    few = graph._freeze(spark.range(10_000_000).where("id < 3"))
    plan = spark.range(10_000_000).join(few, "id", "left_semi")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
