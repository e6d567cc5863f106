"""Snapshot comparison and person-record merging."""

from collections import defaultdict

import pytest

from reelhouse.functions.text import text_key_value
from reelhouse.plans import ingest, snapshots
from reelhouse.sources import specs
from tests.support import snapshot

TITLE_COLS = ", ".join(f"{c} string" for c in specs.TITLE_BASICS.raw_columns)
NAME_COLS = ", ".join(f"{c} string" for c in specs.NAME_BASICS.raw_columns)


def test_diff_on_hand_made_snapshots(spark):
    # invented titles and people
    old_t = [("tt1", "movie", "A", "A", "0", "2001", "\\N", "90", "Drama"),
             ("tt2", "movie", "B", "B", "0", "2002", "\\N", "\\N", "Drama"),
             ("tt3", "short", "C", "C", "0", "2003", "\\N", "5", "\\N"),
             ("tt3", "short", "C", "C", "0", "2003", "\\N", "5", "\\N")]
    new_t = [("tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear", "endYear",
              "runtimeMinutes", "genres"),
             ("tt1", "movie", "A", "A", "0", "2001", "\\N", "90", "Drama"),
             ("tt2", "movie", "B2", "B", "0", "2002", "\\N", "", "Drama,Comedy"),
             ("tt4", "movie", "D", "D", "0", "2004", "\\N", "80", "\\N")]
    old_p = [("nm1", "Ann", "1950", "\\N", "actress", "tt1")]
    new_p = [("nm1", "Ann", "1950", "2020", "actress", "tt1"), ("nm2", "Bo", "\\N", "\\N", "\\N", "\\N")]
    df = snapshots.catalogue_snapshot_diff(
        spark.createDataFrame(old_t, TITLE_COLS), spark.createDataFrame(new_t, TITLE_COLS),
        spark.createDataFrame(old_p, NAME_COLS), spark.createDataFrame(new_p, NAME_COLS))
    got = {(r.kind, r.id): (r.change, r.changed_columns) for r in df.collect()}
    assert got == {
        ("title", "tt2"): ("changed", ["primary_title", "genres"]),
        ("title", "tt3"): ("removed", None),
        ("title", "tt4"): ("added", None),
        ("person", "nm1"): ("changed", ["death_year"]),
        ("person", "nm2"): ("added", None),
    }


def test_identical_snapshots_have_no_differences(spark):
    raw_dir = snapshot("odd")
    from reelhouse.sources import dumps
    t = dumps.read_raw(spark, raw_dir, "title_basics_raw")
    p = dumps.read_raw(spark, raw_dir, "name_basics_raw")
    assert snapshots.catalogue_snapshot_diff(t, t, p, p).count() == 0


def test_entity_resolution_on_hand_made_records(spark):
    # invented people: two spellings of one dated person, two undated records
    # sharing a title, and a namesake born in another year
    names = spark.createDataFrame([
        ("nm1", "Ann  Lee", 1950, ["tt1"]), ("nm2", '"ann lee"', 1950, None),
        ("nm3", "Ann Lee", 1980, ["tt1"]), ("nm4", "Bo Park", None, ["tt5"]),
        ("nm5", "BO PARK", None, None), ("nm6", "Bo Park", None, ["tt6"]), ("nm7", None, None, None),
        # an undated record fits one dated person, another one fits two, and a chain of two leads to two
        ("nm8", "Cy Ray", 1940, ["tt8", "tt10"]), ("nm9", "Cy Ray", 1970, ["tt9", "tt10"]), ("nn1", "cy ray", None, ["tt8"]),
        ("nn2", "Cy Ray", None, ["tt10"]), ("nn3", "Cy Ray", None, ["tt9", "tt11"]), ("nn4", "Other", None, ["tt8"])],
        "nconst string, primary_name string, birth_year int, known_for_titles array<string>")
    credits = spark.createDataFrame([("tt5", "nm5"), ("tt7", "nm6"), ("tt11", "nn3")], "tconst string, nconst string")
    got = {r.nconst: (r.entity_id, r.records) for r in snapshots.person_entity_resolution(names, credits).collect()}
    assert got == {"nm1": ("nm1", 2), "nm2": ("nm1", 2), "nm3": ("nm3", 1), "nm4": ("nm4", 2),
                   "nm5": ("nm4", 2), "nm6": ("nm6", 1), "nm8": ("nm8", 2), "nn1": ("nm8", 2), "nm9": ("nm9", 2),
                   "nn3": ("nm9", 2), "nn2": ("nn2", 1), "nn4": ("nn4", 1)}


def test_undated_records_do_not_bridge_two_dated_people(spark):
    # invented people: each undated record fits one dated person, but both are one by the title they share
    names = spark.createDataFrame([
        ("nm1", "Di Fox", 1940, ["tt1"]), ("nm2", "Di Fox", 1970, ["tt2"]), ("nm3", "Di Fox", None, ["tt1", "tt3"]),
        ("nm4", "Di Fox", None, ["tt2", "tt3"])], "nconst string, primary_name string, birth_year int, known_for_titles array<string>")
    credits = spark.createDataFrame([], "tconst string, nconst string")
    got = {r.nconst: r.entity_id for r in snapshots.person_entity_resolution(names, credits).collect()}
    assert got == {"nm1": "nm1", "nm2": "nm2", "nm3": "nm3", "nm4": "nm3"}


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_entity_resolution_matches_python(spark, snap):
    t = ingest.published_tables(spark, snapshot(snap), ["name_basics", "title_principals"])
    people = {p.nconst: (text_key_value(p.primary_name, drop_quotes=True), p.birth_year, {x for x in p.known_for_titles or [] if x})
              for p in t["name_basics"].collect() if p.primary_name is not None}
    people = {n: p for n, p in people.items() if p[0]}
    for c in t["title_principals"].select("nconst", "tconst").collect():
        if c.nconst in people and c.tconst:
            people[c.nconst][2].add(c.tconst)
    dated, groups = defaultdict(set), []
    for nconst, (key, year, titles) in people.items():
        if year is not None:
            for title in titles:
                dated[key, title].add(year)
        else:  # join all groups of the name that share a title
            mine = {"key": key, "members": {nconst}, "titles": set(titles)}
            for other in [g for g in groups if g["key"] == key and g["titles"] & mine["titles"]]:
                groups.remove(other)
                mine["members"] |= other["members"]
                mine["titles"] |= other["titles"]
            groups.append(mine)
    entities = defaultdict(set)
    for nconst, (key, year, _) in people.items():
        if year is not None:
            entities[key, year].add(nconst)
    for number, group in enumerate(groups):
        years = set().union(*[dated[group["key"], title] for title in group["titles"]])
        entities[(group["key"], *years) if len(years) == 1 else ("apart", number)] |= group["members"]
    expect = {n: (min(members), len(members)) for members in entities.values() for n in members}
    got = {r.nconst: (r.entity_id, r.records)
           for r in snapshots.person_entity_resolution(t["name_basics"], t["title_principals"]).collect()}
    assert got == expect
