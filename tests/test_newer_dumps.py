"""Schema drift, repaired references and title history over an older and a newer
set of dumps. All titles and people stated here are made up for the tests."""

import pytest

from reelhouse.plans import consistency, history, ingest, quality, schema_drift
from reelhouse.sources import dumps, specs
from tests.support import assert_matches_sql, rows_of_spark, snapshot


def test_drift_names_every_kind_of_change(spark):
    old = spark.createDataFrame([("id", "a", "b", "gone", "x"), ("1", "5", "1.5", "z", "true"), ("2", "\\N", "", None, "False")],
                                "id string, a string, b string, gone string, x string")
    new = spark.createDataFrame([("1", "7", "9", "3000000000", "w"), ("2", "8.5", "1", "4", "w")],
                                "id string, b string, a string, `new col` string, x string")
    got = {r.column_name: tuple(r)[2:] for r in schema_drift.schema_drift({"t": old}, {"t": new}).collect()}
    assert got == {
        "id": (1, 1, "int", "int", "none"), "a": (2, 3, "int", "int", "moved"), "b": (3, 2, "double", "double", "moved"),
        "gone": (4, None, "string", None, "removed"), "new col": (None, 4, None, "bigint", "added"),
        "x": (5, 5, "boolean", "string", "retyped")}


def test_drift_of_columns_without_values_and_empty_dumps(spark):
    empty = spark.createDataFrame([], "id string, a string")
    blank = spark.createDataFrame([("\\N", "\\N")], "a string, id string")
    got = {r.column_name: (r.old_type, r.new_type, r.drift) for r in schema_drift.schema_drift({"t": empty}, {"t": blank}).collect()}
    assert got == {"id": ("string", "string", "moved"), "a": ("string", "string", "moved")}


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_dumps_do_not_drift_from_themselves(spark, snap):
    same = {s.name: dumps.read_by_header(spark, snapshot(snap), s.raw_name) for s in specs.CATALOGUE}
    drift = schema_drift.schema_drift(same, same)
    assert {r.drift for r in drift.collect()} == {"none"}
    declared = {(r.table_name, r.column_name): r.inferred_type for r in quality.inferred_column_types(spark, snapshot(snap)).collect()}
    assert {(f"{r.table_name}_raw", r.column_name): r.old_type for r in drift.collect()} == declared


def test_text_dumps_are_read_by_their_own_header(spark, scratch):
    rows = spark.createDataFrame([("tt1", "\"x", None)], "tconst string, `brand new` string, last string")
    dumps.write_tsv(rows, f"{scratch}/some_dump")
    back = dumps.read_by_header(spark, scratch, "some_dump")
    assert back.columns == rows.columns
    assert rows_of_spark(back) == [("tt1", "\"x", "\\N")]


@pytest.fixture()
def disagreeing(spark):
    make = lambda name, rows: spark.createDataFrame(rows, specs.spec_for(name).clean_ddl)
    return {
        "title_basics": make("title_basics", [(t, "movie", t, t, False, 2000, None, 90, ["Drama"]) for t in ("tt1", "tt2")]),
        "name_basics": make("name_basics", [
            ("nm1", "A", None, None, ["actor"], ["tt9", "tt2", "", "tt1", "tt2"]), ("nm2", "B", None, None, None, ["tt9", "tt9"]),
            ("nm3", "C", None, None, None, None), ("nm4", "D", None, None, None, [""])]),
        "title_crew": make("title_crew", [("tt1", ["nm1", "nm9", "nm1"], ["nm9"]), ("tt9", ["nm1"], None), ("tt2", None, ["nm2"])]),
        "title_akas": make("title_akas", [("tt1", 1, "x", None, None, None, None, True), ("tt9", 1, "x", None, None, None, None, True)]),
        "title_episode": make("title_episode", [("tt1", "tt2", 1, 1), ("tt2", "tt9", 1, 1), ("tt9", "tt1", 1, 1), ("tt2", None, 1, 2)]),
        "title_principals": make("title_principals", [("tt1", 1, "nm1", "actor", None, None), ("tt1", 2, "nm9", "actor", None, None),
                                                      ("tt9", 1, "nm1", "actor", None, None), ("tt2", 1, None, "actor", None, None)]),
        "title_ratings": make("title_ratings", [("tt1", 5.0, 10), ("TT1", 5.0, 10)]),
    }


def _dangling(tables):
    order = ("name_basics", "title_basics", "title_akas", "title_crew", "title_episode", "title_principals", "title_ratings")
    return sum(r.missing for r in quality.dangling_references(*[tables[n] for n in order]).collect())


def test_repair_drops_rows_and_list_items_without_a_target(spark, disagreeing, scratch):
    report = {r.table_name: tuple(r)[1:] for r in consistency.repair_catalogue(disagreeing, f"{scratch}/once").collect()}
    assert report == {
        "title_basics": (2, 2, 0, 0), "name_basics": (4, 4, 5, 2), "title_crew": (3, 2, 2, 1), "title_akas": (2, 1, 0, 0),
        "title_episode": (4, 2, 0, 0), "title_principals": (4, 2, 0, 0), "title_ratings": (2, 1, 0, 0)}
    repaired = {n: spark.read.parquet(f"{scratch}/once/{n}") for n in disagreeing}
    assert {r.nconst: r.known_for_titles for r in repaired["name_basics"].collect()} == {
        "nm1": ["tt2", "tt1", "tt2"], "nm2": None, "nm3": None, "nm4": None}
    assert {r.tconst: (r.directors, r.writers) for r in repaired["title_crew"].collect()} == {
        "tt1": (["nm1", "nm1"], None), "tt2": (None, ["nm2"])}
    assert _dangling(disagreeing) > 0 == _dangling(repaired)


def _titles(spark, **names):
    rows = [(t, "movie", name, name, False, None, None, None, None) for t, name in names.items()]
    return spark.createDataFrame(rows, specs.TITLE_BASICS.clean_ddl)


def test_history_over_four_snapshots(spark, scratch):
    days = [dict(tt1="a", tt2="b", tt3="c"), dict(tt1="a", tt2="B", tt4="d"), dict(tt1="a", tt2="b", tt3="c"), dict(tt1="z")]
    for number, titles in enumerate(days, 1):
        history.merge_snapshot(spark, scratch, _titles(spark, **titles), number)
        if number == 3:  # merged again, unchanged
            history.merge_snapshot(spark, scratch, _titles(spark, **titles), number)
    got = {(r.tconst, r.first_snapshot, r.last_snapshot, r.is_current, r.primary_title) for r in history.read_history(spark, scratch).collect()}
    assert got == {("tt1", 1, 3, False, "a"), ("tt1", 4, 4, True, "z"), ("tt2", 1, 1, False, "b"), ("tt2", 2, 2, False, "B"),
                   ("tt2", 3, 3, False, "b"), ("tt3", 1, 1, False, "c"), ("tt3", 3, 3, False, "c"), ("tt4", 2, 2, False, "d")}
    with pytest.raises(ValueError):
        history.merge_snapshot(spark, scratch, _titles(spark, tt1="a"), 2)


def test_a_corrected_snapshot_replaces_the_newest(spark, scratch):
    for number, name in ((1, "a"), (2, "wrong"), (2, "b")):
        history.merge_snapshot(spark, scratch, _titles(spark, tt1=name), number)
    got = {(r.first_snapshot, r.last_snapshot, r.primary_title) for r in history.read_history(spark, scratch).collect()}
    assert got == {(1, 1, "a"), (2, 2, "b")}


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_history_of_the_dumps(spark, snap):
    found = history.title_history(spark, snapshot(snap))
    assert_matches_sql(found, snapshot(snap), history.TITLE_HISTORY_SQL)
    newest = ingest.clean(ingest.next_dump(spark, snapshot(snap), specs.TITLE_BASICS), specs.TITLE_BASICS)
    oldest = ingest.clean(dumps.read_raw(spark, snapshot(snap), "title_basics_raw"), specs.TITLE_BASICS)
    for rows, titles in ((found.where("is_current"), newest), (found.where("first_snapshot = 1"), oldest)):
        rows = rows.select(titles.columns)
        assert rows.count() == titles.count() and rows.exceptAll(titles).isEmpty()

