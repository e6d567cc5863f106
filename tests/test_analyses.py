"""The three analyses on a hand-made catalogue, against reference SQL, on both
formats, and their physical plans."""

import os

import pytest

from reelhouse.plans import analyses, ingest, roundtrip
from reelhouse.sources import specs
from tests import golden
from tests.support import assert_matches_sql, norm, rows_of_spark, snapshot


@pytest.fixture(scope="module")
def golden_tables(spark, tmp_path_factory):
    text = golden.write_text_snapshot(str(tmp_path_factory.mktemp("golden")))
    return ingest.raw_clean_tables(spark, text, [s.name for s in specs.CATALOGUE], fmt="tsv")


def test_golden_performer_ratings(golden_tables):
    got = analyses.performer_ratings(golden_tables["name_basics"], golden_tables["title_ratings"])
    assert sorted(rows_of_spark(got)) == sorted(norm(r) for r in golden.PERFORMER_RATINGS)


def test_golden_top_episodes(golden_tables):
    t = golden_tables
    got = analyses.top_episodes(t["title_episode"], t["title_ratings"], t["title_basics"])
    assert sorted(rows_of_spark(got), key=repr) == sorted((norm(r) for r in golden.TOP_EPISODES), key=repr)


def test_golden_crew_counts(golden_tables):
    t = golden_tables
    got = analyses.crew_counts(t["title_crew"], t["title_principals"])
    assert got.columns == ["tconst", "directors", "writers", "actor", "actress", "director"]
    assert sorted(rows_of_spark(got), key=repr) == sorted(golden.CREW_COUNTS, key=repr)
    older = analyses.crew_counts(t["title_crew"], t["title_principals"], null_size=-1)
    assert {r.tconst: (r.directors, r.writers) for r in older.collect()}["tt3"] == (-1, -1)


def test_golden_crew_counts_characters_only(spark, tmp_path):
    text = golden.write_text_snapshot(str(tmp_path))
    got = analyses.crew_counts_tsv(spark, text, characters_only=True, fmt="tsv")
    assert "director" not in got.columns
    assert got.columns == ["tconst", "directors", "writers", "actor", "actress"]


@pytest.mark.parametrize("snap", ["sf0.01", "odd"])
def test_analyses_match_reference_sql(spark, snap):
    raw_dir = snapshot(snap)
    assert_matches_sql(analyses.performer_ratings_job(spark, raw_dir), raw_dir, analyses.PERFORMER_RATINGS_SQL)
    assert_matches_sql(analyses.top_episodes_job(spark, raw_dir), raw_dir, analyses.TOP_EPISODES_SQL)
    assert_matches_sql(analyses.performer_ratings_tsv(spark, raw_dir), raw_dir, analyses.PERFORMER_RATINGS_SQL)
    assert_matches_sql(analyses.top_episodes_tsv(spark, raw_dir), raw_dir, analyses.TOP_EPISODES_SQL)
    assert_matches_sql(analyses.preview_rows_job(spark, raw_dir), raw_dir, analyses.PREVIEW_ROWS_SQL)


def test_crew_counts_match_reference_sql(spark):
    raw_dir = snapshot("sf0.01")
    assert_matches_sql(analyses.crew_counts_job(spark, raw_dir), raw_dir, analyses.CREW_COUNTS_SQL)
    assert_matches_sql(analyses.crew_counts_tsv(spark, raw_dir), raw_dir, analyses.CREW_COUNTS_SQL)


def test_format_parity_matches_reference_sql(spark):
    raw_dir = snapshot("sf0.01")
    assert_matches_sql(analyses.format_parity(spark, raw_dir), raw_dir, analyses.FORMAT_PARITY_SQL)


def test_format_parity_finds_no_difference(spark):
    rows = {r.task: r for r in analyses.format_parity(spark, snapshot("odd")).collect()}
    assert set(rows) == {"performer_ratings", "top_episodes", "crew_counts"}
    for r in rows.values():
        assert r.only_parquet == 0 and r.only_tsv == 0 and r.parquet_rows == r.tsv_rows > 0


def test_text_round_trip_entry_matches(spark, tmp_path):
    raw_dir = snapshot("sf0.001")
    got = roundtrip.performer_ratings_via_text(spark, raw_dir, work=str(tmp_path))
    assert os.path.isdir(tmp_path / "dumps" / "name_basics_raw")
    assert got.count() > 0
    assert_matches_sql(got, raw_dir, analyses.PERFORMER_RATINGS_SQL)


def test_answers_do_not_depend_on_partition_count(spark):
    raw_dir = snapshot("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(rows_of_spark(analyses.top_episodes_tsv(spark, raw_dir)), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(rows_of_spark(analyses.top_episodes_tsv(spark, raw_dir)), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_prune_columns_and_limit_groups(spark):
    raw_dir = snapshot("sf0.01")
    q1 = analyses.performer_ratings_job(spark, raw_dir)
    plan = _plan(q1)
    assert "ReadSchema: struct<nconst:string,primary_name:string,primary_profession:array<string>,known_for_titles" in plan
    assert "birth_year" not in plan and "death_year" not in plan
    assert "ReadSchema: struct<tconst:string,average_rating:double,num_votes:int>" in plan
    q2 = analyses.top_episodes_job(spark, raw_dir)
    assert "WindowGroupLimit" in _plan(q2)
    for df in (q1, q2, analyses.crew_counts_job(spark, raw_dir)):
        p = _plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_bucketed_working_copies_join_without_shuffle(spark):
    """Crews and credits are bucketed on the title id, so crew counts join
    and group them without any exchange."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(analyses.crew_counts_job(spark, snapshot("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan
    assert "Exchange" not in plan


def test_unreadable_orderings_do_not_merge_credits(spark, scratch):
    # made-up credits of one title: two with unreadable orderings, and an exact copy
    credits = [("tt1", "1st", "nm1", "actor", None, None), ("tt1", "2nd", "nm2", "actor", None, None),
               ("tt1", "2nd", "nm2", "actor", None, None)]
    for spec, rows in ((specs.TITLE_PRINCIPALS, credits), (specs.TITLE_CREW, [("tt1", "\\N", "\\N")])):
        spark.createDataFrame(rows, spec.raw_ddl).write.parquet(f"{scratch}/{spec.raw_name}.parquet")
    assert [r.actor for r in analyses.crew_counts_tsv(spark, scratch).collect()] == [2]
    assert [r.actor for r in analyses.crew_counts_job(spark, scratch).collect()] == [2]


@pytest.mark.parametrize("job", ["performer_ratings_job", "performer_ratings_tsv"])
def test_a_title_in_a_third_of_all_known_for_lists_is_dealt_to_several_tasks(spark, scratch, job):
    # made-up people, a third of whom are known for tt0
    people = [(f"nm{i}", f"N{i}", "\\N", "\\N", "actor", "tt0" if i % 3 == 0 else f"tt{i}") for i in range(30000)]
    ratings = [(f"tt{i}", "5.0", "10") for i in range(30000)]
    for spec, rows in ((specs.NAME_BASICS, people), (specs.TITLE_RATINGS, ratings)):
        spark.createDataFrame(rows, spec.raw_ddl).repartition(8).write.parquet(f"{scratch}/{spec.raw_name}.parquet")
    # as with large tables: no broadcast, and many tasks before the join
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000"}
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        found = getattr(analyses, job)(spark, scratch)
        assert len(found.collect()) == len(people)
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_prune_columns_and_limit_groups(spark):
    raw_dir = snapshot("sf0.01")
    q1 = analyses.performer_ratings_job(spark, raw_dir)
    plan = _plan(q1)
    assert "ReadSchema: struct<nconst:string,primary_name:string,primary_profession:array<string>,known_for_titles" in plan
    assert "birth_year" not in plan and "death_year" not in plan
    assert "ReadSchema: struct<tconst:string,average_rating:double,num_votes:int>" in plan
    q2 = analyses.top_episodes_job(spark, raw_dir)
    assert "WindowGroupLimit" in _plan(q2)
    for df in (q1, q2, analyses.crew_counts_job(spark, raw_dir)):
        p = _plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_bucketed_working_copies_join_without_shuffle(spark):
    """Crews and credits are bucketed on the title id, so crew counts join
    and group them without any exchange."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(analyses.crew_counts_job(spark, snapshot("sf0.01")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan
    assert "Exchange" not in plan


def test_unreadable_orderings_do_not_merge_credits(spark, scratch):
    # made-up credits of one title: two with unreadable orderings, and an exact copy
    credits = [("tt1", "1st", "nm1", "actor", None, None), ("tt1", "2nd", "nm2", "actor", None, None),
               ("tt1", "2nd", "nm2", "actor", None, None)]
    for spec, rows in ((specs.TITLE_PRINCIPALS, credits), (specs.TITLE_CREW, [("tt1", "\\N", "\\N")])):
        spark.createDataFrame(rows, spec.raw_ddl).write.parquet(f"{scratch}/{spec.raw_name}.parquet")
    assert [r.actor for r in analyses.crew_counts_tsv(spark, scratch).collect()] == [2]
    assert [r.actor for r in analyses.crew_counts_job(spark, scratch).collect()] == [2]


@pytest.mark.parametrize("job", ["performer_ratings_job", "performer_ratings_tsv"])
def test_a_title_in_a_third_of_all_known_for_lists_is_dealt_to_several_tasks(spark, scratch, job):
    # made-up people, a third of whom are known for tt0
    people = [(f"nm{i}", f"N{i}", "\\N", "\\N", "actor", "tt0" if i % 3 == 0 else f"tt{i}") for i in range(30000)]
    ratings = [(f"tt{i}", "5.0", "10") for i in range(30000)]
    for spec, rows in ((specs.NAME_BASICS, people), (specs.TITLE_RATINGS, ratings)):
        spark.createDataFrame(rows, spec.raw_ddl).repartition(8).write.parquet(f"{scratch}/{spec.raw_name}.parquet")
    # as with large tables: no broadcast, and many tasks before the join
    small = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000"}
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        found = getattr(analyses, job)(spark, scratch)
        assert len(found.collect()) == len(people)
        plan = found._jdf.queryExecution().executedPlan().toString(); open(f"/tmp/plan-{job}", "w").write(plan)
        assert "skew=true" in plan
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_crew_counts_from_dumps_use_every_partition(spark):
    """Small shuffled partitions are not merged into few large tasks."""
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert analyses.crew_counts_tsv(spark, snapshot("sf0.001")).rdd.getNumPartitions() == width > 1
