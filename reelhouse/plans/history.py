"""Every version of each title across snapshots of the catalogue.

A history is a folder. Merging a snapshot adds one folder to it with two tables:
``current``, the titles of that snapshot with the snapshot since which each has
been unchanged, and ``closed``, the versions that ended with the snapshot before.
So a merge reads and writes as much as one snapshot holds, however long the
history is. A folder counts once it is listed; a merge that stops midway leaves
the history as it was.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.plans import ingest
from reelhouse.session import fresh_dir
from reelhouse.sources import dumps, specs
from reelhouse.sources.parquet import write_parquet

KEY = "tconst"


def merged_snapshots(spark: SparkSession, history: str) -> list:
    """snapshot and folder of every merged snapshot, oldest first. Of a snapshot
    merged more than once, the last merge counts."""
    try:
        merges = spark.read.parquet(f"{history}/merges")
    except AnalysisException:
        return []
    latest = Window.partitionBy("snapshot").orderBy(F.desc("merge"))
    return (merges.withColumn("age", F.row_number().over(latest)).where(F.col("age") == 1)
            .orderBy("snapshot").select("snapshot", "folder", "merge").collect())


def merge_snapshot(spark: SparkSession, history: str, titles: DataFrame, snapshot: int) -> None:
    """Add the clean ``titles`` of snapshot number ``snapshot`` to the history.

    The number must be the newest one's or the next after it. The newest
    snapshot merged again replaces itself, so repeating a merge changes nothing
    and a corrected snapshot can be delivered once more. One merge at a time
    is assumed."""
    known = merged_snapshots(spark, history)
    newest = known[-1].snapshot if known else 0
    if snapshot not in (newest, newest + 1) or snapshot < 1:
        raise ValueError(f"snapshot {snapshot} cannot follow snapshot {newest}")
    earlier = [m for m in known if m.snapshot < snapshot]
    values = [c for c in titles.columns if c != KEY]
    folder = f"snapshot-{snapshot}-{uuid.uuid4().hex[:12]}"
    if earlier:
        before = spark.read.parquet(f"{history}/{earlier[-1].folder}/current")
        old = before.select(KEY, F.col("first_snapshot").alias("since"), F.struct(*values).alias("old"))
        both = old.join(titles.select(KEY, F.struct(*values).alias("new")), KEY, "full_outer")
        same = F.col("old").eqNullSafe(F.col("new"))
        since = F.when(same, F.col("since")).otherwise(snapshot)
        current = both.where(F.col("new").isNotNull()).select(KEY, since.alias("first_snapshot"), "new.*")
        closed = both.where(F.col("old").isNotNull() & ~same).select(
            KEY, F.col("since").alias("first_snapshot"), F.lit(snapshot - 1).alias("last_snapshot"), "old.*")
        write_parquet(closed, f"{history}/{folder}/closed")
    else:
        current = titles.select(KEY, F.lit(snapshot).alias("first_snapshot"), *values)
    write_parquet(current, f"{history}/{folder}/current")
    merge = max((m.merge for m in known), default=0) + 1
    listed = spark.createDataFrame([(snapshot, merge, folder)], "snapshot int, merge int, folder string")
    write_parquet(listed.coalesce(1), f"{history}/merges", mode="append")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """One row per title and version: tconst, first_snapshot and last_snapshot
    that hold it, is_current (the newest snapshot holds it), then its values. A
    title that was withdrawn and came back starts a new version."""
    merges = merged_snapshots(spark, history)
    newest = merges[-1]
    current = spark.read.parquet(f"{history}/{newest.folder}/current")
    values = [c for c in current.columns if c not in (KEY, "first_snapshot")]
    head = lambda last, is_current: [F.col(KEY), F.col("first_snapshot"), last.alias("last_snapshot"),
                                     F.lit(is_current).alias("is_current"), *values]
    parts = [current.select(*head(F.lit(newest.snapshot), True))]
    parts += [spark.read.parquet(f"{history}/{m.folder}/closed").select(*head(F.col("last_snapshot"), False))
              for m in merges[1:]]
    return reduce(DataFrame.unionByName, parts)


def title_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History of titles over the older and the newer dump in a snapshot folder."""
    spec, history = specs.TITLE_BASICS, fresh_dir(spark, "title-history")
    for number, raw in enumerate([dumps.read_raw(spark, raw_dir, spec.raw_name), ingest.next_dump(spark, raw_dir, spec)], 1):
        merge_snapshot(spark, history, ingest.clean(raw, spec), number)
    return read_history(spark, history)


# Reference SQL (DuckDB), over views of the older and the newer dump.
_NEXT_TITLES_SQL = ingest.clean_table_sql(specs.TITLE_BASICS).replace("FROM title_basics_raw", "FROM title_basics_next")
_VALUES = [c for c in specs.TITLE_BASICS.clean_columns if c != KEY]
TITLE_HISTORY_SQL = ingest.with_clean_tables(["title_basics"], f"""
WITH newer AS ({_NEXT_TITLES_SQL}),
versions AS (SELECT coalesce(o.tconst, n.tconst) AS tconst, o.tconst IS NOT NULL AS was, n.tconst IS NOT NULL AS is_there,
                {" AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in _VALUES)} AS same
         FROM title_basics o FULL JOIN newer n ON o.tconst = n.tconst)
SELECT tconst, 1 AS first_snapshot, CASE WHEN is_there AND same THEN 2 ELSE 1 END AS last_snapshot,
       is_there AND same AS is_current, {", ".join(_VALUES)}
FROM versions JOIN title_basics USING (tconst)
UNION ALL
SELECT tconst, 2, 2, true, {", ".join(_VALUES)} FROM versions JOIN newer USING (tconst) WHERE NOT (was AND same)
""")
