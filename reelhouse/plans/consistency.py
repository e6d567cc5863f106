"""A copy of the catalogue in which every reference leads to a row.

Tables refreshed on different days disagree: a credit may name a person who has
since been withdrawn, a series may have lost its parent row. The copy keeps all
titles and people, leaves out rows that belong to no title or person, and takes
unknown ids out of the lists.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import ingest
from reelhouse.session import fresh_dir
from reelhouse.sources import specs, versions
from reelhouse.sources.parquet import stored, write_parquet

#: Per table, the columns whose id must exist for a row to stay, and the lists whose ids must.
ROW_REFERENCES = {
    "title_akas": {"title_id": "title_basics"},
    "title_crew": {"tconst": "title_basics"},
    "title_episode": {"tconst": "title_basics", "parent_tconst": "title_basics"},
    "title_principals": {"tconst": "title_basics", "nconst": "name_basics"},
    "title_ratings": {"tconst": "title_basics"},
}
LIST_REFERENCES = {
    "name_basics": {"known_for_titles": "title_basics"},
    "title_crew": {"directors": "name_basics", "writers": "name_basics"},
}


def without_unknown_rows(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """``rows`` without those whose id in ``column`` is not ``known``; NULL is no id.
    The distinct ids meet the known ones first, and the rows only the unknown
    ids, usually few: then no row is shuffled."""
    unknown = rows.select(column).dropna().distinct().join(known.withColumnRenamed("id", column), column, "left_anti")
    return rows.join(stored(unknown, "unknown-ids"), column, "left_anti").select(*rows.columns)


def unknown_items(rows: DataFrame, lists: dict[str, str], ids: dict[str, DataFrame]) -> DataFrame:
    """(target, id) for every id in the lists that the table it refers to lacks.
    Items are reduced to distinct ones in each task first, so an id that very
    many lists hold is a single row when it meets the table."""
    missing = []
    for target in sorted(set(lists.values())):
        items = [rows.select(F.explode(c).alias("id")) for c, t in lists.items() if t == target]
        asked = reduce(DataFrame.unionByName, items).where(F.col("id") != "").distinct()
        missing.append(asked.join(ids[target], "id", "left_anti").select(F.lit(target).alias("target"), "id"))
    return reduce(DataFrame.unionByName, missing)


def without_unknown_items(rows: DataFrame, key: str, lists: dict[str, str], unknown: DataFrame) -> DataFrame:
    """``rows`` with empty and unknown items taken out of the lists, the others
    in their order with repeats; a list left without items is NULL. Also adds
    _removed and _emptied, the items removed and the lists emptied by it.

    Only rows that hold an unknown id take part in the shuffle by id: each
    learns its own unknown ids, and every other row is cleaned where it is."""
    held = reduce(DataFrame.unionByName, [rows.select(key, F.lit(t).alias("target"), F.explode(c).alias("id"))
                                          for c, t in lists.items()])
    own = (held.join(unknown, ["target", "id"]).groupBy(key)
           .agg(F.collect_set(F.struct("target", "id")).alias("_unknown")))
    joined = rows.join(own, key, "left")

    def cleaned(column: str, target: str) -> Column:
        known = F.filter(column, lambda i: (i != "") & ~F.coalesce(
            F.array_contains("_unknown", F.struct(F.lit(target).alias("target"), i.alias("id"))), F.lit(False)))
        return F.when(F.size(known) > 0, known)

    kept = joined.select(*[c for c in rows.columns if c not in lists], *[F.col(c).alias(f"_old_{c}") for c in lists],
                         *[cleaned(c, t).alias(c) for c, t in lists.items()])
    removed = [F.coalesce(F.array_size(f"_old_{c}"), F.lit(0)) - F.coalesce(F.array_size(c), F.lit(0)) for c in lists]
    emptied = [(F.col(f"_old_{c}").isNotNull() & F.col(c).isNull()).cast("int") for c in lists]
    return kept.select(*rows.columns, reduce(Column.__add__, removed).alias("_removed"),
                       reduce(Column.__add__, emptied).alias("_emptied"))


def repair_catalogue(tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Write a consistent copy of the seven published ``tables`` under ``dest``,
    one Parquet folder each, and report per table: rows_in, rows_kept,
    items_removed and lists_emptied.

    A reference is sound when its id equals an existing one byte for byte; NULL
    refers to nothing, and is no reason to drop a credit or an episode. All
    titles and people stay, so one pass is enough and a second one changes
    nothing. The tables given are only read."""
    spark = tables["title_basics"].sparkSession
    ids = {t: tables[t].select(F.col(specs.spec_for(t).first.clean).alias("id")) for t in ("title_basics", "name_basics")}

    def one(name: str) -> tuple:
        rows = tables[name]
        for column, target in ROW_REFERENCES.get(name, {}).items():
            rows = without_unknown_rows(rows, column, ids[target])
        if lists := LIST_REFERENCES.get(name):
            unknown = stored(unknown_items(rows, lists, ids), "unknown-ids")
            rows = without_unknown_items(rows, specs.spec_for(name).first.clean, lists, unknown)
        else:
            rows = rows.select("*", F.lit(0).alias("_removed"), F.lit(0).alias("_emptied"))
        seen = Observation(f"repair_{name}_{uuid.uuid4().hex[:8]}")
        counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.sum("_removed").alias("removed"),
                               F.sum("_emptied").alias("emptied"))
        write_parquet(counted.drop("_removed", "_emptied"), f"{dest}/{name}")
        return name, tables[name].count(), seen.get["rows"], seen.get["removed"] or 0, seen.get["emptied"] or 0

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        report = list(pool.map(one, tables))
    return spark.createDataFrame(report, "table_name string, rows_in bigint, rows_kept bigint, items_removed bigint, "
                                         "lists_emptied bigint")


def consistent_catalogue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repair the catalogue that a guarded refresh leaves, where some tables are
    older than others."""
    dest = fresh_dir(spark, "consistent")
    ingest.guarded_catalogue(spark, raw_dir, f"{dest}/published")
    tables = {s.name: versions.current_version(spark, f"{dest}/published/{s.name}") for s in specs.CATALOGUE}
    return repair_catalogue(tables, f"{dest}/repaired")
