"""Data-quality reports over the raw dumps and the published tables.

The raw reports judge each dump by the ingest rules: which rows ingest drops
or merges, which fields it turns to NULL, which fields a quote-aware reader
would parse differently, what type inference would pick. Each report reads a
dump once, counts identical rows with one partial-aggregated shuffle, and
derives every finding from those counted rows with column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import cleaning
from reelhouse.plans import ingest
from reelhouse.session import fresh_dir
from reelhouse.sources import dumps, specs
from reelhouse.sources.parquet import write_parquet

# Tables whose row key is the first field joined with the ordering.
ORDERED_KEYS = {"title_akas_raw", "title_principals_raw"}

QUOTE_TABLES = ("name_basics_raw", "title_akas_raw", "title_basics_raw")

LIST_FIELDS = (("name_basics_raw", "primaryProfession"), ("name_basics_raw", "knownForTitles"),
               ("title_basics_raw", "genres"), ("title_crew_raw", "directors"), ("title_crew_raw", "writers"))

DECLARED_TYPE_NAMES = {specs.TEXT: "string", specs.INT: "int", specs.DECIMAL: "double",
                       specs.FLAG: "boolean", specs.LIST: "array<string>", specs.CHARACTERS: "array<string>"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_key(spec: specs.TableSpec) -> Column:
    if spec.raw_name in ORDERED_KEYS:
        return F.concat_ws("/", F.col(spec.first.raw), F.col("ordering"))
    return F.col(spec.first.raw)


def counted_rows(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Distinct raw rows with the number of times each occurs."""
    return raw.select(*spec.raw_columns).groupBy(*spec.raw_columns).agg(F.count(F.lit(1)).alias("_copies"))


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).isin(cleaning.NULL_MARKER, "")


# ---------------------------------------------------------------------------
# Quarantine

def quarantine_findings(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Every row or field of one dump that ingest drops, merges or turns to
    NULL: header lines, repeated rows, cut-short rows and bad values."""
    rows = counted_rows(raw, spec)
    header = cleaning.is_header_row(spec)
    issue = "struct<reason:string,column_name:string,raw_value:string>"

    def finding(cond, reason, column, value) -> Column:
        return F.when(cond, F.struct(F.lit(reason).alias("reason"), column.alias("column_name"),
                                     value.alias("raw_value")))

    first_missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.raw_columns])
    candidates = [
        finding(header, "header", F.lit(spec.first.raw), F.col(spec.first.raw)),
        finding(~header & (F.col("_copies") > 1), "repeat", F.lit(None).cast("string"),
                F.col("_copies").cast("string")),
        finding(~header & first_missing.isNotNull(), "short", first_missing, F.lit(None).cast("string")),
    ] + [finding(~header & cleaning.is_bad_value(f.kind, F.col(f.raw)), "bad_value", F.lit(f.raw), F.col(f.raw))
         for f in spec.fields if f.kind in (specs.INT, specs.DECIMAL, specs.FLAG)]
    found = F.filter(F.array(*[c.cast(issue) for c in candidates]), lambda x: x.isNotNull())
    return rows.select(F.lit(spec.raw_name).alias("table_name"), row_key(spec).alias("row_key"),
                       F.explode(found).alias("f")).select("table_name", "row_key", "f.*")


def raw_row_quarantine(spark: SparkSession, raw_dir: str, dest: str) -> DataFrame:
    """Write the findings of all seven dumps to their own table and return it."""
    findings = _union([quarantine_findings(dumps.read_raw(spark, raw_dir, s.raw_name), s)
                       for s in specs.CATALOGUE])
    write_parquet(findings, dest)
    return spark.read.parquet(dest)


def raw_row_quarantine_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw_row_quarantine(spark, raw_dir, f"{fresh_dir(spark, 'quarantine')}/raw_row_quarantine")


# ---------------------------------------------------------------------------
# Fields a quote-aware reader would misread


def quote_sensitive_fields(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Fields of distinct rows whose text begins with a double quote. The
    prefix test is pushed to the Parquet scan, so only candidate rows are
    deduplicated."""
    starts = [F.col(c).startswith('"') for c in spec.raw_columns]
    rows = raw.select(*spec.raw_columns).where(reduce(lambda a, b: a | b, starts)).distinct()
    hits = F.filter(F.array(*[F.when(s, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
                              for c, s in zip(spec.raw_columns, starts)]), lambda x: x.isNotNull())
    return rows.select(F.lit(spec.raw_name).alias("table_name"), row_key(spec).alias("row_key"),
                       F.explode(hits).alias("h")).select("table_name", "row_key", "h.*")


def quote_sensitive_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _union([quote_sensitive_fields(dumps.read_raw(spark, raw_dir, t), specs.spec_for(t))
                   for t in QUOTE_TABLES])


# ---------------------------------------------------------------------------
# Type inference report


def column_type_profile(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Per column: the type header-and-data inference would choose, the
    declared clean type, and how many distinct-row values the declared
    type's cleaning turns into NULL.

    All columns are counted side by side in one aggregate over the distinct
    rows, so each task sends on a single row."""
    rows = ingest.drop_header_lines(raw.select(*spec.raw_columns), spec).distinct()
    counts = rows.agg(*[F.struct(cleaning.type_evidence(f.raw).alias("evidence"),
                                 F.count_if(cleaning.is_bad_value(f.kind, f.raw)).alias("bad")).alias(f.raw)
                        for f in spec.fields])
    columns = F.array(*[F.struct(F.lit(f.raw).alias("column_name"),
                                 cleaning.inferred_type(F.col(f.raw)["evidence"]).alias("inferred_type"),
                                 F.lit(DECLARED_TYPE_NAMES[f.kind]).alias("declared_type"),
                                 F.col(f.raw)["bad"].alias("nonconforming")) for f in spec.fields])
    return counts.select(F.lit(spec.raw_name).alias("table_name"), F.explode(columns).alias("c")).select("table_name", "c.*")


def inferred_column_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _union([column_type_profile(dumps.read_raw(spark, raw_dir, s.raw_name), s) for s in specs.CATALOGUE])


# ---------------------------------------------------------------------------
# Character list decoders


def character_list_variants(raw_principals: DataFrame) -> DataFrame:
    """The three character-list decoders side by side on every distinct raw
    characters value, and whether they disagree."""
    spec = specs.TITLE_PRINCIPALS
    values = (ingest.drop_header_lines(raw_principals.select(*spec.raw_columns), spec)
              .where(_present("characters")).select("characters").distinct())
    out = values.select(
        "characters",
        cleaning.characters_unwrapped("characters").alias("unwrapped"),
        cleaning.characters_tokenized("characters").alias("tokenized"),
        cleaning.characters_stripped("characters").alias("stripped"))
    same = (F.col("unwrapped") == F.col("tokenized")) & (F.col("tokenized") == F.col("stripped"))
    return out.withColumn("differs", ~same)


def character_list_variants_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return character_list_variants(dumps.read_raw(spark, raw_dir, specs.TITLE_PRINCIPALS.raw_name))


# ---------------------------------------------------------------------------
# Empty list items


def empty_list_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List fields whose comma split yields empty items, with the list as
    ingest keeps it and the list without empty items."""
    parts = []
    for raw_name in sorted({t for t, _ in LIST_FIELDS}):
        spec = specs.spec_for(raw_name)
        rows = ingest.drop_header_lines(dumps.read_raw(spark, raw_dir, raw_name).select(*spec.raw_columns),
                                        spec).distinct()
        for table, column in LIST_FIELDS:
            if table != raw_name:
                continue
            kept = cleaning.split_list(F.col(column))
            parts.append(rows.where(_present(column) & F.array_contains(kept, "")).select(
                F.lit(raw_name).alias("table_name"), F.col(spec.first.raw).alias("row_key"),
                F.lit(column).alias("column_name"), F.col(column).alias("raw_value"),
                kept.alias("kept"), F.array_remove(kept, "").alias("compacted")))
    return _union(parts)


# ---------------------------------------------------------------------------
# Duplicate rows


def duplicate_counts(raw: DataFrame, table_name: str, header: Column | None) -> DataFrame:
    cols = raw.columns
    rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    is_header = header if header is not None else F.lit(False)
    summary = rows.agg(
        F.sum("_copies").alias("raw_rows"),
        F.sum(F.when(is_header, F.col("_copies")).otherwise(0)).alias("header_lines"),
        F.count_if(~is_header).alias("distinct_rows"),
        F.count_if(~is_header & (F.col("_copies") > 1)).alias("repeated_rows"))
    return summary.select(
        F.lit(table_name).alias("table_name"),
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("header_lines", F.lit(0)).cast("bigint").alias("header_lines"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        (F.coalesce("raw_rows", F.lit(0)) - F.coalesce("header_lines", F.lit(0)) - F.col("distinct_rows"))
        .cast("bigint").alias("extra_copies"))


def duplicate_row_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Header lines, repeated rows and surplus copies in each raw dump and
    in the ratings feed."""
    parts = [duplicate_counts(dumps.read_raw(spark, raw_dir, s.raw_name).select(*s.raw_columns), s.raw_name,
                              cleaning.is_header_row(s)) for s in specs.CATALOGUE]
    parts.append(duplicate_counts(dumps.read_raw(spark, raw_dir, specs.FEED_RAW_NAME), specs.FEED_RAW_NAME, None))
    return _union(parts)


# ---------------------------------------------------------------------------
# Dangling references

RELATIONS = ("known_for", "episode_parent", "episode_title", "crew_director", "crew_writer",
             "principal_person", "principal_title", "rating_title", "aka_title")


def dangling_references(names: DataFrame, titles: DataFrame, akas: DataFrame, crew: DataFrame,
                        episodes: DataFrame, credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per relation between catalogue tables: referring values, those that
    match no existing id, and distinct missing ids.

    Referring values are first counted per distinct value, so a value that
    occurs millions of times (one hot series or person) is a single row by
    the time it meets the id table."""
    def ref(df, relation, target, value):
        return df.select(F.lit(relation).alias("relation"), F.lit(target).alias("target"), value.alias("value"))

    def items(c):
        return F.explode(F.array_remove(F.col(c), ""))

    refs = _union([
        ref(names, "known_for", "title", items("known_for_titles")),
        ref(episodes, "episode_parent", "title", F.col("parent_tconst")),
        ref(episodes, "episode_title", "title", F.col("tconst")),
        ref(crew, "crew_director", "person", items("directors")),
        ref(crew, "crew_writer", "person", items("writers")),
        ref(credits, "principal_person", "person", F.col("nconst")),
        ref(credits, "principal_title", "title", F.col("tconst")),
        ref(ratings, "rating_title", "title", F.col("tconst")),
        ref(akas, "aka_title", "title", F.col("title_id")),
    ]).where(F.col("value").isNotNull() & (F.col("value") != ""))
    per_value = refs.groupBy("relation", "target", "value").agg(F.count(F.lit(1)).alias("n"))
    ids = (titles.select(F.lit("title").alias("target"), F.col("tconst").alias("value"))
           .unionByName(names.select(F.lit("person").alias("target"), F.col("nconst").alias("value")))
           .distinct().withColumn("_exists", F.lit(True)))
    judged = per_value.join(ids, ["target", "value"], "left")
    missing = F.col("_exists").isNull()
    per_relation = judged.groupBy("relation").agg(
        F.sum("n").alias("refs"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing"),
        F.count_if(missing).alias("missing_ids"))
    spark = names.sparkSession
    every = spark.createDataFrame([(r,) for r in RELATIONS], "relation string")
    return every.join(per_relation, "relation", "left").select(
        "relation", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("refs", "missing", "missing_ids")])


def dangling_references_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    t = ingest.published_tables(spark, raw_dir, [s.name for s in specs.CATALOGUE])
    return dangling_references(t["name_basics"], t["title_basics"], t["title_akas"], t["title_crew"],
                               t["title_episode"], t["title_principals"], t["title_ratings"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw views


def _sql_row_key(spec: specs.TableSpec) -> str:
    if spec.raw_name in ORDERED_KEYS:
        return f"concat_ws('/', \"{spec.first.raw}\", \"ordering\")"
    return f"\"{spec.first.raw}\""


def _sql_present(c: str) -> str:
    return f"(\"{c}\" IS NOT NULL AND \"{c}\" NOT IN ('\\N', ''))"


def _quarantine_sql(spec: specs.TableSpec) -> str:
    first, key = spec.first.raw, _sql_row_key(spec)
    counted = f"(SELECT *, count(*) AS _copies FROM {spec.raw_name} GROUP BY ALL)"
    not_header = f"\"{first}\" IS DISTINCT FROM '{first}'"
    missing = "CASE " + " ".join(f"WHEN \"{c}\" IS NULL THEN '{c}'" for c in spec.raw_columns) + " END"
    parts = [
        f"SELECT '{spec.raw_name}' AS table_name, {key} AS row_key, 'header' AS reason, "
        f"'{first}' AS column_name, \"{first}\" AS raw_value FROM {counted} WHERE \"{first}\" = '{first}'",
        f"SELECT '{spec.raw_name}', {key}, 'repeat', NULL, CAST(_copies AS VARCHAR) FROM {counted} "
        f"WHERE {not_header} AND _copies > 1",
        f"SELECT '{spec.raw_name}', {key}, 'short', {missing}, NULL FROM {counted} "
        f"WHERE {not_header} AND ({missing}) IS NOT NULL",
    ]
    for f in spec.fields:
        if f.kind in (specs.INT, specs.DECIMAL, specs.FLAG):
            parts.append(
                f"SELECT '{spec.raw_name}', {key}, 'bad_value', '{f.raw}', \"{f.raw}\" FROM {counted} "
                f"WHERE {not_header} AND {_sql_present(f.raw)} AND {ingest._sql_typed(f)} IS NULL")
    return "\nUNION ALL\n".join(parts)


RAW_ROW_QUARANTINE_SQL = "\nUNION ALL\n".join(_quarantine_sql(s) for s in specs.CATALOGUE)


def _quote_sql(spec: specs.TableSpec) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{spec.raw_name}' AS table_name, {_sql_row_key(spec)} AS row_key, '{c}' AS column_name, "
        f"\"{c}\" AS raw_value FROM (SELECT DISTINCT * FROM {spec.raw_name}) WHERE starts_with(\"{c}\", '\"')"
        for c in spec.raw_columns)


QUOTE_SENSITIVE_ROWS_SQL = "\nUNION ALL\n".join(_quote_sql(specs.spec_for(t)) for t in QUOTE_TABLES)


def _inferred_sql(spec: specs.TableSpec) -> str:
    first = spec.first.raw
    rows = f"(SELECT DISTINCT * FROM {spec.raw_name} WHERE \"{first}\" IS DISTINCT FROM '{first}')"
    parts = []
    for f in spec.fields:
        v = f"(CASE WHEN {_sql_present(f.raw)} THEN \"{f.raw}\" END)"
        isint = f"regexp_full_match({v}, '-?[0-9]+')"
        bad = (f"count(*) FILTER (WHERE {_sql_present(f.raw)} AND {ingest._sql_typed(f)} IS NULL)"
               if f.kind in (specs.INT, specs.DECIMAL, specs.FLAG) else "0")
        parts.append(f"""SELECT '{spec.raw_name}' AS table_name, '{f.raw}' AS column_name,
  CASE WHEN count({v}) = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE {isint} AND TRY_CAST({v} AS INTEGER) IS NOT NULL) = count({v}) THEN 'int'
       WHEN count(*) FILTER (WHERE {isint} AND TRY_CAST({v} AS BIGINT) IS NOT NULL) = count({v}) THEN 'bigint'
       WHEN count(*) FILTER (WHERE regexp_full_match({v}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) = count({v})
         THEN 'double'
       WHEN count(*) FILTER (WHERE lower({v}) IN ('true', 'false')) = count({v}) THEN 'boolean'
       ELSE 'string' END AS inferred_type,
  '{DECLARED_TYPE_NAMES[f.kind]}' AS declared_type, CAST({bad} AS BIGINT) AS nonconforming
FROM {rows}""")
    return "\nUNION ALL\n".join(parts)


INFERRED_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(_inferred_sql(s) for s in specs.CATALOGUE)

CHARACTER_LIST_VARIANTS_SQL = """
SELECT characters, unwrapped, tokenized, stripped,
       NOT (unwrapped = tokenized AND tokenized = stripped) AS differs
FROM (SELECT characters,
             string_split(regexp_replace(characters, '\\["|"\\]', '', 'g'), '","') AS unwrapped,
             list_filter(string_split(regexp_replace(replace(characters, '","', '|'), '\\["|"\\]', '', 'g'), '|'),
                         lambda x: x <> '') AS tokenized,
             list_transform(string_split(regexp_replace(characters, '\\[|\\]', '', 'g'), '","'),
                            lambda x: replace(x, '"', '')) AS stripped
      FROM (SELECT DISTINCT characters FROM title_principals_raw
            WHERE tconst IS DISTINCT FROM 'tconst' AND characters IS NOT NULL AND characters NOT IN ('\\N', '')))
"""

EMPTY_LIST_ITEMS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, \"{specs.spec_for(t).first.raw}\" AS row_key, '{c}' AS column_name, "
    f"\"{c}\" AS raw_value, string_split(\"{c}\", ',') AS kept, "
    f"list_filter(string_split(\"{c}\", ','), lambda x: x <> '') AS compacted "
    f"FROM (SELECT DISTINCT * FROM {t} WHERE \"{specs.spec_for(t).first.raw}\" IS DISTINCT FROM "
    f"'{specs.spec_for(t).first.raw}') WHERE {_sql_present(c)} AND list_contains(string_split(\"{c}\", ','), '')"
    for t, c in LIST_FIELDS)


def _duplicates_sql(table: str, first: str | None) -> str:
    header = f"\"{first}\" IS NOT DISTINCT FROM '{first}'" if first else "false"
    return f"""SELECT '{table}' AS table_name, CAST(sum(_copies) AS BIGINT) AS raw_rows,
  CAST(coalesce(sum(_copies) FILTER (WHERE {header}), 0) AS BIGINT) AS header_lines,
  count(*) FILTER (WHERE NOT ({header})) AS distinct_rows,
  count(*) FILTER (WHERE NOT ({header}) AND _copies > 1) AS repeated_rows,
  CAST(sum(_copies) - coalesce(sum(_copies) FILTER (WHERE {header}), 0)
       - count(*) FILTER (WHERE NOT ({header})) AS BIGINT) AS extra_copies
FROM (SELECT *, count(*) AS _copies FROM {table} GROUP BY ALL)"""


DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    [_duplicates_sql(s.raw_name, s.first.raw) for s in specs.CATALOGUE]
    + [_duplicates_sql(specs.FEED_RAW_NAME, None)])

DANGLING_REFERENCES_SQL = ingest.with_clean_tables([s.name for s in specs.CATALOGUE], """
refs AS (
  SELECT 'known_for' AS relation, 'title' AS target, unnest(known_for_titles) AS value FROM name_basics
  UNION ALL SELECT 'episode_parent', 'title', parent_tconst FROM title_episode
  UNION ALL SELECT 'episode_title', 'title', tconst FROM title_episode
  UNION ALL SELECT 'crew_director', 'person', unnest(directors) FROM title_crew
  UNION ALL SELECT 'crew_writer', 'person', unnest(writers) FROM title_crew
  UNION ALL SELECT 'principal_person', 'person', nconst FROM title_principals
  UNION ALL SELECT 'principal_title', 'title', tconst FROM title_principals
  UNION ALL SELECT 'rating_title', 'title', tconst FROM title_ratings
  UNION ALL SELECT 'aka_title', 'title', title_id FROM title_akas),
ids AS (SELECT DISTINCT 'title' AS target, tconst AS value FROM title_basics
        UNION SELECT DISTINCT 'person', nconst FROM name_basics),
judged AS (SELECT r.relation, r.value, i.value IS NULL AS missing
           FROM refs r LEFT JOIN ids i ON i.target = r.target AND i.value = r.value
           WHERE r.value IS NOT NULL AND r.value <> ''),
rel AS (SELECT unnest(['known_for', 'episode_parent', 'episode_title', 'crew_director', 'crew_writer',
                       'principal_person', 'principal_title', 'rating_title', 'aka_title']) AS relation)
SELECT rel.relation, CAST(coalesce(count(j.relation), 0) AS BIGINT) AS refs,
       CAST(coalesce(count(*) FILTER (WHERE j.missing), 0) AS BIGINT) AS missing,
       CAST(count(DISTINCT CASE WHEN j.missing THEN j.value END) AS BIGINT) AS missing_ids
FROM rel LEFT JOIN judged j ON j.relation = rel.relation
GROUP BY rel.relation
""".replace("\nrefs AS (", "WITH refs AS (", 1))
