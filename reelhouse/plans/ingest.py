"""Ingest: turn raw catalogue dumps into clean, typed, published tables.

Cleaning rules shared by all seven tables:

* a field equal to the NULL marker ``\\N`` or empty is NULL;
* repeated header lines (first field equal to its own column name) are dropped;
* a row repeated exactly is kept once; every other row stays, including
  cut-short rows, whose missing fields are NULL;
* integers are an optional minus sign and digits within 32-bit range, ratings
  a decimal numeral with a point, flags ``1``/``0``; anything else is NULL and
  the row stays;
* lists split on every comma and keep empty items;
* text is kept byte for byte.

Each table is cleaned by one ``select`` over the raw rows. When a table is
published, the rows are first hashed on the table key; the duplicate removal
that follows groups rows that already sit in the same partition. A table with
a set number of files is then gathered into these.
"""

from __future__ import annotations

import uuid

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import cleaning
from reelhouse.session import fresh_dir
from reelhouse.sources import catalog, dumps, specs, versions
from reelhouse.sources.parquet import in_files, keyed_repartition, shuffle_width, write_parquet

# ---------------------------------------------------------------------------
# Cleaning


def drop_header_lines(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    return raw.where(~cleaning.is_header_row(spec))


def typed_columns(spec: specs.TableSpec):
    return [cleaning.typed(f.kind, F.col(f.raw)).alias(f.clean) for f in spec.fields]


def clean(raw: DataFrame, spec: specs.TableSpec, dedupe: bool = True,
          columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """The clean, typed table of one raw dump (not published).

    Copies are removed after typing, with rows hashed on the clean key, so a
    later join or aggregation on that key reuses this partitioning instead
    of shuffling again. Rows with equal raw keys are exact copies in these
    dumps; parts of the key that typing may turn to NULL are compared as they
    were in the dump. ``columns`` keeps only the named clean columns plus
    the key, so only what the caller reads is shuffled. ``partitions`` fixes
    their number, for callers whose later steps need much more memory than the
    shuffled rows take, by which adaptive execution would merge partitions."""
    fields = list(spec.fields)
    if columns is not None:
        wanted = set(columns) | set(spec.key)
        fields = [f for f in spec.fields if f.clean in wanted]
    rows = drop_header_lines(raw.select(*[f.raw for f in fields]), spec)
    typed = [cleaning.typed(f.kind, F.col(f.raw)).alias(f.clean) for f in fields]
    if not dedupe:
        return rows.select(*typed)
    as_dumped = [F.col(f.raw).alias(f"dumped {f.raw}") for f in fields if f.clean in spec.key and f.kind != specs.TEXT]
    distinct = keyed_repartition(rows.select(*typed, *as_dumped), spec.first.clean, partitions).dropDuplicates()
    return distinct.select(*[f.clean for f in fields])


def clean_for_publish(raw: DataFrame, spec: specs.TableSpec, files: int | None = None) -> DataFrame:
    """As ``clean``, with rows hashed on the key first. Exact copies share a
    key, so they land in one partition and the duplicate removal reuses the
    same exchange. All cleaning runs at the session's shuffle width; ``files``
    narrows the clean rows afterwards, for a layout of that many files."""
    rows = drop_header_lines(raw.select(*spec.raw_columns), spec)
    rows = keyed_repartition(rows, spec.first.raw).dropDuplicates().select(*typed_columns(spec))
    return keyed_repartition(rows, spec.first.clean, files) if files else rows


def publish(raw: DataFrame, spec: specs.TableSpec, path: str,
            files: int | None = None, codec: str = "snappy") -> int:
    """Clean ``raw`` and replace the Parquet table at ``path``; returns the
    number of rows written, counted while writing."""
    seen = Observation(f"publish_{spec.name}_{uuid.uuid4().hex[:8]}")
    rows = clean_for_publish(raw, spec)
    out = in_files(rows, spec.first.clean, files) if files else rows
    write_parquet(out.observe(seen, F.count(F.lit(1)).alias("rows")), path, codec=codec)
    return int(seen.get["rows"])


# ---------------------------------------------------------------------------
# Jobs over a snapshot folder


def ingest_table(spark: SparkSession, raw_dir: str, table: str, dest: str | None = None,
                 fmt: str = "auto", files: int | None = -1) -> DataFrame:
    """Publish one table of the snapshot in ``raw_dir`` and return the
    published copy. ``files=-1`` uses the table's usual file count."""
    spec = specs.spec_for(table)
    path = dest or f"{fresh_dir(spark, 'ingest')}/{spec.name}"
    publish(dumps.read_raw(spark, raw_dir, spec.raw_name, fmt), spec, path,
            files=spec.files if files == -1 else files)
    return spark.read.parquet(path)


def ingest_name_basics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People: birth and death years as integers, professions and known-for
    titles as lists; published hashed on nconst into three files."""
    return ingest_table(spark, raw_dir, "name_basics")


def ingest_title_akas(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Alternative titles: ordering as integer, original-title flag as boolean."""
    return ingest_table(spark, raw_dir, "title_akas")


def ingest_title_basics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Titles: adult flag, start and end year, runtime and genre list."""
    return ingest_table(spark, raw_dir, "title_basics")


def ingest_title_crew(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Crew: director and writer id lists per title."""
    return ingest_table(spark, raw_dir, "title_crew")


def ingest_title_episode(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Episodes: parent series id with season and episode numbers."""
    return ingest_table(spark, raw_dir, "title_episode")


def ingest_title_principals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Credits with their character lists decoded."""
    return ingest_table(spark, raw_dir, "title_principals")


def ingest_title_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ratings: mean rating as double and vote count as integer."""
    return ingest_table(spark, raw_dir, "title_ratings")


def refresh_catalogue(spark: SparkSession, raw_dir: str, dest: str, fmt: str = "auto",
                      files: dict[str, int | None] | None = None, fixed_files: bool = True,
                      history: str | None = None) -> DataFrame:
    """Rebuild all seven published tables under ``dest`` from the snapshot in
    ``raw_dir`` and report the rows written per table.

    Every input is checked before anything is replaced, so a missing dump
    leaves the old catalogue whole. The seven writes are submitted at once:
    a gzip dump is read by a single task, and running the tables side by side
    keeps the cluster busy. Each write replaces its table completely, and a
    rerun on the same snapshot rewrites identical tables, so a run stopped
    halfway is finished by running it again.

    Each table is hashed into its usual number of files; ``files`` overrides
    that per table, and ``fixed_files=False`` lets the shuffle partition
    count and adaptive execution size every table's output instead. With
    ``history`` the counts are also appended to that history table."""
    missing = dumps.raw_tables_exist(spark, raw_dir, [s.raw_name for s in specs.CATALOGUE], fmt)
    if missing:
        raise FileNotFoundError(f"snapshot {raw_dir} lacks {', '.join(missing)}; nothing replaced")
    files = files or {}

    def one(spec: specs.TableSpec) -> tuple[str, int]:
        raw = dumps.read_raw(spark, raw_dir, spec.raw_name, fmt)
        default = spec.files if fixed_files else None
        n = publish(raw, spec, f"{dest.rstrip('/')}/{spec.name}", files=files.get(spec.name, default))
        return spec.name, n

    with ThreadPoolExecutor(max_workers=len(specs.CATALOGUE)) as pool:
        counts = list(pool.map(one, specs.CATALOGUE))
    report = spark.createDataFrame(counts, "table_name string, rows bigint")
    if history is not None:
        (report.select(F.current_timestamp().alias("refreshed_at"), F.lit(raw_dir).alias("snapshot"),
                       "table_name", "rows")
         .write.mode("append").parquet(history))
    return report


def refresh_history(spark: SparkSession, history: str) -> DataFrame:
    """Every recorded refresh with each table's row count beside the count of
    the refresh before it, so a truncated or doubled dump stands out. The
    history holds one row per table and refresh, a few thousand rows a
    decade, so ordering it per table is cheap."""
    w = Window.partitionBy("table_name").orderBy("refreshed_at")
    previous = F.lag("rows").over(w)
    return spark.read.parquet(history).select(
        "refreshed_at", "snapshot", "table_name", "rows", previous.alias("previous_rows"),
        (F.col("rows") - previous).alias("change"),
        F.when(previous > 0, F.col("rows") / previous).alias("ratio"))


def next_dump(spark: SparkSession, raw_dir: str, spec: specs.TableSpec) -> DataFrame:
    """The newer dump of a table kept beside the older one, its columns matched
    by name: unknown ones are left out, missing ones are NULL."""
    raw = spark.read.parquet(dumps.parquet_path(raw_dir, spec.raw_name.removesuffix("_raw") + "_next"))
    return raw.select(*[(F.col(c) if c in raw.columns else F.lit(None)).cast("string").alias(c) for c in spec.raw_columns])


def stage_table(raw: DataFrame, spec: specs.TableSpec, table: str) -> str:
    """Clean ``raw`` into a new version of ``table``, bucketed on its first key column."""
    rows = bucketed_rows(raw, spec, shuffle_width(raw.sparkSession))
    return versions.stage_version(rows, table, spec.first.clean)


def guarded_update(spark: SparkSession, raw: DataFrame, spec: specs.TableSpec, table: str, max_drop: str = "0.1") -> tuple:
    """Offer a newer dump to one versioned table. The new version is written
    beside the current one and becomes current unless the row count would fall
    by more than ``max_drop`` of the old count."""
    old = versions.current_version(spark, table).count()
    folder = stage_table(raw, spec, table)
    new = spark.read.parquet(f"{table}/{folder}").count()
    accepted = old - new <= Decimal(max_drop) * old
    if accepted:
        versions.commit_version(spark, table, folder)
    return spec.name, old, new, "replaced" if accepted else "kept", new if accepted else old


def guarded_catalogue(spark: SparkSession, raw_dir: str, dest: str, max_drop: str = "0.1") -> DataFrame:
    """Publish the older dumps of a snapshot folder as versioned tables under
    ``dest``, offer the newer ones, and report the decision per table."""
    def one(spec: specs.TableSpec) -> tuple:
        table = f"{dest}/{spec.name}"
        versions.commit_version(spark, table, stage_table(dumps.read_raw(spark, raw_dir, spec.raw_name), spec, table), first=True)
        return guarded_update(spark, next_dump(spark, raw_dir, spec), spec, table, max_drop)

    with ThreadPoolExecutor(max_workers=len(specs.CATALOGUE)) as pool:
        decisions = list(pool.map(one, specs.CATALOGUE))
    return spark.createDataFrame(decisions, "table_name string, old_rows bigint, new_rows bigint, decision string, rows bigint")


def guarded_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Decisions of a guarded refresh into a fresh folder."""
    return guarded_catalogue(spark, raw_dir, fresh_dir(spark, "guarded"))


def catalogue_refresh_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh a catalogue from the older and then from the newer dumps of a
    snapshot folder, recording both, and report the history."""
    work = fresh_dir(spark, "refresh_history")
    for spec in specs.CATALOGUE:
        write_parquet(next_dump(spark, raw_dir, spec), dumps.parquet_path(f"{work}/newer", spec.raw_name))
    for snapshot in (raw_dir, f"{work}/newer"):
        refresh_catalogue(spark, snapshot, f"{work}/catalogue", fixed_files=False, history=f"{work}/history")
    return refresh_history(spark, f"{work}/history")


def refresh_catalogue_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh into a fresh folder, in as many files as the data needs, and report
    row counts."""
    return refresh_catalogue(spark, raw_dir, fresh_dir(spark, "catalogue"), fixed_files=False)


# Published copies made by the jobs of this application, per snapshot folder,
# so that analyses over Parquet publish each table once per application.
# A copy belongs to the state of its dump's files, so a replaced dump is published anew.
_published: dict[tuple[str, str, str], tuple[str, str, str]] = {}


def dump_state(spark: SparkSession, raw_dir: str, raw_name: str) -> str:
    """Digest of the paths, sizes and modification times of a dump's files,
    listed without reading them."""
    _, path = dumps.locate_raw(spark, raw_dir, raw_name)
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    listed = F.sort_array(F.collect_list(F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))))
    return files.agg(F.sha2(F.array_join(listed, "\n"), 256)).first()[0]


def bucketed_rows(raw: DataFrame, spec: specs.TableSpec, buckets: int) -> DataFrame:
    """As ``clean_for_publish`` with ``buckets`` partitions, but hashed on the clean
    key from the start, so that one exchange removes copies and fills the buckets."""
    key = f"clean {spec.first.clean}"
    rows = drop_header_lines(raw.select(*spec.raw_columns), spec)
    rows = rows.withColumn(key, cleaning.typed(spec.first.kind, F.col(spec.first.raw)))
    return keyed_repartition(rows, key, buckets).dropDuplicates().select(*typed_columns(spec))


def publish_bucketed(raw: DataFrame, spec: specs.TableSpec, table: str, path: str, buckets: int) -> None:
    """Publish ``raw`` cleaned as a Parquet catalog table bucketed on its
    first key column. Rows are hashed on the clean key into ``buckets`` partitions
    first (the same hash the buckets use), so each task writes one bucket
    file, and copies are removed in that same exchange. Joins and
    aggregations between tables bucketed on the same key with the same
    bucket count read matching buckets side by side, without a shuffle."""
    rows = bucketed_rows(raw, spec, buckets)
    (rows.write.mode("overwrite").format("parquet").option("compression", "snappy")
     .bucketBy(buckets, spec.first.clean).option("path", path).saveAsTable(table))


def published_tables(spark: SparkSession, raw_dir: str, names) -> dict[str, DataFrame]:
    """The published copies of the named tables of the snapshot in ``raw_dir``,
    publishing those this application has not published yet.

    These working copies are catalog tables bucketed on their first key
    column, all with the session's shuffle partition count as the bucket
    count: titles, ratings, episodes, crews and credits share ``tconst``, so
    the analyses join and group them on it without shuffling them again."""
    app = spark.sparkContext.applicationId
    buckets = shuffle_width(spark)

    def one(spec: specs.TableSpec) -> str:
        key, state = (app, raw_dir, spec.name), dump_state(spark, raw_dir, spec.raw_name)
        known, table, _ = _published.get(key, (None, None, None))
        if known != state:
            if table:  # the copy of the replaced dump, made by this application
                spark.sql(f"DROP TABLE IF EXISTS {table}")
            table = f"published_{uuid.uuid4().hex[:12]}_{spec.name}"
            path = f"{fresh_dir(spark, 'published')}/{spec.name}"
            publish_bucketed(dumps.read_raw(spark, raw_dir, spec.raw_name), spec, table, path, buckets)
            _published[key] = state, table, path
        return table

    wanted = [specs.spec_for(n) for n in names]
    with ThreadPoolExecutor(max_workers=len(wanted)) as pool:
        return {spec.name: spark.table(table) for spec, table in zip(wanted, pool.map(one, wanted), strict=True)}


def published_files(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One of the published copies, read as plain Parquet files. For the smaller
    side of a join on hot keys: Spark splits a hot key only when both sides
    come straight from a shuffle, which buckets avoid."""
    published_tables(spark, raw_dir, [name])
    return spark.read.parquet(_published[spark.sparkContext.applicationId, raw_dir, specs.spec_for(name).name][2])


def raw_clean_tables(spark: SparkSession, raw_dir: str, names, fmt: str = "auto",
                     columns: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """The named tables cleaned straight from the raw dumps, without
    publishing; ``columns`` optionally names the columns needed per table."""
    columns = columns or {}
    out = {}
    for n in names:
        spec = specs.spec_for(n)
        raw = dumps.read_raw(spark, raw_dir, spec.raw_name, fmt)
        out[spec.name] = clean(raw, spec, columns=columns.get(spec.name))
    return out


# ---------------------------------------------------------------------------
# Catalog tables


def publish_catalog_tables(spark: SparkSession, raw_dir: str, dest: str, fmt: str = "auto",
                           prefix: str = "") -> DataFrame:
    """Register each raw dump as a named, commented text table and fill a
    typed, commented Parquet catalog table from it.

    Same-named tables are dropped first so a rerun starts clean; typed rows
    are replaced by an overwrite. The seven loads run side by side. Returns
    the row count of each typed table."""
    def one(spec: specs.TableSpec) -> tuple[str, int]:
        text_name, typed_name = f"{prefix}{spec.raw_name}", f"{prefix}{spec.name}"
        found, raw_path = dumps.locate_raw(spark, raw_dir, spec.raw_name, fmt)
        catalog.reload_text_table(spark, text_name, spec, raw_path, found)
        catalog.recreate_table(spark, typed_name)
        catalog.create_parquet_table(spark, typed_name, spec, f"{dest.rstrip('/')}/{spec.name}")
        catalog.insert_overwrite(clean_for_publish(spark.table(text_name), spec), typed_name)
        return spec.name, spark.table(typed_name).count()

    with ThreadPoolExecutor(max_workers=len(specs.CATALOGUE)) as pool:
        counts = list(pool.map(one, specs.CATALOGUE))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def publish_catalog_tables_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return publish_catalog_tables(spark, raw_dir, fresh_dir(spark, "catalog"))


# ---------------------------------------------------------------------------
# Text dumps


def export_tsv_dumps(spark: SparkSession, raw_dir: str, dest: str) -> DataFrame:
    """Write each raw table as a gzip tab-separated dump that ingests to the
    same clean table; returns the data lines written per table."""
    def one(spec):
        seen = Observation(f"export_{spec.raw_name}_{uuid.uuid4().hex[:8]}")
        raw = dumps.read_raw(spark, raw_dir, spec.raw_name).observe(seen, F.count(F.lit(1)).alias("lines"))
        dumps.write_tsv(raw, dumps.tsv_path(dest, spec.raw_name))
        return spec.raw_name, int(seen.get["lines"])

    with ThreadPoolExecutor(max_workers=len(specs.CATALOGUE)) as pool:
        counts = list(pool.map(one, specs.CATALOGUE))
    return spark.createDataFrame(counts, "table_name string, lines bigint")


def export_tsv_dumps_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return export_tsv_dumps(spark, raw_dir, fresh_dir(spark, "dumps"))


# ---------------------------------------------------------------------------
# Alternative credits load


def principals_with_characters(raw: DataFrame) -> DataFrame:
    """Credits that name characters, lists decoded by stripping brackets and
    quotes, identical raw rows merged into one whose list repeats once per
    copy. Merging counts the copies in a partial aggregate and repeats the
    decoded list afterwards, so no list is gathered item by item."""
    spec = specs.TITLE_PRINCIPALS
    rows = drop_header_lines(raw.select(*spec.raw_columns), spec)
    rows = rows.where(cleaning.marker_to_null("characters").isNotNull())
    copies = rows.groupBy(*spec.raw_columns).agg(F.count(F.lit(1)).alias("copies"))
    decoded = cleaning.characters_stripped(F.col("characters"))
    return copies.select(
        cleaning.marker_to_null("tconst").alias("tconst"),
        cleaning.lenient_int(cleaning.marker_to_null("ordering")).alias("ordering"),
        cleaning.marker_to_null("nconst").alias("nconst"),
        cleaning.marker_to_null("category").alias("category"),
        cleaning.marker_to_null("job").alias("job"),
        F.flatten(F.array_repeat(decoded, F.col("copies").cast("int"))).alias("characters_array"),
    )


def principals_with_characters_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return principals_with_characters(dumps.read_raw(spark, raw_dir, specs.TITLE_PRINCIPALS.raw_name))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the cleaned tables, over views named after the raw
# tables. Analyses build their own reference SQL on top of these.


def _sql_typed(field: specs.Field) -> str:
    v = f"(CASE WHEN \"{field.raw}\" IN ('\\N', '') THEN NULL ELSE \"{field.raw}\" END)"
    if field.kind == specs.TEXT:
        return v
    if field.kind == specs.INT:
        return f"(CASE WHEN regexp_full_match({v}, '-?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END)"
    if field.kind == specs.DECIMAL:
        return (f"(CASE WHEN regexp_full_match({v}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({v} AS DOUBLE) END)")
    if field.kind == specs.FLAG:
        return f"(CASE WHEN {v} = '1' THEN true WHEN {v} = '0' THEN false END)"
    if field.kind == specs.LIST:
        return f"string_split({v}, ',')"
    if field.kind == specs.CHARACTERS:
        return f"string_split(regexp_replace({v}, '\\[\"|\"\\]', '', 'g'), '\",\"')"
    raise ValueError(field.kind)


def clean_table_sql(spec: specs.TableSpec) -> str:
    """DuckDB SQL for one clean table from its raw view."""
    cols = ",\n       ".join(f"{_sql_typed(f)} AS {f.clean}" for f in spec.fields)
    first = spec.first.raw
    return (f"SELECT {cols}\nFROM (SELECT DISTINCT * FROM {spec.raw_name} "
            f"WHERE \"{first}\" IS DISTINCT FROM '{first}')")


def with_clean_tables(names, body: str) -> str:
    """Prefix ``body`` with one CTE per named clean table."""
    ctes = ",\n".join(f"{specs.spec_for(n).name} AS (\n{clean_table_sql(specs.spec_for(n))}\n)" for n in names)
    stripped = body.lstrip()
    if stripped[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {ctes},\n{stripped[14:].lstrip()}"
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


NAME_BASICS_SQL = with_clean_tables(["name_basics"], "SELECT * FROM name_basics")
TITLE_AKAS_SQL = with_clean_tables(["title_akas"], "SELECT * FROM title_akas")
TITLE_BASICS_SQL = with_clean_tables(["title_basics"], "SELECT * FROM title_basics")
TITLE_CREW_SQL = with_clean_tables(["title_crew"], "SELECT * FROM title_crew")
TITLE_EPISODE_SQL = with_clean_tables(["title_episode"], "SELECT * FROM title_episode")
TITLE_PRINCIPALS_SQL = with_clean_tables(["title_principals"], "SELECT * FROM title_principals")
TITLE_RATINGS_SQL = with_clean_tables(["title_ratings"], "SELECT * FROM title_ratings")

# Row counts the catalogue refresh reports: raw rows minus header lines minus
# extra copies of exactly repeated rows.
REFRESH_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM "
    f"(SELECT DISTINCT * FROM {s.raw_name} WHERE \"{s.first.raw}\" IS DISTINCT FROM '{s.first.raw}')"
    for s in specs.CATALOGUE)

EXPORT_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.raw_name}' AS table_name, CAST(count(*) AS BIGINT) AS lines FROM {s.raw_name}"
    for s in specs.CATALOGUE)

PRINCIPALS_WITH_CHARACTERS_SQL = """
SELECT CASE WHEN tconst IN ('\\N', '') THEN NULL ELSE tconst END AS tconst,
       CASE WHEN regexp_full_match("ordering", '-?[0-9]+') THEN TRY_CAST("ordering" AS INTEGER) END AS ordering,
       CASE WHEN nconst IN ('\\N', '') THEN NULL ELSE nconst END AS nconst,
       CASE WHEN category IN ('\\N', '') THEN NULL ELSE category END AS category,
       CASE WHEN job IN ('\\N', '') THEN NULL ELSE job END AS job,
       flatten(list_transform(range(copies), lambda i: list_transform(
           string_split(regexp_replace(characters, '\\[|\\]', '', 'g'), '","'),
           lambda x: replace(x, '"', '')))) AS characters_array
FROM (SELECT tconst, "ordering", nconst, category, job, characters, count(*) AS copies
      FROM title_principals_raw
      WHERE tconst IS DISTINCT FROM 'tconst' AND characters IS NOT NULL
        AND characters NOT IN ('\\N', '')
      GROUP BY ALL)
"""
